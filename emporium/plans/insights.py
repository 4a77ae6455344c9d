"""Ledger, data-quality, sketch, suggestion and snapshot-loading jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import ledger, quality, sketches, suggestion
from emporium.session import work_folder
from emporium.sources.jdbc import id_range_predicates
from emporium.sources.snapshots import write_snapshot
from emporium.sources.tables import SCHEMAS, read_table


def ledger_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment chain flattened to one row per transaction, empty blocks kept."""
    return ledger.transactions(read_table(spark, data_dir, "ledger_blocks"))


def address_net_flows_ether(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wei received and sent and the net change in ether per address."""
    return ledger.net_flows(read_table(spark, data_dir, "ledger_blocks"))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every account on the payment chain holds after each of its transactions."""
    return ledger.account_balances(read_table(spark, data_dir, "ledger_blocks"))


def ledger_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks, empty blocks, transactions and wei moved per day."""
    return ledger.daily_volume(read_table(spark, data_dir, "ledger_blocks"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the shop database's constraints would refuse."""
    names = ["products", "product_categories", "shop_orders", "order_lines", "users", "user_roles", "roles"]
    return quality.constraint_violations({n: read_table(spark, data_dir, n) for n in names})


def approx_distinct_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per product (computed exactly)."""
    return sketches.distinct_buyers_per_product(read_table(spark, data_dir, "order_lines"),
                                                read_table(spark, data_dir, "shop_orders"))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile order value per month."""
    return sketches.order_value_quantiles(read_table(spark, data_dir, "shop_orders"))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least one percent of all order lines, with their share."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "order_lines"))


def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers sending order requests per day (computed exactly)."""
    return sketches.daily_active_customers(read_table(spark, data_dir, "order_requests"))


def category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested category per product, learned from the names of products that drafts link to categories."""
    return suggestion.suggest_categories(read_table(spark, data_dir, "products"),
                                         read_table(spark, data_dir, "catalog_drafts")).select("product_id", "category")


def orders_snapshot_load(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         parts: int = 8) -> DataFrame:
    """Copy the orders table into a Parquet snapshot, read in ``parts`` id ranges.

    The source is read with the declared schema (a mismatch fails before any
    task runs). The ranges are cut at quantiles of the ids, so sparse ids do not
    unbalance them, and each is a filter on its own read: nothing is shuffled,
    and a range skips the row groups that lie outside it. A database source goes
    through :func:`emporium.sources.jdbc.read_jdbc_by_id_ranges` instead.
    """
    orders = read_table(spark, data_dir, "shop_orders", strict=True)
    cuts = orders.approxQuantile("order_id", [i / parts for i in range(1, parts)], 0.01)
    ranges = [orders.where(p) for p in id_range_predicates("order_id", [int(c) for c in cuts])]
    root = output_dir or work_folder(spark, "orders_snapshot_load")
    folder = write_snapshot(reduce(DataFrame.unionByName, ranges), root, "shop_orders")
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(folder)


LEDGER_TRANSACTIONS_SQL = """
WITH b AS (SELECT DISTINCT ON (number) number, mined_at, transactions FROM ledger_blocks)
SELECT number AS block_number, mined_at, CAST(i - 1 AS INTEGER) AS tx_index,
       transactions[i].hash AS tx_hash, transactions[i].sender AS sender,
       transactions[i].recipient AS recipient, transactions[i].value AS value_wei
FROM b, range(1, len(transactions) + 1) t(i)
UNION ALL
SELECT number, mined_at, NULL, NULL, NULL, NULL, NULL FROM b WHERE len(transactions) = 0
"""

ADDRESS_NET_FLOWS_ETHER_SQL = """
WITH b AS (SELECT DISTINCT ON (number) number, transactions FROM ledger_blocks),
tx AS (SELECT unnest(transactions, recursive := true) FROM b),
legs AS (
  SELECT recipient AS address, value AS received, 0 AS sent FROM tx WHERE recipient IS NOT NULL
  UNION ALL SELECT sender, 0, value FROM tx WHERE sender IS NOT NULL
), sums AS (
  SELECT address, SUM(received) AS received, SUM(sent) AS sent,
         CAST(SUM(received) - SUM(sent) AS HUGEINT) AS d
  FROM legs GROUP BY address
)
SELECT address, CAST(received AS DECIMAL(38,0)) AS received_wei, CAST(sent AS DECIMAL(38,0)) AS sent_wei,
       CAST(CASE WHEN d < 0 THEN '-' ELSE '' END || CAST(abs(d) // 1000000000000000000 AS VARCHAR) || '.'
            || lpad(CAST(abs(d) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS net_ether
FROM sums
"""

LEDGER_DAILY_VOLUME_SQL = """
WITH b AS (SELECT DISTINCT ON (number) number, mined_at, transactions FROM ledger_blocks)
SELECT CAST(mined_at AS DATE) AS day, COUNT(*) AS blocks,
       COUNT(*) FILTER (WHERE len(transactions) = 0) AS empty_blocks,
       CAST(SUM(len(transactions)) AS BIGINT) AS transactions,
       CAST(COALESCE(SUM((SELECT SUM(t.value) FROM unnest(transactions) AS u(t))), 0) AS DECIMAL(38,0)) AS value_wei
FROM b GROUP BY 1
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'products' AS table_name, 'null' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products
  WHERE product_id IS NULL OR name IS NULL OR price IS NULL
UNION SELECT 'product_categories', 'null', CAST(product_id AS VARCHAR) FROM product_categories
  WHERE product_id IS NULL OR category IS NULL
UNION SELECT 'shop_orders', 'null', CAST(order_id AS VARCHAR) FROM shop_orders
  WHERE order_id IS NULL OR price IS NULL OR status IS NULL OR created_at IS NULL
     OR customer_email IS NULL OR buyer_address IS NULL
UNION SELECT 'order_lines', 'null', CAST(line_id AS VARCHAR) FROM order_lines
  WHERE line_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
UNION SELECT 'users', 'null', CAST(user_id AS VARCHAR) FROM users
  WHERE user_id IS NULL OR email IS NULL OR credential_digest IS NULL OR forename IS NULL OR surname IS NULL
UNION SELECT 'user_roles', 'null', CAST(user_id AS VARCHAR) FROM user_roles WHERE user_id IS NULL OR role_id IS NULL
UNION SELECT 'roles', 'null', CAST(role_id AS VARCHAR) FROM roles WHERE role_id IS NULL OR role IS NULL
UNION SELECT 'products', 'duplicate_key', CAST(product_id AS VARCHAR) FROM products
  WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION SELECT 'users', 'duplicate_key', CAST(user_id AS VARCHAR) FROM users
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
UNION SELECT 'roles', 'duplicate_key', CAST(role_id AS VARCHAR) FROM roles
  WHERE role_id IS NOT NULL GROUP BY role_id HAVING COUNT(*) > 1
UNION SELECT 'shop_orders', 'duplicate_key', CAST(order_id AS VARCHAR) FROM shop_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION SELECT 'order_lines', 'duplicate_key', CAST(line_id AS VARCHAR) FROM order_lines
  WHERE line_id IS NOT NULL GROUP BY line_id HAVING COUNT(*) > 1
UNION SELECT 'products', 'duplicate_name', CAST(product_id AS VARCHAR) FROM products
  WHERE lower(name) IN (SELECT lower(name) FROM products GROUP BY 1 HAVING COUNT(*) > 1)
UNION SELECT 'users', 'duplicate_name', CAST(user_id AS VARCHAR) FROM users
  WHERE lower(email) IN (SELECT lower(email) FROM users GROUP BY 1 HAVING COUNT(*) > 1)
UNION SELECT 'product_categories', 'orphan', CAST(product_id AS VARCHAR) FROM product_categories c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION SELECT 'order_lines', 'orphan', CAST(line_id AS VARCHAR) FROM order_lines l
  WHERE (product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id))
     OR (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id))
UNION SELECT 'user_roles', 'orphan', CAST(user_id AS VARCHAR) FROM user_roles r
  WHERE (user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id))
     OR (role_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM roles x WHERE x.role_id = r.role_id))
UNION SELECT 'products', 'too_long', CAST(product_id AS VARCHAR) FROM products WHERE length(name) > 256
UNION SELECT 'product_categories', 'too_long', CAST(product_id AS VARCHAR) FROM product_categories
  WHERE length(category) > 256
UNION SELECT 'shop_orders', 'too_long', CAST(order_id AS VARCHAR) FROM shop_orders
  WHERE length(status) > 256 OR length(customer_email) > 256 OR length(buyer_address) > 256
UNION SELECT 'users', 'too_long', CAST(user_id AS VARCHAR) FROM users
  WHERE length(email) > 256 OR length(credential_digest) > 256 OR length(forename) > 256 OR length(surname) > 256
UNION SELECT 'roles', 'too_long', CAST(role_id AS VARCHAR) FROM roles WHERE length(role) > 256
"""

ORDERS_SNAPSHOT_LOAD_SQL = "SELECT * FROM shop_orders"

ACCOUNT_BALANCES_SQL = """
WITH b AS (SELECT DISTINCT number, transactions FROM ledger_blocks),
t AS (SELECT number, CAST(unnest(range(len(transactions))) AS INT) AS tx_index, unnest(transactions) AS tx FROM b),
legs AS (
  SELECT tx.sender AS address, number, tx_index,
         CASE WHEN tx.sender = tx.recipient THEN 0 ELSE -CAST(COALESCE(tx.value, 0) AS HUGEINT) END AS change FROM t
  UNION ALL
  SELECT tx.recipient, number, tx_index, CAST(COALESCE(tx.value, 0) AS HUGEINT) FROM t WHERE tx.sender IS DISTINCT FROM tx.recipient
)
SELECT address, number AS block_number, tx_index, CAST(change AS DECIMAL(38,0)) AS change_wei,
       CAST(SUM(change) OVER (PARTITION BY address ORDER BY number, tx_index) AS DECIMAL(38,0)) AS balance_wei
FROM legs WHERE address IS NOT NULL
"""
