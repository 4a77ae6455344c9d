"""Owner statistics jobs: product and category sales, trends and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import statistics as ops
from emporium.session import work_folder
from emporium.sources.snapshots import envelope_document, json_documents, write_snapshot
from emporium.sources.tables import read_table


def product_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each ordered product delivered (COMPLETE orders) and waiting."""
    lines = read_table(spark, data_dir, "order_lines", strict=True)
    orders = read_table(spark, data_dir, "shop_orders", strict=True)
    products = read_table(spark, data_dir, "products", strict=True)
    return ops.product_statistics(lines, orders, products)


def product_statistics_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product statistics with the unaggregated-join over-count reproduced."""
    lines = read_table(spark, data_dir, "order_lines")
    orders = read_table(spark, data_dir, "shop_orders")
    products = read_table(spark, data_dir, "products")
    return ops.product_statistics_fanout(lines, orders, products)


def product_statistics_by_key(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The product statistics under the key that the statistics service answers with."""
    return {"statistics": product_statistics(spark, data_dir)}


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered units per exact category spelling."""
    links = read_table(spark, data_dir, "product_categories")
    lines = read_table(spark, data_dir, "order_lines")
    orders = read_table(spark, data_dir, "shop_orders")
    return ops.category_totals(links, lines, orders)


def category_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by delivered units (position 1 sells most)."""
    return ops.category_ranking(category_totals(spark, data_dir))


def statistics_envelope(ranking: DataFrame) -> DataFrame:
    """The ranking as the service's ``{"statistics": [category, ...]}`` document."""
    return envelope_document(ranking, "statistics", "position", "category")


def category_statistics_json(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Write the ranking document to a new snapshot folder and return it."""
    document = statistics_envelope(category_statistics(spark, data_dir))
    root = output_dir or work_folder(spark, "category_statistics_json")
    folder = write_snapshot(document.coalesce(1), root, "category_statistics", fmt="text")
    return spark.read.text(folder).select(F.col("value").alias("json"))


def product_statistics_json(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Write one JSON document per product as JSON Lines and return them.

    Readers of the output folder take the newest complete snapshot, so the
    previous output is replaced only once the new one is fully written.
    """
    docs = json_documents(product_statistics(spark, data_dir), [], ["name", "sold", "waiting"])
    root = output_dir or work_folder(spark, "product_statistics_json")
    folder = write_snapshot(docs, root, "product_statistics", fmt="text")
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", "$.name").alias("name"), F.col("value").alias("json"))


def monthly_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and waiting units per product and month of order creation."""
    lines = read_table(spark, data_dir, "order_lines")
    orders = read_table(spark, data_dir, "shop_orders")
    return ops.monthly_product_units(lines, orders)


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored price differs from their lines at catalog prices."""
    orders = read_table(spark, data_dir, "shop_orders")
    lines = read_table(spark, data_dir, "order_lines")
    products = read_table(spark, data_dir, "products")
    return ops.order_price_audit(orders, lines, products)


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most delivered units."""
    lines = read_table(spark, data_dir, "order_lines")
    orders = read_table(spark, data_dir, "shop_orders")
    products = read_table(spark, data_dir, "products")
    return ops.top_products_by_units(lines, orders, products)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend, completed orders and first and last order time per email."""
    return ops.customer_order_summary(read_table(spark, data_dir, "shop_orders"))


PRODUCT_STATISTICS_SQL = """
SELECT p.name,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN 0 ELSE l.quantity END) AS BIGINT) AS waiting
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
"""

PRODUCT_STATISTICS_FANOUT_SQL = """
WITH lines AS (
  SELECT l.product_id, l.quantity, o.status = 'COMPLETE' AS done
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
), per_product AS (
  SELECT product_id,
         SUM(CASE WHEN done THEN quantity ELSE 0 END) AS d_units,
         COUNT(*) FILTER (WHERE done) AS d_lines,
         SUM(CASE WHEN done THEN 0 ELSE quantity END) AS w_units,
         COUNT(*) FILTER (WHERE NOT done) AS w_lines
  FROM lines GROUP BY product_id
)
SELECT p.name,
       CAST(d_units * GREATEST(1, w_lines) AS BIGINT) AS sold,
       CAST(w_units * GREATEST(1, d_lines) AS BIGINT) AS waiting
FROM per_product JOIN products p USING (product_id)
"""

CATEGORY_TOTALS_SQL = """
WITH delivered AS (
  SELECT l.product_id, SUM(l.quantity) AS units
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE o.status = 'COMPLETE' GROUP BY l.product_id
)
SELECT c.category, CAST(COALESCE(SUM(d.units), 0) AS BIGINT) AS sold
FROM product_categories c FULL OUTER JOIN delivered d ON c.product_id = d.product_id
GROUP BY c.category
"""

CATEGORY_STATISTICS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, category ASC NULLS LAST) AS INTEGER) AS position,
       category, sold
FROM ({CATEGORY_TOTALS_SQL}) t
"""

MONTHLY_PRODUCT_UNITS_SQL = """
SELECT l.product_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN 0 ELSE l.quantity END) AS BIGINT) AS waiting
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
GROUP BY ALL
"""

ORDER_PRICE_AUDIT_SQL = """
WITH totals AS (
  SELECT o.order_id, o.price,
         CASE WHEN COUNT(l.line_id) FILTER (WHERE p.product_id IS NULL) > 0 THEN NULL
              ELSE COALESCE(SUM(CAST(l.quantity AS DECIMAL(20,0)) * p.price), 0) END AS line_total
  FROM shop_orders o
  LEFT JOIN order_lines l ON l.order_id = o.order_id
  LEFT JOIN products p ON p.product_id = l.product_id
  GROUP BY o.order_id, o.price
)
SELECT order_id, price, CAST(line_total AS DECIMAL(38,4)) AS line_total,
       CAST(price - line_total AS DECIMAL(38,4)) AS difference
FROM totals WHERE line_total IS NULL OR price <> line_total
"""

TOP_PRODUCTS_BY_UNITS_SQL = """
WITH delivered AS (
  SELECT l.product_id, p.name, SUM(l.quantity) AS units
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  JOIN products p ON p.product_id = l.product_id
  WHERE o.status = 'COMPLETE' GROUP BY l.product_id, p.name HAVING SUM(l.quantity) > 0
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank,
       product_id, name, CAST(units AS BIGINT) AS units
FROM delivered ORDER BY units DESC, product_id LIMIT 10
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_email, COUNT(*) AS orders, CAST(SUM(price) AS DECIMAL(38,4)) AS spend,
       COUNT(*) FILTER (WHERE status = 'COMPLETE') AS complete,
       MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
FROM shop_orders GROUP BY customer_email
"""

# orders and lines as the change log leaves them: the last change of each row holds
STATISTICS_FROM_CHANGES_SQL = """
WITH changed_orders AS (
  SELECT order_id, arg_max(operation, change_id) AS operation,
         arg_max(struct_pack(status := status), change_id).status AS status
  FROM table_changes WHERE table_name = 'shop_orders' AND order_id IS NOT NULL GROUP BY order_id),
changed_lines AS (
  SELECT line_id, arg_max(operation, change_id) AS operation,
         arg_max(struct_pack(order_id := order_id, product_id := product_id, quantity := quantity), change_id) AS line
  FROM table_changes WHERE table_name = 'order_lines' AND line_id IS NOT NULL GROUP BY line_id),
orders_now AS (
  SELECT order_id, status FROM shop_orders ANTI JOIN changed_orders USING (order_id)
  UNION ALL SELECT order_id, status FROM changed_orders WHERE operation <> 'delete'),
lines_now AS (
  SELECT order_id, product_id, quantity FROM order_lines ANTI JOIN changed_lines USING (line_id)
  UNION ALL SELECT line.order_id, line.product_id, line.quantity FROM changed_lines WHERE operation <> 'delete')
SELECT l.product_id,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN COALESCE(l.quantity, 0) ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN 0 ELSE COALESCE(l.quantity, 0) END) AS BIGINT) AS waiting
FROM lines_now l JOIN orders_now o ON o.order_id = l.order_id
WHERE l.product_id IS NOT NULL
GROUP BY l.product_id
"""
