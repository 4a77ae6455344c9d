"""Escrow jobs over the action log and the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.identifiers import normalize_address
from emporium.operators import escrow as ops
from emporium.session import work_folder
from emporium.sources.snapshots import write_snapshot
from emporium.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_actions"), read_table(spark, data_dir, "shop_orders")


def escrow_opening_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The escrow each order opens with."""
    return ops.opening_state(read_table(spark, data_dir, "shop_orders"))


def order_action_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stateless checks of each action: order id, then credentials or courier address."""
    actions, orders = _inputs(spark, data_dir)
    return ops.precheck(ops.dedupe_actions(actions), orders)


def escrow_final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's escrow after its whole action log."""
    actions, orders = _inputs(spark, data_dir)
    return ops.final_state(ops.milestones(actions, orders))


def escrow_action_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with its verdict and the escrow state before and after it."""
    actions, orders = _inputs(spark, data_dir)
    return ops.action_outcomes(actions, orders).drop("address", "due")


def payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment accepted or rejected, with the amount paid afterwards."""
    actions, orders = _inputs(spark, data_dir)
    return ops.payment_outcomes(ops.action_outcomes(actions, orders, only="pay"))


def pickup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each courier pick-up accepted or rejected, with the courier and status afterwards."""
    actions, orders = _inputs(spark, data_dir)
    return ops.pickup_outcomes(ops.action_outcomes(actions, orders, only="pick_up"))


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery confirmation accepted or rejected, with the status afterwards."""
    actions, orders = _inputs(spark, data_dir)
    return ops.delivery_outcomes(ops.action_outcomes(actions, orders, only="confirm"))


def settlement_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner and courier shares of every closed escrow, in whole wei."""
    return ops.settlement_payouts(escrow_final_state(spark, data_dir))


def order_status_updates(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the orders with moved statuses as a new snapshot and return it."""
    actions, orders = _inputs(spark, data_dir)
    updated = ops.status_updates(orders, ops.milestones(actions, orders))
    root = output_dir or work_folder(spark, "order_status_updates")
    return spark.read.parquet(write_snapshot(updated, root, "shop_orders"))


def order_status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored status differs from the status the log implies."""
    actions, orders = _inputs(spark, data_dir)
    return ops.status_drift(orders, ops.final_state(ops.milestones(actions, orders)))


def courier_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and wei earned per courier account."""
    return ops.courier_earnings(escrow_final_state(spark, data_dir))


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from order creation to confirmation, with pay and pick-up times."""
    actions, orders = _inputs(spark, data_dir)
    return ops.delivery_lead_times(ops.milestones(actions, orders), orders)


def escrow_daily_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """At the end of every day, how many orders wait, travel and are delivered, and the money that the escrow holds."""
    actions, orders = _inputs(spark, data_dir)
    return ops.daily_position(ops.milestones(actions, orders), orders)


def request_log_dedup(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the action log with one row per seq as a table and return it."""
    actions = read_table(spark, data_dir, "order_actions")
    root = output_dir or work_folder(spark, "request_log_dedup")
    return spark.read.parquet(write_snapshot(ops.dedupe_actions(actions), root, "order_actions"))


def address_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical account address of every action, or null when malformed."""
    actions = ops.dedupe_actions(read_table(spark, data_dir, "order_actions"))
    return actions.select("seq", F.col("address").alias("address_raw"),
                          normalize_address(F.col("address")).alias("address"))


ESCROW_OPENING_STATE_SQL = """
SELECT order_id, price, 'CREATED' AS status,
       CASE WHEN lower(buyer_address) LIKE '0x%' THEN lower(buyer_address)
            ELSE '0x' || lower(buyer_address) END AS buyer,
       '0x' || repeat('0', 40) AS courier,
       CAST(floor(price) AS DECIMAL(30,0)) AS due, CAST(0 AS DECIMAL(30,0)) AS paid, false AS closed
FROM shop_orders
"""

ADDRESS_NORMALIZATION_SQL = """
SELECT DISTINCT seq, address AS address_raw,
       CASE WHEN regexp_full_match(address, '(0[xX])?[0-9a-fA-F]{40}')
            THEN '0x' || lower(right(address, 40)) END AS address
FROM order_actions
"""

ORDER_ACTION_PRECHECK_SQL = """
WITH acts AS (
  SELECT DISTINCT seq, action, order_id_raw, address, credential_state,
         TRY_CAST(NULLIF(regexp_extract(order_id_raw, '^\\s*\\+?([0-9]+)\\s*$', 1), '') AS BIGINT) AS parsed
  FROM order_actions
), resolved AS (
  SELECT a.*, o.order_id FROM acts a LEFT JOIN shop_orders o ON o.order_id = a.parsed AND a.parsed > 0
)
SELECT seq, action, order_id,
       CASE WHEN order_id_raw IS NULL THEN 'Missing order id.'
            WHEN order_id IS NULL THEN 'Invalid order id.' END AS id_error,
       CASE WHEN order_id IS NULL THEN NULL
            WHEN action = 'pick_up' THEN
              CASE WHEN address IS NULL OR address = '' THEN 'Missing address.'
                   WHEN NOT regexp_full_match(address, '(0[xX])?[0-9a-fA-F]{40}') THEN 'Invalid address.' END
            ELSE
              CASE WHEN credential_state IS NULL OR credential_state = 'NO_KEYS' THEN 'Missing keys.'
                   WHEN credential_state = 'NO_PASSPHRASE' THEN 'Missing passphrase.'
                   WHEN credential_state = 'BAD_JSON' THEN 'Invalid customer account.'
                   WHEN credential_state <> 'OK' THEN 'Invalid credentials.' END
       END AS field_error
FROM resolved
"""

# Milestones of every order (first accepted pay, pick-up and confirm), from which
# every state and verdict below follows.
_MILESTONES_CTE = """
WITH opened AS (
  SELECT order_id, price, created_at, customer_email,
         CASE WHEN lower(buyer_address) LIKE '0x%' THEN lower(buyer_address)
              ELSE '0x' || lower(buyer_address) END AS buyer,
         CAST(floor(price) AS DECIMAL(30,0)) AS due
  FROM shop_orders
), acts AS (
  SELECT DISTINCT seq, sent_at, action, order_id_raw, address, credential_state, balance,
         CASE WHEN TRY_CAST(NULLIF(regexp_extract(order_id_raw, '^\\s*\\+?([0-9]+)\\s*$', 1), '') AS BIGINT) > 0
              THEN TRY_CAST(NULLIF(regexp_extract(order_id_raw, '^\\s*\\+?([0-9]+)\\s*$', 1), '') AS BIGINT)
         END AS parsed
  FROM order_actions
), usable AS (
  SELECT a.*, o.order_id, o.price, o.buyer, o.due FROM acts a JOIN opened o ON o.order_id = a.parsed
), pays AS (
  SELECT order_id, MIN(seq) AS pay_seq, arg_min(sent_at, seq) AS paid_at FROM usable
  WHERE action = 'pay' AND credential_state = 'OK' AND balance >= price AND lower(address) = buyer AND due <> 0
  GROUP BY order_id
), pickups AS (
  SELECT u.order_id, MIN(u.seq) AS pickup_seq, arg_min('0x' || lower(right(u.address, 40)), u.seq) AS courier,
         arg_min(u.sent_at, u.seq) AS picked_at
  FROM usable u LEFT JOIN pays p ON p.order_id = u.order_id
  WHERE u.action = 'pick_up' AND regexp_full_match(u.address, '(0[xX])?[0-9a-fA-F]{40}')
    AND (u.due = 0 OR u.seq > p.pay_seq)
  GROUP BY u.order_id
), confirms AS (
  SELECT u.order_id, MIN(u.seq) AS confirm_seq, arg_min(u.sent_at, u.seq) AS confirmed_at
  FROM usable u JOIN pickups k ON k.order_id = u.order_id
  WHERE u.action = 'confirm' AND u.credential_state = 'OK' AND lower(u.address) = u.buyer
    AND u.seq > k.pickup_seq AND k.courier <> '0x' || repeat('0', 40)
  GROUP BY u.order_id
), stones AS (
  SELECT o.*, p.pay_seq, p.paid_at, k.pickup_seq, k.courier, k.picked_at, c.confirm_seq, c.confirmed_at
  FROM opened o LEFT JOIN pays p ON p.order_id = o.order_id LEFT JOIN pickups k ON k.order_id = o.order_id
  LEFT JOIN confirms c ON c.order_id = o.order_id
), final AS (
  SELECT order_id,
         CASE WHEN confirm_seq IS NOT NULL THEN 'COMPLETE' WHEN pickup_seq IS NOT NULL THEN 'PENDING'
              ELSE 'CREATED' END AS status,
         due, CAST(CASE WHEN due = 0 OR pay_seq IS NOT NULL THEN due ELSE 0 END AS DECIMAL(30,0)) AS paid,
         COALESCE(courier, '0x' || repeat('0', 40)) AS courier, confirm_seq IS NOT NULL AS closed
  FROM stones
), steps AS (
  SELECT a.seq, a.action, a.order_id_raw, a.address, a.credential_state, a.balance, s.*,
         CASE WHEN a.credential_state IS NULL OR a.credential_state = 'NO_KEYS' THEN 'Missing keys.'
              WHEN a.credential_state = 'NO_PASSPHRASE' THEN 'Missing passphrase.'
              WHEN a.credential_state = 'BAD_JSON' THEN 'Invalid customer account.'
              WHEN a.credential_state <> 'OK' THEN 'Invalid credentials.' END AS key_error,
         COALESCE(s.confirm_seq < a.seq, false) AS closed_before,
         s.due = 0 OR COALESCE(s.pay_seq < a.seq, false) AS paid_before,
         s.due = 0 OR COALESCE(s.pay_seq <= a.seq, false) AS paid_after,
         CASE WHEN s.confirm_seq < a.seq THEN 'COMPLETE' WHEN s.pickup_seq < a.seq THEN 'PENDING'
              ELSE 'CREATED' END AS status_before,
         CASE WHEN s.confirm_seq <= a.seq THEN 'COMPLETE' WHEN s.pickup_seq <= a.seq THEN 'PENDING'
              ELSE 'CREATED' END AS status_after,
         COALESCE(lower(a.address) = s.buyer, false) AS same_buyer,
         CASE WHEN a.order_id_raw IS NULL THEN 'Missing order id.'
              WHEN s.order_id IS NULL THEN 'Invalid order id.' END AS id_error
  FROM acts a LEFT JOIN stones s ON s.order_id = a.parsed
)
"""

ESCROW_FINAL_STATE_SQL = _MILESTONES_CTE + "SELECT * FROM final"

PAYMENT_OUTCOMES_SQL = _MILESTONES_CTE + """
SELECT seq, order_id,
       COALESCE(id_error, key_error, CASE
         WHEN balance IS NULL OR balance < price THEN 'Insufficient funds.'
         WHEN closed_before THEN 'The contract has been closed.'
         WHEN NOT same_buyer THEN 'Invalid customer account.'
         WHEN paid_before THEN 'Transfer already complete.' END) AS error,
       CASE WHEN order_id IS NOT NULL THEN CAST(CASE WHEN paid_after THEN due ELSE 0 END AS DECIMAL(30,0)) END
         AS paid_after
FROM steps WHERE action = 'pay'
"""

PICKUP_OUTCOMES_SQL = _MILESTONES_CTE + """
SELECT seq, order_id, error,
       CASE WHEN error IS NULL THEN '0x' || lower(right(address, 40)) END AS courier,
       CASE WHEN order_id IS NOT NULL THEN status_after END AS status_after
FROM (
  SELECT *, COALESCE(id_error, CASE
           WHEN status_before <> 'CREATED' THEN 'Invalid order id.'
           WHEN address IS NULL OR address = '' THEN 'Missing address.'
           WHEN NOT regexp_full_match(address, '(0[xX])?[0-9a-fA-F]{40}') THEN 'Invalid address.'
           WHEN NOT paid_before THEN 'Transfer not complete.'
           WHEN closed_before THEN 'The contract has been closed.' END) AS error
  FROM steps WHERE action = 'pick_up'
)
"""

DELIVERY_OUTCOMES_SQL = _MILESTONES_CTE + """
SELECT seq, order_id,
       COALESCE(id_error, CASE WHEN status_before <> 'PENDING' THEN 'Invalid order id.' END, key_error, CASE
         WHEN NOT paid_before THEN 'Transfer not complete.'
         WHEN closed_before THEN 'The contract has been closed.'
         WHEN NOT same_buyer THEN 'Invalid customer account.'
         WHEN COALESCE(CASE WHEN pickup_seq < seq THEN courier END, '0x' || repeat('0', 40))
              = '0x' || repeat('0', 40) THEN 'Delivery not complete.' END) AS error,
       CASE WHEN order_id IS NOT NULL THEN status_after END AS status_after
FROM steps WHERE action = 'confirm'
"""

SETTLEMENT_PAYOUTS_SQL = _MILESTONES_CTE + """
SELECT order_id, courier, paid,
       CAST(CAST(paid AS HUGEINT) * 4 // 5 AS DECIMAL(30,0)) AS owner_share,
       CAST(CAST(paid AS HUGEINT) // 5 AS DECIMAL(30,0)) AS courier_share,
       CAST(CAST(paid AS HUGEINT) - CAST(paid AS HUGEINT) * 4 // 5 - CAST(paid AS HUGEINT) // 5 AS DECIMAL(30,0))
         AS residual
FROM final WHERE closed
"""

ORDER_STATUS_UPDATES_SQL = _MILESTONES_CTE + """
SELECT o.order_id, o.price, CASE WHEN f.status = 'CREATED' THEN o.status ELSE f.status END AS status,
       o.created_at, o.customer_email, o.buyer_address
FROM shop_orders o JOIN final f ON f.order_id = o.order_id
"""

ORDER_STATUS_DRIFT_SQL = _MILESTONES_CTE + """
SELECT o.order_id, o.status AS stored_status, f.status AS derived_status
FROM shop_orders o JOIN final f ON f.order_id = o.order_id WHERE o.status IS DISTINCT FROM f.status
"""

COURIER_EARNINGS_SQL = _MILESTONES_CTE + """
SELECT courier, COUNT(*) AS deliveries, CAST(SUM(CAST(paid AS HUGEINT) // 5) AS DECIMAL(38,0)) AS earned
FROM final WHERE closed GROUP BY courier
"""

DELIVERY_LEAD_TIMES_SQL = _MILESTONES_CTE + """
SELECT order_id, created_at, paid_at, picked_at, confirmed_at,
       (epoch_us(confirmed_at) - epoch_us(created_at)) / 3600000000.0 AS hours_to_confirm
FROM stones WHERE confirm_seq IS NOT NULL
"""

DELIVERY_QUEUE_SQL = _MILESTONES_CTE + """
SELECT f.order_id AS id, o.customer_email AS email
FROM final f JOIN shop_orders o ON o.order_id = f.order_id WHERE f.status = 'CREATED'
"""

LIVE_PRODUCT_STATISTICS_SQL = _MILESTONES_CTE + """
SELECT p.name,
       CAST(SUM(CASE WHEN f.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN f.status = 'COMPLETE' THEN 0 ELSE l.quantity END) AS BIGINT) AS waiting
FROM order_lines l JOIN final f ON f.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
"""

REQUEST_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM order_actions"


def escrow_monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per creation month and how far the escrow log took them."""
    actions, orders = _inputs(spark, data_dir)
    return ops.monthly_funnel(ops.milestones(actions, orders), orders)


def action_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each kind of escrow action is rejected, per message."""
    actions, orders = _inputs(spark, data_dir)
    return ops.rejection_counts(ops.action_outcomes(actions, orders))


ESCROW_MONTHLY_FUNNEL_SQL = _MILESTONES_CTE + """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE due = 0 OR pay_seq IS NOT NULL) AS paid,
       COUNT(*) FILTER (WHERE pickup_seq IS NOT NULL) AS picked_up,
       COUNT(*) FILTER (WHERE confirm_seq IS NOT NULL) AS delivered
FROM stones GROUP BY 1
"""

ACTION_REJECTION_COUNTS_SQL = f"""
WITH errors AS (
  SELECT 'pay' AS action, error FROM ({PAYMENT_OUTCOMES_SQL})
  UNION ALL SELECT 'pick_up', error FROM ({PICKUP_OUTCOMES_SQL})
  UNION ALL SELECT 'confirm', error FROM ({DELIVERY_OUTCOMES_SQL})
)
SELECT action, error, COUNT(*) AS actions FROM errors WHERE error IS NOT NULL GROUP BY action, error
"""
