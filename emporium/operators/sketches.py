"""Distinct counts, quantiles and heavy hitters over the order data.

Distinct counts are exact, in two aggregation stages: distinct
(group, customer) pairs first (partially de-duplicated before their
shuffle), then a count per group. A HyperLogLog sketch would need less
memory but cannot promise a bounded error for every group: among thousands of
small groups a few always lose a customer to a register collision (5 counted
as 4 is a 20% error). Quantiles use Spark's quantile summaries
(``percentile_approx``), whose rank error is at most 1/10000 of the group,
because exact percentiles would sort every month in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01


def distinct_buyers_per_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    joined = lines.select("order_id", "product_id").join(orders.select("order_id", "customer_email"), "order_id")
    pairs = joined.select("product_id", "customer_email").distinct()
    return pairs.groupBy("product_id").agg(F.count("customer_email").cast("double").alias("buyers"))


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    quantiles = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_month = orders.groupBy(month).agg(F.count(F.lit(1)).alias("orders"), quantiles.alias("_q"))
    return per_month.select("month", "orders",
                            *[F.col("_q")[i].cast("decimal(18,4)").alias(name)
                              for i, name in enumerate(["p50", "p90", "p99"])])


def heavy_hitters(lines: DataFrame, threshold: float = HEAVY_SHARE) -> DataFrame:
    """Products on at least ``threshold`` of all order lines, with their share.

    Counts are exact (a per-product count aggregates partially before the
    shuffle); the total is a single scalar.
    """
    total = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    share = (F.col("_n") / F.lit(float(max(total, 1)))).alias("share")
    return counts.where(F.col("_n") >= F.lit(threshold * total)).select("product_id", share)


def daily_active_customers(requests: DataFrame) -> DataFrame:
    pairs = requests.select(F.to_date("received_at").alias("day"), "customer_email").distinct()
    return pairs.groupBy("day").agg(F.count("customer_email").cast("double").alias("customers"))
