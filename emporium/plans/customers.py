"""Customer jobs over the stored orders: retention and shared identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import customers as ops
from emporium.sources.tables import read_table


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """By month of first order, how many customers order again in each later month and what they spend."""
    return ops.customer_retention(read_table(spark, data_dir, "shop_orders"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer emails grouped by the payment accounts that they share."""
    return ops.customer_identity_groups(read_table(spark, data_dir, "shop_orders"))


CUSTOMER_RETENTION_SQL = """
WITH o AS (
  SELECT lower(customer_email) AS customer, CAST(date_trunc('month', created_at) AS DATE) AS month, price
  FROM shop_orders WHERE customer_email IS NOT NULL AND created_at IS NOT NULL
), firsts AS (SELECT customer, MIN(month) AS cohort FROM o GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS customers FROM firsts GROUP BY 1),
spent AS (
  SELECT cohort, month, COUNT(DISTINCT customer) AS active, SUM(price) AS spend
  FROM o JOIN firsts USING (customer) GROUP BY 1, 2
), grid AS (
  SELECT cohort, customers, CAST(unnest(generate_series(CAST(cohort AS TIMESTAMP),
    (SELECT date_trunc('month', MAX(created_at)) FROM shop_orders), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes
)
SELECT cohort, month, customers, COALESCE(active, 0) AS active, CAST(COALESCE(spend, 0) AS DECIMAL(38,4)) AS spend
FROM grid LEFT JOIN spent USING (cohort, month)
"""
