"""Sales jobs: recommendations and the demand forecast."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import forecast, recommendations
from emporium.session import checkpoint_root
from emporium.sources.tables import read_table


def bought_together(spark: SparkSession, data_dir: str, min_together: int = 2) -> DataFrame:
    """For every product the five products most closely tied to it in customers' orders."""
    return recommendations.bought_together(read_table(spark, data_dir, "order_lines"), min_together)


def demand_forecast(spark: SparkSession, data_dir: str, month: datetime.date | None = None) -> DataFrame:
    """Units of each product that customers will order in ``month``, by default the last month with orders."""
    checkpoint_root(spark)
    return forecast.demand_forecast(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "shop_orders"), month)


# The squares decide the rank, as equal similarities must tie exactly.
BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, COUNT(*)::HUGEINT AS orders FROM b GROUP BY 1),
t AS (SELECT x.product_id, y.product_id AS other, COUNT(*)::HUGEINT AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 2),
r AS (SELECT t.*, p.orders AS a, q.orders AS b, CAST(ROW_NUMBER() OVER (PARTITION BY t.product_id
        ORDER BY together * together // q.orders DESC,
                 (together * together % q.orders) * 1000000000000000000 // q.orders DESC, other) AS INT) AS rank
      FROM t JOIN n p ON p.product_id = t.product_id JOIN n q ON q.product_id = t.other)
SELECT product_id, rank, other AS other_product_id, CAST(together AS BIGINT) AS together, together / SQRT(a * b) AS similarity
FROM r WHERE rank <= 5
"""
