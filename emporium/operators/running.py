"""Running totals per key, for keys of any size.

A window over a key sorts all its rows in one task, so a key with a third of the
rows holds up the whole job. Here rows are dealt by key and order into even
blocks. Each block sums its own rows, and a key that reaches over several blocks
gets the totals of its earlier blocks added. At most one key per block does so
at either end, so these carried totals number two per block and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_root


def with_running_totals(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, Column],
                        blocks: int | None = None) -> DataFrame:
    """Add for each entry of ``totals`` its sum over the key's rows up to and including each row.

    ``order`` must tell the rows of a key apart; keys are not null. The rows are
    stored in the checkpoint folder once, so every step sees the same blocks.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.withColumns(totals).repartitionByRange(blocks, *keys, *order)
                .withColumn("_block", F.spark_partition_id()).checkpoint())
    first_keys = (laid_out.groupBy("_block").agg(F.min(F.struct(*keys)).alias("first"))
                  .select(*(F.col(f"first.{k}").alias(k) for k in keys)).distinct())
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (laid_out.join(F.broadcast(first_keys), keys, "left_semi").groupBy("_block", *keys)
               .agg(*(F.sum(name).alias(name) for name in totals))
               .select("_block", *keys, *(F.sum(name).over(earlier).alias(f"_carried_{name}") for name in totals)))
    own = Window.partitionBy("_block", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = laid_out.withColumns({name: F.sum(name).over(own) for name in totals})
    joined = summed.join(F.broadcast(carried), ["_block", *keys], "left")
    return joined.withColumns({name: F.col(name) + F.coalesce(F.col(f"_carried_{name}"), F.lit(0)) for name in totals}).select(
        *df.columns, *(name for name in totals if name not in df.columns))
