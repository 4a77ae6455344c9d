"""Dense, ordered row numbers without funnelling rows through one task.

A global ``row_number()`` window sorts every row in a single task. Here rows
are range-partitioned on the ordering columns and sorted within partitions;
each partition counts its rows, the per-partition counts (one row per
partition, a size bounded by the partition count) become offsets, and every
row's number is its partition's offset plus its position inside the
partition. The range-partitioned, sorted rows are checkpointed to the
session's checkpoint folder first, so both uses of them see one fixed layout
(no re-planning or re-coalescing can shift a partition index). The ordering
columns must identify rows uniquely so that the numbering is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_row_numbers(df: DataFrame, order: list[Column], column: str = "row_number",
                     start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``column`` = start + 0-based rank of each row under ``order``.

    ``order`` holds sort expressions (``F.col("seq")``, ``F.desc("sold")``...).
    ``start`` may be a literal or a column that is constant over the rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    laid_out = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    ranged = (laid_out.withColumn("_rowid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_rowid"), _PARTITION_SHIFT)))
    ranged = ranged.withColumn(
        "_pos", F.col("_rowid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(column, (start_col + F.coalesce(F.col("_offset"), F.lit(0))
                                 + F.col("_pos")).cast("bigint"))
            .drop("_rowid", "_part", "_pos", "_offset"))
