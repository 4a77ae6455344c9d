"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import work_folder


def _stored(df: DataFrame) -> DataFrame:
    folder = work_folder(df.sparkSession, "components")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component``: for every linked node the smallest node that it reaches.

    Links are rewired in turns towards the smallest neighbour until each
    component is a star around its smallest node, which takes a number of turns
    that grows with the logarithm of its size. A node's minimum is aggregated
    and joined back, so a node with very many links never becomes one group.
    Each turn is stored in the checkpoint folder. Links of a node to itself or
    to null are ignored; a node without others is not in the result.
    """
    a, b = F.col(left), F.col(right)
    edges = _stored(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = _stored(large)
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.withColumnRenamed("m", "v")))
        edges = _stored(small.distinct())
