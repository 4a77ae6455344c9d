"""Reading a database table in parallel, one id range per task.

``spark.read.jdbc`` with explicit predicates runs one query per predicate.
The ranges come from cut points; the first and last ranges are open-ended
and null ids get their own predicate, so every row is read exactly once
whatever the id distribution (sparse ids only make some ranges smaller).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emporium.sources.tables import check_schema


def id_range_predicates(column: str, cut_points: list[int]) -> list[str]:
    """WHERE clauses that split ``column`` at the sorted ``cut_points``."""
    points = sorted(set(cut_points))
    if not points:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {points[0]}"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(points, points[1:])]
    preds += [f"{column} >= {points[-1]}", f"{column} IS NULL"]
    return preds


def even_cut_points(low: int, high: int, parts: int) -> list[int]:
    """``parts - 1`` cut points spreading [low, high] evenly."""
    if parts <= 1 or high <= low:
        return []
    step = (high - low) / parts
    return sorted({int(low + step * i) for i in range(1, parts)})


def read_jdbc_by_id_ranges(spark: SparkSession, url: str, table: str, id_column: str,
                           schema: T.StructType, parts: int, properties: dict[str, str]) -> DataFrame:
    """Read ``table`` in ``parts`` id ranges and check it against ``schema``."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds",
        properties=properties).first()
    cuts = [] if bounds["lo"] is None else even_cut_points(int(bounds["lo"]), int(bounds["hi"]), parts)
    df = spark.read.jdbc(url, table, predicates=id_range_predicates(id_column, cuts), properties=properties)
    check_schema(df.schema, schema, table)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
