"""Rows the shop database's constraints would refuse.

Rules: ``null`` (a null in any column), ``duplicate_key`` (a primary key seen
twice), ``duplicate_name`` (product name or user email seen twice ignoring
case), ``orphan`` (a reference to a missing row) and ``too_long`` (text over
256 characters). Each row is reported by its first column as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.text import text_key

MAX_TEXT = 256
PARTS = 128
KEYED_TABLES = ["products", "users", "roles", "shop_orders", "order_lines"]
# (table, column, referenced table, referenced column)
REFERENCES = [("product_categories", "product_id", "products", "product_id"),
              ("order_lines", "product_id", "products", "product_id"),
              ("order_lines", "order_id", "shop_orders", "order_id"),
              ("user_roles", "user_id", "users", "user_id"),
              ("user_roles", "role_id", "roles", "role_id")]
NAME_COLUMNS = {"products": "name", "users": "email"}


def _report(df: DataFrame, table: str, rule: str) -> DataFrame:
    key = df.columns[0]
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col(key).cast("string").alias("row_key"))


def _dealt(df: DataFrame, column: str) -> DataFrame:
    """Rows dealt by ``column`` into a fixed number of parts.

    Ids pack to a fraction of the memory that they take when counted or sorted, so parts
    that are merged by their packed size would be far too large for one task.
    """
    return df.repartition(PARTS, column)


def refused_values(table: str, df: DataFrame) -> DataFrame:
    """Rows with a null in any column or with text over the limit, found in one scan."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > MAX_TEXT, F.lit(False)) for c in texts], F.lit(False))
    rules = F.array_compact(F.array(F.when(any_null, F.lit("null")), F.when(too_long, F.lit("too_long"))))
    return df.where(any_null | too_long).select(
        F.lit(table).alias("table_name"), F.explode(rules).alias("rule"), F.col(df.columns[0]).cast("string").alias("row_key"))


def duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    key = df.columns[0]
    dupes = _dealt(df.select(key).where(F.col(key).isNotNull()), key).groupBy(key).count().where(F.col("count") > 1).select(key)
    return _report(dupes, table, "duplicate_key")


def duplicate_names(table: str, df: DataFrame, column: str) -> DataFrame:
    key = df.columns[0]
    keyed = df.select(key, text_key(column).alias("_name")).where(F.col("_name").isNotNull())
    repeated = keyed.groupBy("_name").count().where(F.col("count") > 1).select("_name")
    return _report(keyed.join(repeated, "_name", "left_semi").select(key), table, "duplicate_name")


def orphans(table: str, df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    key = df.columns[0]
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    children = df.select(*dict.fromkeys((key, column))).where(F.col(column).isNotNull())
    missing = _dealt(children, column).join(_dealt(parents, column), column, "left_anti")
    return _report(missing.select(key), table, "orphan")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every refused row of the given tables, one row per (table, rule, key)."""
    parts = []
    for name, df in tables.items():
        parts.append(refused_values(name, df))
        if name in KEYED_TABLES:
            parts.append(duplicate_keys(name, df))
        if name in NAME_COLUMNS:
            parts.append(duplicate_names(name, df, NAME_COLUMNS[name]))
    for table, column, parent, parent_column in REFERENCES:
        if table in tables and parent in tables:
            parts.append(orphans(table, tables[table], column, tables[parent], parent_column))
    return reduce(DataFrame.unionByName, parts).distinct()
