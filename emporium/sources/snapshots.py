"""Snapshot folders and JSON documents.

Tables are never changed in place. Each write goes to a fresh folder
``<root>/<name>/snapshot=<id>``; Spark's commit protocol writes ``_SUCCESS``
only after every task has committed, so readers take the newest folder that
has it and a reader never sees a half-written table. Older snapshots stay
until an operator removes them.

Jobs that only add rows (new products, orders, lines, users) write just the
added rows as table ``<name>_added``; the table after the job is the table it
read plus those rows (:func:`with_added_rows`), so a write costs the new rows,
not the whole table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_last_stamp = 0


def new_snapshot_folder(root: str, name: str) -> str:
    """A fresh folder whose name sorts after those of all earlier writes (nanoseconds since 1970)."""
    global _last_stamp
    _last_stamp = max(time.time_ns(), _last_stamp + 1)
    return f"{root.rstrip('/')}/{name}/snapshot={_last_stamp:020d}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new snapshot folder of table ``name`` and return its path."""
    folder = new_snapshot_folder(root, name)
    df.write.mode("errorifexists").format(fmt).save(folder)
    return folder


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def complete_snapshots(spark: SparkSession, root: str, name: str) -> list[str]:
    """Paths of all complete snapshots of ``name`` under ``root``, oldest first."""
    fs, base = _hadoop_path(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    complete = []
    for status in fs.listStatus(base):
        path = status.getPath()
        if status.isDirectory() and path.getName().startswith("snapshot="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
            if fs.exists(marker):
                complete.append(path.toString())
    return sorted(complete)


def latest_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete snapshot of ``name`` under ``root``, if any."""
    return max(complete_snapshots(spark, root, name), default=None)


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    folder = latest_snapshot(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"no complete snapshot of {name} under {root}")
    return spark.read.format(fmt).load(folder)


def json_documents(df: DataFrame, key_cols: list[str], fields: list[str]) -> DataFrame:
    """One JSON object per row, holding ``fields``; ``key_cols`` are kept beside it."""
    return df.select(*key_cols, F.to_json(F.struct(*fields)).alias("json"))


def envelope_document(values: DataFrame, key: str, order_col: str, value_col: str) -> DataFrame:
    """One-row JSON document ``{key: [value, ...]}`` in ``order_col`` order.

    The whole array is assembled in one group, so this is meant for results
    bounded by a vocabulary (such as the category ranking), not by the data.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                   F.col(value_col).alias("v"))))
    doc = F.to_json(F.struct(F.transform(ordered, lambda e: e["v"]).alias(key)),
                    {"ignoreNullFields": "false"})
    return values.agg(doc.alias("json"))


def added_table(name: str) -> str:
    return f"{name}_added"


def write_added(df: DataFrame, root: str, name: str) -> str:
    """Write rows appended to table ``name`` as a new snapshot of ``<name>_added``."""
    return write_snapshot(df, root, added_table(name))


def with_added_rows(spark: SparkSession, table: DataFrame, root: str, name: str) -> DataFrame:
    """``table`` plus the rows of all complete ``<name>_added`` snapshots under ``root``.

    A job that reads its tables through this function starts from everything
    that earlier runs appended.
    """
    folders = complete_snapshots(spark, root, added_table(name))
    if not folders:
        return table
    return table.unionByName(spark.read.schema(table.schema).parquet(*folders))
