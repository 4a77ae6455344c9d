"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import work_folder

#: White space is these six ASCII characters everywhere in this package; words are the runs between them.
SPACE_CLASS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{SPACE_CLASS}]+"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and later steps see fixed rows in fixed files.
    """
    spark: SparkSession = df.sparkSession
    folder = work_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def words(text: str | Column) -> Column:
    """The words of a text as an array; a null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def map_batches(df: DataFrame, per_batch: Callable[..., dict[str, list]], schema: str) -> DataFrame:
    """Run ``per_batch(*columns as lists)`` on every Arrow batch of ``df``.

    It returns the output columns as lists (or Arrow arrays) keyed by name.
    """
    names = [part.split()[0] for part in schema.split(",")]
    arrow = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
             "double": pa.float64(), "binary": pa.binary()}
    fields = pa.schema([(part.split()[0], arrow[part.split()[1]]) for part in schema.split(",")])

    def run(batches):
        for batch in batches:
            out = per_batch(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(out[n], type=fields.field(n).type) for n in names],
                                             schema=fields)

    return df.mapInArrow(run, schema)


def ragged(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begin, begin + 1, ...`` for each pair of a beginning and a count, end to end."""
    return np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until it clashes with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``df`` stored with a unique number in each row, and the name of that column.

    Ids may be null or repeated; the number always tells rows apart.
    """
    number = unused_name(df, "row_number")
    return staged(df.withColumn(number, F.monotonically_increasing_id()), purpose), number
