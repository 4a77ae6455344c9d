"""Reproducible shuffle of a corpus into shards.

Every row has a global row number (its rank by id). A keyed Feistel network
permutes these numbers, so a row's place in the shuffled order follows from its
number, the number of rows and the seed alone: place ``p`` lies in shard
``p % shards`` at slot ``p // shards``. Shards differ by one row at most. A
reader can compute where any row went, or which row is at a place, without a
lookup table (:func:`permuted` is a bijection).

The network works on pairs of digits in base ``ceil(sqrt(n))``. Results at or
above ``n`` are permuted again until they fall below it (cycle walking).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import numbered, unused_name
from emporium.operators.numbering import with_row_numbers

ROUNDS = 6
#: Steps of the cycle walk. At most 2 in sqrt(n) numbers need another step, so this many never run out in practice;
#: if they did, the job would fail rather than misplace a row.
WALK = 24


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of row ``number`` (0 to n - 1) in the shuffled order, also 0 to n - 1."""
    base = F.lit(math.isqrt(max(n - 1, 0)) + 1).cast("long")

    def feistel(x: Column) -> Column:
        halves = F.aggregate(
            F.array(*(F.lit(seed * ROUNDS + r).cast("long") for r in range(ROUNDS))),
            F.struct(((x - x % base) / base).cast("long").alias("l"), (x % base).alias("r")),
            lambda s, key: F.struct(s["r"].alias("l"), ((s["l"] + F.pmod(F.xxhash64(s["r"], key), base)) % base).alias("r")))
        return halves["l"] * base + halves["r"]

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), feistel(number),
                         lambda x, _: F.when(x < n, x).otherwise(feistel(x)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Give every row its shard and slot.

    Returns ``doc_id, size, text_crc32, row_number, shard, slot`` and the columns
    ``keep``, which must not clash with these. ``size`` is
    the text's length in UTF-8 bytes plus 8 for the id. Rows are numbered by
    id, then checksum and size, so equal rows share nothing but are
    interchangeable; null ids come first and a null text has no bytes. With
    fewer rows than shards some shards stay empty. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *keep)
    numbered = with_row_numbers(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], start=0)
    n = numbered.count()
    place = permuted(F.col("row_number"), n, seed)
    return (numbered.withColumn("place", place)
            .select("doc_id", "size", "text_crc32", "row_number",
                    F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                    ((F.col("place") - F.pmod("place", F.lit(shards))) / shards).cast("long").alias("slot"), *keep))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", files_per_shard: int = 1) -> None:
    """Write ``docs`` as one folder per shard, rows in slot order.

    The columns ``shard`` and ``slot`` are added to the files, in place of any
    of these names. Rows with null or repeated ids are written like all others.
    """
    rows, number = numbered(docs.drop(*(c for c in docs.columns if c.lower() in ("shard", "slot"))), "sharding")
    key = unused_name(rows, "shuffled_row")
    places = assign_shards(rows.withColumnRenamed(number, key), shards, seed, id_col, text_col, keep=(key,)).select(
        F.col(key).alias(number), "shard", "slot")
    (rows.join(places, number).drop(number)
     .repartitionByRange(shards * files_per_shard, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
