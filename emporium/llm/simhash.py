"""Near-duplicate detection on 64-bit SimHash fingerprints with covering locality-sensitive hashing.

Two documents are linked if their fingerprints differ in at most ``radius``
bits; groups are the connected components of these links.

Each bit position gets a non-zero vector of ``radius + 1`` bits, and each
non-zero vector ``v`` of that length gives a mask: the positions whose vector
has an odd scalar product with ``v``. The vectors of any ``radius`` differing
positions leave some ``v`` orthogonal to all of them, so every pair within the
radius agrees under at least one mask: no link is missed.

Equal fingerprints are merged first. Under each mask, fingerprints that agree
form a bucket. Buckets of up to :data:`SMALL_BUCKET` members are compared
directly. In larger ones each member is sent to all values that differ from it
in a few bits, and members are linked through the values where they meet, so
the work stays proportional to the bucket's size.
"""

from __future__ import annotations

import random
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from emporium.llm.common import map_batches, numbered, staged
from emporium.operators.components import connected_components

BITS = 64
HASH_SEED = 42
SMALL_BUCKET = 64
#: Shingle hashes that are summed at a time, so that a very long text needs no more memory.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Bit i is 1 if it is set in more than half of the shingles' hashes; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    ones = np.zeros(BITS, dtype=np.int64)
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    for begin in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(hashes, dtype=np.uint64, count=min(HASHES_AT_ONCE, total - begin))
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Masks of which at least one hides any ``radius`` given bit positions."""
    vectors = [1 + i % ((1 << (radius + 1)) - 1) for i in range(BITS)]
    random.Random(seed).shuffle(vectors)
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 1 << (radius + 1))]


def _flips(mask: int, most: int) -> list[tuple[int, int]]:
    """All changes of up to ``most`` bits outside ``mask``, with the number of bits."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    return [(sum(c), k) for k in range(most + 1) for c in combinations(free, k)]


def fingerprint_links(prints: DataFrame, radius: int = 3, small_bucket: int = SMALL_BUCKET) -> DataFrame:
    """``a, b``: links between the distinct values of ``print`` that join all pairs within ``radius`` bits.

    Every pair is linked, directly or through other links.
    """
    spark = prints.sparkSession
    masks = covering_masks(radius)
    entries = prints.select("print", F.posexplode(F.array(
        *(F.col("print").bitwiseAND(F.lit(_signed(m)).cast("long")) for m in masks))).alias("mask", "bucket"))
    sizes = entries.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = staged(entries.join(sizes, ["mask", "bucket"]), "simhash")

    small = shared.filter(F.col("members") <= small_bucket)
    other = small.select("mask", "bucket", F.col("print").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    direct = (small.select("mask", "bucket", F.col("print").alias("a")).join(other, ["mask", "bucket"])
              .filter((F.col("a") < F.col("b")) & near).select("a", "b"))

    large = shared.filter(F.col("members") > small_bucket)
    if large.isEmpty():
        return direct.distinct()
    # a value within `less` bits of one member and `more` bits of another shows that they are within the radius
    less, more = radius // 2, radius - radius // 2
    flips = spark.createDataFrame([(i, _signed(change), k) for i, m in enumerate(masks) for change, k in _flips(m, more)],
                                  "mask int, change long, bits int")  # a few thousand rows, whatever the input
    met = staged(large.join(F.broadcast(flips), "mask").select(
        "print", "bits", F.col("print").bitwiseXOR(F.col("change")).alias("value")).distinct(), "simhash")
    hubs = met.filter(F.col("bits") <= less).groupBy("value").agg(F.min("print").alias("a"))
    through = met.join(hubs, "value").select("a", F.col("print").alias("b")).filter("a != b")
    return direct.unionByName(through).distinct()


def _rooted(rows: DataFrame, first: Column, radius: int) -> DataFrame:
    """``print, first, root``: each fingerprint's smallest ``first``, and the name of its group."""
    prints = staged(rows.groupBy("print").agg(F.min(first).alias("first")), "simhash")
    roots = connected_components(fingerprint_links(prints.select("print"), radius), "a", "b")
    return staged(prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")), "simhash")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every row.

    Returns ``doc_id, fingerprint, component_id``: 16 hex digits, and the
    smallest id in the row's group. One row per input row; rows with the same
    id share a group only if their texts are alike. Null and wordless texts
    have fingerprint zero and are linked like any other; a null id is never a
    group's smallest unless all are null. Other columns are not read.
    """
    def per_batch(ids, texts):
        return {"doc_id": ids, "print": [_signed(fingerprint(t or "", shingle_words)) for t in texts]}

    rows = staged(map_batches(docs.select(F.col(id_col), F.col(text_col)), per_batch, "doc_id long,print long"),
                  "simhash")
    rooted = _rooted(rows, F.col("doc_id"), radius)
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = staged(rooted.join(lowest, "root").select("print", "component_id"), "simhash")
    return rows.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group, all columns as they were.

    The row with the smallest id stays, a null id counting as the largest; of
    several rows with that id one stays.
    """
    columns = docs.columns
    docs, number = numbered(docs, "simhash")

    def per_batch(numbers, ids, texts):
        return {"number": numbers, "doc_id": ids, "print": [_signed(fingerprint(t or "", shingle_words)) for t in texts]}

    rows = staged(map_batches(docs.select(F.col(number), F.col(id_col), F.col(text_col)), per_batch,
                              "number long,doc_id long,print long"), "simhash")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    stay = _rooted(rows, first, radius).groupBy("root").agg(F.min("first").alias("first"))
    return docs.join(stay.select(F.col("first.number").alias(number)), number, "left_semi").select(*columns)
