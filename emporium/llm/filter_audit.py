"""What each quality filter removes, in every order in which filters can run.

A document that fails several filters is removed by the first of them. So what a
filter costs, and whether it is needed at all, depends on those before it.

Every filter has posting lists: the sorted row numbers of the documents that
fail it, apart for each part of the corpus and each range of row numbers. One
filter's removals behind a set of others are its list without theirs. These
differences are found by merging the lists in one pass, skipping ahead by
doubling steps. Sizes of all ranges are then summed, and every order of the
filters reads its figures from the same sums.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.common import map_batches, numbered

FILTERS = "ABCDE"
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", frozenset(b"#$%&*|")
#: Row numbers in a range: no task gets longer lists than this for a part.
RANGE_BITS = 16


def failed_by_text(text: str) -> tuple[bool, bool, bool, bool]:
    """Whether a text alone fails filters A to D.

    A: under 200 words. B: fewer than half as many distinct words as words.
    C: over 3 in 100 characters are capitals A-Z. D: one of the marks ``#$%&*|``.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
            not MARKS.isdisjoint(raw))


def document_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``row_number, doc_id, part, A, B, C, D, E``: which filters each document fails, one row per input row.

    E fails a text that a smaller id has too. A null text is empty and a null
    part the empty string; a null id counts as the largest.
    """
    def per_batch(ids, parts, texts):
        texts = [t or "" for t in texts]
        failed = [failed_by_text(t) for t in texts]
        return {"doc_id": ids, "part": [p or "" for p in parts],
                "content": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t in texts],
                **{name: [f[i] for f in failed] for i, name in enumerate("ABCD")}}

    rows, _ = numbered(map_batches(docs.select(F.col(id_col), F.col(part_col).cast("string"), F.col(text_col)), per_batch,
                                   "doc_id long,part string,content binary,A boolean,B boolean,C boolean,D boolean"),
                       "filter-audit")
    repeated = (rows.groupBy("content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1 and first is not null").select("content", "first"))
    later = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    return (rows.join(repeated, "content", "left")
            .select("row_number", "doc_id", "part", *"ABCD", F.coalesce(later, F.lit(False)).alias("E")))


def skip_to(ids: list[int], wanted: int, at: int) -> int:
    """The first place from ``at`` on whose id is not below ``wanted``, found by doubling steps."""
    step = 1
    while at + step < len(ids) and ids[at + step] < wanted:
        at += step
        step *= 2
    return bisect_left(ids, wanted, at, min(at + step, len(ids)))


def without(ids: list[int], others: list[list[int]]) -> list[int]:
    """The ids that are in none of the other lists; all lists are sorted."""
    at = [0] * len(others)
    left = []
    for wanted in ids:
        for i, other in enumerate(others):
            at[i] = skip_to(other, wanted, at[i])
            if at[i] < len(other) and other[at[i]] == wanted:
                break
        else:
            left.append(wanted)
    return left


def merged_sizes(postings: list[list[int]], good: list[int], toxic: list[int]) -> list[tuple[int, int, int, int, int, int]]:
    """``filter, before, removed, total, good_lost, toxic_lost`` for each filter behind each set of others.

    ``before`` has a bit for each filter that ran earlier, and ``total`` is what
    they and this one remove together.
    """
    sizes = []
    union = {0: 0}
    for before in range(1 << len(postings)):
        earlier = [p for i, p in enumerate(postings) if before >> i & 1]
        for i, own in enumerate(postings):
            if not before >> i & 1:
                removed = without(own, earlier)
                union[before | 1 << i] = union[before] + len(removed)
                sizes.append((i, before, len(removed), union[before | 1 << i],
                              len(removed) - len(without(removed, [good])), len(removed) - len(without(removed, [toxic]))))
    return sizes


def audit_filters(failures: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes at each step of every order.

    ``failures`` has ``row_number, doc_id, part`` and a boolean column for each
    letter of ``filters``; ``row_number`` is unique. ``labels`` has ``doc_id,
    quality, toxic``; if an id has several labels, one that says good or toxic
    is enough, and documents without a label count as neither. Returns for every
    part, order and step ``part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley``. An empty table gives no rows.
    """
    labelled = (labels.filter("doc_id is not null").groupBy("doc_id")
                .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
                .filter("good or toxic"))
    rows = (failures.join(labelled, "doc_id", "left")
            .select("part", F.shiftright("row_number", RANGE_BITS).alias("id_range"), "row_number", *filters, "good", "toxic"))
    kinds = {"filter": pa.int32(), "before": pa.int32(), "removed": pa.int64(), "total": pa.int64(),
             "good_lost": pa.int64(), "toxic_lost": pa.int64()}

    def per_range(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("row_number")
        ids = table["row_number"]
        postings = {name: ids.filter(table[name]).to_pylist() for name in (*filters, "good", "toxic")}
        sizes = merged_sizes([postings[name] for name in filters], postings["good"], postings["toxic"])
        columns = {name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), zip(*sizes))}
        return pa.table({"part": pa.array([key[0].as_py()] * len(sizes), pa.string()), **columns,
                         "documents": pa.array([len(ids)] * len(sizes), pa.int64())})

    sizes = (rows.groupBy("part", "id_range").applyInArrow(
        per_range, "part string, filter int, before int, removed long, total long, good_lost long, toxic_lost long, documents long")
        .groupBy("part", "filter", "before")
        .agg(*(F.sum(c).alias(c) for c in ("removed", "total", "good_lost", "toxic_lost", "documents"))))
    steps = [("".join(order), step + 1, filters.index(letter), sum(1 << filters.index(x) for x in order[:step]))
             for order in permutations(filters) for step, letter in enumerate(order)]
    steps = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    own = Window.partitionBy("part", "filter")
    others = F.lit((1 << len(filters)) - 1) - F.expr("shiftleft(1, `filter`)")
    return (sizes.join(F.broadcast(steps), ["filter", "before"])  # as many rows as the filters have orders and steps
            .withColumn("alone", F.max(F.when(F.col("before") == 0, F.col("removed"))).over(own))
            .withColumn("unique_fails", F.max(F.when(F.col("before") == others, F.col("removed"))).over(own))
            .withColumn("shapley", F.sum("removed").over(own))
            .select("part", "filter_order", "step", (F.col("documents") - F.col("total")).alias("kept"), "removed",
                    (F.col("alone") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley"))
