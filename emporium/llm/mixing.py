"""Mixing sources to target weights by balanced sampling with the cube method.

Each source has a target number of words. A document is taken a whole number of
times for certain, plus once more with the probability that is left. These
probabilities are moved together until they are 0 or 1: each step takes three
open documents and moves their probabilities along the direction that changes
neither the expected number of documents nor the expected number of words, until
one of them is decided. So a source's totals are kept exactly until two open
documents are left. These land on the nearer side, and a few decisions on shorter
documents are turned round to make up for the words that this adds or takes.

Sources of any size are dealt into chunks. Each chunk leaves at most two open
documents, which meet in the next turn's chunks until one chunk per source is
left.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import numbered, staged, unused_name, words
from emporium.operators.numbering import with_row_numbers

CHUNK_ROWS = 10_000
EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of each source.

    ``sizes`` has ``source, source_size``. Sources in order of their names
    (null last) take ``weights`` in turn and split ``share`` times all words by
    weight. A target stops at ``most`` times its source's size; the excess is
    split again among the others.
    """
    turn = F.pmod(F.col("row_number"), F.lit(len(weights))).cast("int")
    sources = staged(
        with_row_numbers(sizes, [F.asc_nulls_last("source")], start=0)
        .select("source", "source_size", (F.col("source_size") * most).cast("double").alias("ceiling"),
                F.get(F.array(*map(F.lit, map(float, weights))), turn).alias("weight")), "mixing")
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    per_weight, full = 0.0, -1
    while True:  # each turn fills at least one more source; the sources that are full stay full
        at_top = F.col("ceiling") <= F.col("weight") * per_weight
        filled, now_full, open_weight = sources.agg(
            F.sum(F.when(at_top, F.col("ceiling")).otherwise(0.0)), F.count(F.when(at_top, 1)),
            F.sum(F.when(~at_top, F.col("weight")).otherwise(0.0))).first()
        if now_full == full or not open_weight:
            break
        full, per_weight = now_full, (wanted - filled) / open_weight
    return sources.select("source", "source_size",
                          F.least("ceiling", F.col("weight") * per_weight).alias("target"))


def cube_flight(sizes: list[int], chances: list[float], draw: random.Random, land: bool) -> list[float]:
    """Move ``chances`` to 0 or 1, keeping their sum and the sum of size times chance.

    At most two stay open, or none if ``land`` is set.
    """
    chances = list(chances)
    active: list[int] = []
    for i, chance in enumerate(chances):
        if not EDGE < chance < 1 - EDGE:
            chances[i] = float(round(chance))
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (sizes[k] for k in active)
        move = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min(((1 - chances[k]) / m if m > 0 else chances[k] / -m) for k, m in zip(active, move) if m)
        down = min((chances[k] / m if m > 0 else (1 - chances[k]) / -m) for k, m in zip(active, move) if m)
        step = up if draw.random() * (up + down) < down else -down
        for k, m in zip(active, move):
            chances[k] += step * m
            if not EDGE < chances[k] < 1 - EDGE:
                chances[k] = float(round(chances[k]))
        active = [k for k in active if 0 < chances[k] < 1]
    if land and active:
        _land(sizes, chances, active)
    return chances


def _land(sizes: list[int], chances: list[float], active: list[int]) -> None:
    """Decide the last two documents, then undo the words gained or lost by changing short ones, longest first."""
    off = 0.0
    for k in active:
        end = float(off + sizes[k] * (1 - chances[k]) <= sizes[k] * chances[k] - off)
        off, chances[k] = off + sizes[k] * (end - chances[k]), end
    for k in range(len(sizes)):
        change = sizes[k] * (1 - 2 * chances[k])
        if abs(off + change) < abs(off):
            off, chances[k] = off + change, 1 - chances[k]


def balanced_sample(rows: DataFrame, seed: int = 0, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Decide ``chance`` in every row to 0 or 1, balanced within each stratum.

    ``rows`` has ``row_number, mark, size, stratum, chance``, none of them null.
    The unique ``row_number`` is only carried along; ``mark`` is a hash of the
    row's content, so the result doesn't depend on how rows are stored.
    """
    columns = ["row_number", "mark", "size", "stratum", "chance"]
    schema = "row_number long, mark long, size long, stratum long, chance double"

    def per_chunk(key, chunk: pd.DataFrame) -> pd.DataFrame:
        stratum, deal, chunks = map(int, key)
        chunk = chunk.sort_values(["size", "mark"], ascending=[False, True])
        draw = random.Random(f"{seed} {stratum} {deal} {chunks}")
        chunk["chance"] = cube_flight(chunk["size"].tolist(), chunk["chance"].tolist(), draw, land=chunks == 1)
        return chunk[columns]

    decided, still_open = None, rows.select(*columns)
    while True:
        counts = still_open.groupBy("stratum").agg(F.ceil(F.count(F.lit(1)) / chunk_rows).alias("chunks"))
        dealt = still_open.join(staged(counts, "mixing"), "stratum").withColumn(
            "deal", F.pmod(F.xxhash64("mark", "size", F.lit(seed)), F.col("chunks")))
        moved = staged(dealt.groupBy("stratum", "deal", "chunks").applyInPandas(per_chunk, schema), "mixing")
        done = moved.filter("chance in (0, 1)")
        decided = done if decided is None else decided.unionByName(done)
        still_open = moved.filter("chance not in (0, 1)")
        if still_open.isEmpty():
            return decided


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document is taken so that the sources meet their targets.

    Returns ``doc_id, source, size, source_size, target, copies, taken``, one
    row per input row: its words, the words and the target of its source, the
    times it is taken (0 to ``most``) and the words that it adds. Null is a
    source like any other and comes last; null texts have no words. The same
    rows and seed give the same result; equal rows are interchangeable.
    """
    number = unused_name(docs, "row_number")
    return _decisions(docs.withColumn(number, F.monotonically_increasing_id()), number, weights, share, most, seed,
                      id_col, text_col, source_col).drop("row_number")


def _decisions(docs: DataFrame, number: str, weights: tuple[float, ...], share: float, most: int, seed: int,
               id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The columns of :func:`mix_sources` and ``row_number``, the row's value in the column ``number``."""
    sized = staged(docs.select(F.col(number).alias("row_number"), F.col(id_col).alias("doc_id"),
                               F.xxhash64(id_col, text_col).alias("mark"), F.col(source_col).alias("source"),
                               F.size(words(text_col)).cast("long").alias("size")), "mixing")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    strata = staged(targets.withColumn("stratum", F.xxhash64("source", F.col("source").isNull()))
                    .withColumn("whole", F.floor(rate + F.lit(EDGE)))
                    .withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0))), "mixing").alias("t")
    drawn = balanced_sample(sized.alias("s").join(strata, F.col("s.source").eqNullSafe(F.col("t.source")))
                            .select("row_number", "mark", "size", "stratum", "chance"), seed)
    copies = (F.col("whole") + F.col("d.chance")).cast("int")
    return (drawn.select("row_number", "stratum", "chance").alias("d").join(strata, "stratum")
            .select("row_number", "source_size", "target", copies.alias("copies"))
            .join(sized, "row_number")
            .select("row_number", "doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
                    seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns as they were.

    Rows with null or repeated ids are taken one by one like any other.
    """
    columns = docs.columns
    docs, number = numbered(docs, "mixing")
    copies, again = unused_name(docs, "copies"), unused_name(docs, "copy_number")
    taken = (_decisions(docs, number, weights, share, most, seed, id_col, text_col, source_col).filter("copies > 0")
             .select(F.col("row_number").alias(number), F.col("copies").alias(copies)))
    return (docs.join(taken, number)
            .withColumn(again, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*columns))
