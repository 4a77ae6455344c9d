"""Exact duplicate removal by deterministic block naming.

A text, with every run of white space read as one space, is cut into blocks of
:data:`BLOCK_CHARS` characters, and every block gets an integer name. Then
adjacent pairs of names are named in the same way, level by level, until one
name stands for the whole text. Equal texts get equal names.

Names are 64-bit hashes that are proved to be free of collisions: the distinct
contents are sorted together with their names, and if two different ones at the
same place of equally long texts share a name, the level is named again with
another seed. So two different texts never count as equal, and a name depends on
nothing but the content.

Scale: texts cross the network once, pre-aggregated, so each task sends a block
once however often it occurs. All later steps move integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import SPACE_CLASS, staged, unused_name

BLOCK_CHARS = 8192


def normalised(text: Column) -> Column:
    """The text that is compared: runs of white space become one space, null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for character in "\t\n\v\f\r":
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def named(level: DataFrame, content: list[str], hasher=F.xxhash64) -> DataFrame:
    """Add ``name`` to ``n_chars, pos, *content``: equal contents at a place share it, different ones never do."""
    seed = 0
    while True:
        with_name = level.withColumn("name", hasher(*content, F.lit(seed)))
        shared = (with_name.select("n_chars", "pos", "name", *content).distinct()
                  .groupBy("n_chars", "pos", "name").count().filter("count > 1"))
        if shared.isEmpty():
            return with_name.drop(*content)
        seed += 1


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Say for every document which one of its equals stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` with one row per
    document. Defined cases: a null text equals an empty one; a row repeated
    with the same id and text is one document, returned once and counted each
    time in ``group_size``; an id repeated with different texts gives one row
    per text; a null id counts as the largest. An empty table gives an empty
    result. Columns other than these two are not read.
    """
    norm = F.col("norm")
    cut = F.when(norm == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(norm, F.lit(rf"(?s).{{1,{block_chars}}}"), F.lit(0)))
    blocks = staged(
        docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("norm"))
        .select("id", F.sha2("norm", 256).alias("sha"), F.length("norm").alias("n_chars"), cut.alias("parts"))
        .select("id", "sha", "n_chars", F.posexplode_outer("parts").alias("pos", "block")), "exact-dedup")
    level = named(blocks, ["block"]).withColumn("copies", F.lit(1).cast("long"))
    finished = level.filter(F.col("n_chars") <= block_chars)
    level = level.filter(F.col("n_chars") > block_chars)
    width = -(-(blocks.agg(F.max("n_chars")).first()[0] or 0) // block_chars)
    while width > 1:  # a last name without a partner pairs with null
        even = F.col("pos") % 2 == 0
        pairs = (level.groupBy("id", "sha", "n_chars", F.shiftright("pos", 1).alias("pos"))
                 .agg(F.max(F.when(even, F.col("name"))).alias("left_name"),
                      F.max(F.when(~even, F.col("name"))).alias("right_name"),
                      F.sum(F.when(even, F.col("copies"))).alias("copies")))
        level = named(staged(pairs, "exact-dedup"), ["left_name", "right_name"])
        width = (width + 1) // 2
    columns = ["id", "sha", "n_chars", "name", "copies"]
    documents = staged(finished.select(*columns).unionByName(level.select(*columns))
                       .groupBy("id", "sha", "n_chars", "name").agg(F.sum("copies").alias("copies")), "exact-dedup")
    first = F.min(F.struct(F.col("id").isNull(), "id")).alias("first")
    groups = staged(documents.groupBy("n_chars", "name").agg(first, F.sum("copies").alias("group_size")), "exact-dedup")
    keep_id = F.col("first.id")
    return (documents.join(groups, ["n_chars", "name"])
            .select(F.col("id").alias("doc_id"), keep_id.alias("keep_id"), "group_size",
                    F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("sha").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    The same cases are defined as in :func:`find_exact_duplicates`; of a
    repeated row one copy stays.
    """
    stay = (find_exact_duplicates(docs, id_col, text_col).filter("kept")
            .select(F.col("doc_id").alias("stay_id"), F.col("text_sha256").alias("stay_sha")))
    sha = unused_name(docs, "text_sha256")
    keyed = docs.withColumn(sha, F.sha2(normalised(F.col(text_col)), 256))
    return (keyed.join(stay, keyed[id_col].eqNullSafe(stay["stay_id"]) & (keyed[sha] == stay["stay_sha"]), "left_semi")
            .dropDuplicates([id_col, sha]).select(*docs.columns))
