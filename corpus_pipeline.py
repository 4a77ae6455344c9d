"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes all rows that the stage before it kept. Its result is stored
as Parquet in the checkpoint folder and read again, so a lost executor never
sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.llm import exact_dedup, jobs, mixing, packing, quality_rules, simhash
from emporium.llm.common import staged


def reject_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.keep_good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_bad_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of ``sf_dir``."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
