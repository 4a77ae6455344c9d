"""The corpus operators applied to the ``documents`` and ``pages`` tables of a folder.

Every function takes ``(spark, folder)`` and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (exact_dedup, filter_audit, main_text, mixing, packing, quality_rules, secret_scan, sharding,
                          simhash, token_alignment, token_counts, toxicity, url_filter)
from emporium.llm.url_filter import Rule

#: Addresses that the crawl leaves out, and exceptions from them.
URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 24 shards of equal row counts."""
    return sharding.assign_shards(documents(spark, folder), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal one that stays."""
    return exact_dedup.find_exact_duplicates(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.quality_report(documents(spark, folder))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 512."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much the training mix takes of every document."""
    return mixing.mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secret_scan.find_secrets(documents(spark, folder)).withColumnRenamed("known_sha256", "base_sha256")


def toxicity_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document, learned from the ``labels`` table."""
    docs = documents(spark, folder)
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.rate_toxicity(docs, model)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return filter_audit.audit_filters(filter_audit.document_failures(documents(spark, folder)),
                                      spark.read.parquet(f"{folder}/labels.parquet"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every web page is allowed."""
    return url_filter.judge_pages(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document correspond under a byte-level and a piece vocabulary."""
    return token_alignment.link_statistics(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"),
                                           tokenizer_file("piece_bpe_32k.model"))
