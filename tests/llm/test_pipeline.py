"""The stages on a small table with copies and junk, made up for the test."""

import random

import corpus_pipeline
from emporium.llm import mixing


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    rows = [(i, " ".join(draw.choice(words) for _ in range(60)) + ".", "en", f"s{i % 2}", 0, "extra") for i in range(60)]
    rows += [(100, rows[0][1], "en", "s0", 0, "copy"), (101, "spam " * 50, "en", "s0", 0, "junk"), (102, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
    assert sorted(r.doc_id for r in left.collect()) == list(range(60))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(range(60)) and packed


def test_mixing_takes_rows_with_null_and_repeated_ids(spark):
    rows = [(None, "a b c", "s"), (None, "d e f", "s"), (1, "g h i", "s"), (1, "j k l", "s"), (2, "m n o", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number string")
    mixed = mixing.mixed_documents(docs, share=2.0, source_col="row_number")
    assert mixed.columns == docs.columns
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(rows * 2, key=str)
