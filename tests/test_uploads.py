"""Reading raw upload folders: an exact round trip of the upload lines."""

import os

import pyarrow.parquet as pq

from emporium.sources.uploads import read_upload_lines


def test_upload_folder_round_trip_with_split_files(spark, small_dir, tmp_path):
    rows = pq.read_table(f"{small_dir}/catalog_lines.parquet").to_pylist()
    files = {}
    for r in rows:
        files.setdefault(r["file"], []).append((r["line_no"], r["text"]))
    for name, lines in files.items():
        target = tmp_path / "uploads" / name
        target.parent.mkdir(parents=True, exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as out:
            for _, text in sorted(lines):
                out.write(text + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = {(r.file, r.line_no): r.text for r in read_upload_lines(spark, str(tmp_path / "uploads")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    # a line ending written as \r\n is read back as a line ending
    want = {(r["file"], r["line_no"]): r["text"][:-1] if r["text"].endswith("\r") else r["text"] for r in rows}
    assert got == want
    assert len({f for f, _ in got}) == len(files) and all(not f.startswith(os.sep) for f, _ in got)


def test_revert_reason_strips_only_the_leading_prefix(spark):
    from pyspark.sql import functions as F
    from emporium.functions.text import REVERT_PREFIX, revert_reason
    # made-up node messages for the test
    rows = [(REVERT_PREFIX + "Transfer not complete.",), ("Transfer not complete.",),
            ("x " + REVERT_PREFIX + "y",), (None,)]
    df = spark.createDataFrame(rows, "m string")
    got = [r.r for r in df.select(revert_reason(F.col("m")).alias("r")).collect()]
    assert got == ["Transfer not complete.", "Transfer not complete.", "x " + REVERT_PREFIX + "y", None]
