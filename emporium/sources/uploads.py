"""Raw catalog uploads: a folder of headerless CSV files, read line by line.

Each physical line becomes a row ``(file, line_no, text)`` with ``line_no``
counted from 0 within its file; blank lines are kept and a line's ending
(``\\n`` or ``\\r\\n``) is not part of its text. Large files are split across
tasks, so lines are numbered without a per-file window: every task reads its
splits' lines in order, each split counts its lines, and a line's number is
the lines of the file's earlier splits plus its position within its split.
The rows are checkpointed before numbering so both passes see one layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_root


def read_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` with its file path and line number.

    ``file`` is the path relative to ``folder``.
    """
    checkpoint_root(spark)
    prefix = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    raw = (spark.read.option("recursiveFileLookup", "true").text(folder)
           .select(F.col("value").alias("text"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_modification_time").alias("uploaded_at"),
                   F.monotonically_increasing_id().alias("_rid"))
           .checkpoint())
    return number_lines(raw, prefix)


def number_lines(raw: DataFrame, prefix: str) -> DataFrame:
    """Number rows ``(text, _path, _block, _rid)`` per file, in reading order."""
    splits = raw.groupBy("_path", "_block").agg(F.min("_rid").alias("_first"),
                                                F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))
    relative = F.regexp_replace(F.col("_path"), "^(?:file:)?\\Q" + prefix + "\\E", "")
    numbered = raw.join(offsets, ["_path", "_block"])
    return numbered.select(relative.alias("file"),
                           (F.col("_offset") + F.col("_rid") - F.col("_first")).cast("bigint").alias("line_no"),
                           "text", F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"))
