"""Alerts on emails with many failed logins within one clock hour.

Logins are classified against the static accounts as they arrive;
redelivered rows are dropped within the watermark, and failures are counted
per lower-cased email and hourly window. The watermark closes an hour (and
frees its state) once rows an hour newer have arrived; the sink keeps the
latest count of every (hour, email) and alerts from five failures on.

A login that arrives later than ``lateness`` behind the newest one is not
counted any more. :func:`late_logins` says how many there were, so that the
lateness can be raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.text import text_key
from emporium.functions.timefmt import as_utc_instant, hour_start
from emporium.operators import users as user_ops
from emporium.streaming.epochs import query_partitions, read_epochs, use_rocksdb_state, write_epoch

ALERT_THRESHOLD = 5
_COUNTS = "hour timestamp_ntz, email_key string, failures bigint"


def failure_counts(requests: DataFrame, users: DataFrame, user_roles: DataFrame, roles: DataFrame,
                   lateness: str = "1 hour") -> DataFrame:
    logins = (requests.where(F.col("kind") == "login")
              .withColumn("event_time", as_utc_instant(F.col("received_at")))
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["seq"]))
    classified = user_ops.classify_logins(logins, users, user_roles, roles, deduplicate=False,
                                         keep=("event_time",))
    failed = classified.where(F.col("error").isNotNull())
    # the hourly window over the UTC instant and the zone-less hour are one-to-one;
    # the window lets the watermark close hours and drop their state
    counts = failed.groupBy(F.window("event_time", "1 hour"), hour_start(F.col("received_at")).alias("hour"),
                            text_key("email").alias("email_key")).agg(F.count(F.lit(1)).alias("failures"))
    return counts.select("hour", "email_key", "failures")


class FailureCountSink:
    def __init__(self, output_dir: str):
        self.output_dir = output_dir

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, self.output_dir, "counts", epoch_id)


def start_login_alerts(requests: DataFrame, users: DataFrame, user_roles: DataFrame, roles: DataFrame,
                       output_dir: str, checkpoint_dir: str, available_now: bool = True,
                       partitions: int | None = None, lateness: str = "1 hour"):
    """Start the alerts; ``lateness`` is how far behind the newest login others may arrive and still count."""
    spark = requests.sparkSession
    use_rocksdb_state(spark)
    with query_partitions(spark, partitions):
        writer = (failure_counts(requests, users, user_roles, roles, lateness).writeStream.outputMode("update")
                  .foreachBatch(FailureCountSink(output_dir)).option("checkpointLocation", checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def late_logins(query: StreamingQuery) -> int:
    """Logins that recent micro-batches of a running or ended query left out because they came too late."""
    return sum(step.numRowsDroppedByWatermark for progress in query.recentProgress for step in progress.stateOperators
               if step.operatorName.startswith("dedupe"))


def latest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest failure count of every (hour, email) written so far."""
    counts = read_epochs(spark, output_dir, "counts", _COUNTS)
    return counts.groupBy("hour", "email_key").agg(F.max_by("failures", "epoch").alias("failures"))


def alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_counts(spark, output_dir).where(F.col("failures") >= ALERT_THRESHOLD)
