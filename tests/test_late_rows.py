"""Rows that reach a stream too late are reported, not lost. All requests are made up for the test."""

import datetime

from emporium.sources.tables import SCHEMAS
from emporium.streaming import logins

DAY = datetime.datetime(2026, 3, 1)


def feed(spark, folder, name, chunks, start):
    """Let chunks land one after the other; the stream ends and restarts for each."""
    queries = []
    for rows in chunks:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        queries.append(start(spark.readStream.schema(SCHEMAS[name]).parquet(f"{folder}/landing")))
        queries[-1].awaitTermination()
    return queries


def test_late_logins_are_counted_and_lateness_can_be_raised(spark, tmp_path):
    accounts = [spark.createDataFrame([], SCHEMAS[t]) for t in ("users", "user_roles", "roles")]
    chunks = [[(seq, DAY + datetime.timedelta(hours=hour), "login", None, None, "m@shop.example", 8, "x")]
              for seq, hour in ((1, 12), (2, 15), (3, 9))]
    for lateness, dropped in (("1 hour", 1), ("12 hours", 0)):
        root = f"{tmp_path}/{lateness.replace(' ', '-')}"
        queries = feed(spark, root, "user_requests", chunks, lambda s: logins.start_login_alerts(
            s, *accounts, f"{root}/out", f"{root}/ck", lateness=lateness))
        assert sum(map(logins.late_logins, queries)) == dropped
        assert logins.latest_counts(spark, f"{root}/out").count() == 3 - dropped
