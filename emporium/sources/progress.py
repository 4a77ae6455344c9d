"""How far a log has been worked through, and which tables the finished runs left.

A run writes its tables first and then one small record: the log's position that
it reached and the folders that it wrote. The record appears whole or not at
all. So a run that broke off leaves no trace in what later runs read, and a run
over rows that a finished one has settled finds nothing to do.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from emporium.sources.snapshots import complete_snapshots, write_snapshot

RECORD = "position string, folders map<string,string>, counters map<string,bigint>"


@dataclass(frozen=True)
class Progress:
    """What the finished runs of a log left, oldest first."""

    position: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)

    def with_appended(self, table: DataFrame, name: str) -> DataFrame:
        """``table`` and all rows that finished runs appended to it."""
        folders = self.folders.get(name)
        return table.unionByName(table.sparkSession.read.schema(table.schema).parquet(*folders)) if folders else table

    def newest(self, table: DataFrame, name: str) -> DataFrame:
        """The last finished run's snapshot of a table that each run writes anew; ``table`` before the first."""
        folders = self.folders.get(name)
        return table.sparkSession.read.schema(table.schema).parquet(folders[-1]) if folders else table


def _record_name(log: str) -> str:
    return f"{log}_progress"


def read_progress(spark: SparkSession, root: str, *logs: str) -> Progress:
    """Progress of ``logs`` under ``root``; position and counters are those of the last run of the last log."""
    folders: dict[str, list[str]] = {}
    position, counters = None, {}
    for log in logs:
        position, counters = None, {}
        for record in complete_snapshots(spark, root, _record_name(log)):
            row = spark.read.schema(RECORD).parquet(record).first()
            position, counters = row.position, row.counters
            for name, folder in row.folders.items():
                folders.setdefault(name, []).append(folder)
    return Progress(position, folders, counters)


def finish_run(spark: SparkSession, root: str, log: str, position: str, folders: dict[str, str],
               counters: dict[str, int] | None = None) -> None:
    """Record a run whose tables are all written."""
    row = [(position, folders, counters or {})]
    write_snapshot(spark.createDataFrame(row, RECORD).coalesce(1), root, _record_name(log))
