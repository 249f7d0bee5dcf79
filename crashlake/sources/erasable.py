"""Crash-safe hard deletes for partitioned tables.

A manifest would leave the replaced files in storage, and Spark's partition overwrite loses a partition if it is
interrupted. The new data is therefore staged first and the overwrite is recorded in a write-ahead journal. After any
failure, the next writer replays the overwrite from the staged rows. Assumes a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from crashlake.sources import files
from crashlake.sources.journal import Journal
from crashlake.sources.partitioned import PartitionedTable


class PartitionEraser:
    """Rewrites partitions of ``table``. The ``personal`` predicate matches the rows subject to future erasure."""

    def __init__(self, table: PartitionedTable, personal: Column):
        self._table, self._personal = table, personal
        self._staged = f"{table.path}/_erasure/staged"
        self._journal = Journal(table.spark, f"{table.path}/_erasure/journal")

    def rewrite(self, df: DataFrame, notes: Mapping[str, object] | None = None) -> None:
        """Overwrite the partitions present in ``df``. Call ``finish`` before reading the table to build ``df``."""
        df.write.mode("overwrite").parquet(self._staged)
        self._journal.append({"pending": True, "notes": dict(notes or {})})
        self.finish()
        fs, hadoop_path = files.resolve_hadoop_path(self._table.spark, self._staged)
        fs.delete(hadoop_path, True)

    def finish(self) -> dict:
        """Complete any pending rewrite and return the notes of the latest rewrite.

        Staged rows from an interrupted run remain until the next rewrite, which is due before any of them expires.
        """
        last_entry = self._journal.latest() or {"pending": False, "notes": {}}
        if last_entry["pending"]:
            staged_df = self._table.spark.read.schema(self._table.schema).parquet(
                self._staged
            )
            # Each erased row leaves a tombstone or anonymised row, so this overwrites every affected partition.
            self._table.rewrite(staged_df.filter(~self._personal))
            # Write directly to each partition directory, so a retry also replaces an interrupted write's partial output.
            personal_df = staged_df.filter(self._personal)
            partition_col = self._table.column
            for (value,) in personal_df.select(partition_col).distinct().collect():
                partition_df = personal_df.filter(
                    personal_df[partition_col] == value
                ).drop(partition_col)
                partition_df.write.mode("append").parquet(self._table.folder(value))
            self._journal.append({**last_entry, "pending": False})
        return last_entry["notes"]
