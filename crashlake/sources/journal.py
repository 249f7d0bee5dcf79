"""An append-only journal stored as numbered JSON files in a directory. Each entry is written atomically."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from crashlake.sources import files


@dataclass(frozen=True)
class Journal:
    """An append-only log with sequence numbers starting at 1. Assumes a single writer at a time."""

    spark: SparkSession
    folder: str

    def size(self) -> int:
        """Return the number of entries."""
        return len(files.list_names(self.spark, self.folder))

    def append(self, entry: dict) -> int:
        """Append an entry and return its sequence number."""
        seq_no = self.size() + 1
        files.publish_text(
            self.spark, self.folder, f"{seq_no:08d}.json", json.dumps(entry)
        )
        return seq_no

    def entry(self, seq_no: int) -> dict | None:
        """Return the entry with the given sequence number, or ``None`` if it does not exist."""
        path = f"{self.folder}/{seq_no:08d}.json"
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )

    def latest(self) -> dict | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        return self.entry(self.size())
