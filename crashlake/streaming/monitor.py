"""Service monitor that maintains any number of metric tables from a single access log stream.

Each micro-batch is deduplicated and merged into per-minute aggregates, and only the affected days are
recomputed. The cost per batch therefore does not grow with history, and late-arriving calls are never dropped.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlake.concurrency import map_concurrently
from crashlake.functions.times import minutes, time_literal
from crashlake.sources.versioned import SINGLE_PARTITION_KEY, VersionedTable
from crashlake.streaming.deliveries import Arrivals, DeliveryLedger
from crashlake.streaming.metrics import (
    ALL_METRICS,
    REQUEST_TOTALS,
    SILENCE_THRESHOLD_MINUTES,
    DerivedMetric,
    IncrementalAggregate,
)
from crashlake.streaming.runner import start_stream


class ServiceMonitor:
    """Maintains the tables for ``metrics`` under ``root``. Always use the same metrics with a given root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        metrics: Sequence[DerivedMetric | IncrementalAggregate] = ALL_METRICS,
    ):
        self.spark = spark
        self.root = root
        self.ledger = DeliveryLedger(
            spark, f"{root}/seen_calls", "call_id", "called_at"
        )
        self.metrics = [
            metric for metric in metrics if isinstance(metric, DerivedMetric)
        ]
        self.tallies = list(
            dict.fromkeys(
                metric.tally if isinstance(metric, DerivedMetric) else metric
                for metric in metrics
            )
        )
        self.tables = {}
        for metric in (*self.tallies, *self.metrics):
            partition_expr = (
                f"date({metric.time_column})" if metric.time_column else None
            )
            self.tables[metric] = VersionedTable(
                spark, f"{root}/{metric.name}", metric.schema, partition_expr
            )

    def start(self, calls: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over HTTP calls."""
        return start_stream(calls, self.process, self.root, interval)

    def read(self, metric: DerivedMetric | IncrementalAggregate) -> DataFrame:
        """Read the latest version of a metric or aggregate table."""
        return self.tables[metric].read()

    def ongoing_silence(self, now: datetime) -> DataFrame:
        """Return one row if the last call was over a minute before ``now``, or if no call was ever recorded."""
        last_call_df = self.read(REQUEST_TOTALS).agg(
            F.max("last_called_at").alias("silent_from")
        )
        silence_df = last_call_df.withColumn(
            "fired_at", F.col("silent_from") + minutes(SILENCE_THRESHOLD_MINUTES)
        )
        return silence_df.filter(
            F.isnull("fired_at") | (F.col("fired_at") < time_literal(now))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently: replaying it, even after a partial failure, never double-counts."""
        with self.ledger.admit(batch_df, batch_id) as arrivals:
            if arrivals.days:
                map_concurrently(
                    self.spark,
                    lambda aggregate: self._add(aggregate, arrivals, batch_id),
                    self.tallies,
                )
                map_concurrently(
                    self.spark,
                    lambda metric: self._refresh(metric, arrivals.days),
                    self.metrics,
                )

    def _add(
        self, aggregate: IncrementalAggregate, arrivals: Arrivals, batch_id: int
    ) -> None:
        table = self.tables[aggregate]
        if table.manifest().notes.get("batch_id") == batch_id:
            return
        partitions = arrivals.days if aggregate.time_column else [SINGLE_PARTITION_KEY]
        existing_df = table.read(partitions)
        updates_df = aggregate.summarise(arrivals.events)
        table.replace(
            aggregate.merge(existing_df.unionByName(updates_df)),
            partitions,
            {"batch_id": batch_id},
        )

    def _refresh(self, metric: DerivedMetric, updated_days: list[date]) -> None:
        source_table = self.tables[metric.tally]
        active_days = sorted(map(date.fromisoformat, source_table.manifest().folders))
        # Sliding windows extend into the next day, and a silence ends on the next day that has calls.
        stale_days = {
            affected_day
            for day in updated_days
            for affected_day in (
                day,
                day + timedelta(days=1),
                *active_days[bisect_right(active_days, day) :][:1],
            )
        }
        input_days = stale_days.union(
            *(active_days[: bisect_left(active_days, day)][-1:] for day in stale_days)
        )
        self.tables[metric].replace(
            metric.derive(source_table.read(input_days)), stale_days
        )
