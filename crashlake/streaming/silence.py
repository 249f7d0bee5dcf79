"""Service-down alert that fires during an ongoing gap in calls or when there is no data at all."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlake.functions.times import minutes, seconds_between, time_literal
from crashlake.sources.literal import create_empty_df
from crashlake.sources.versioned import VersionedTable
from crashlake.streaming.metrics import SILENCE_THRESHOLD_MINUTES
from crashlake.streaming.runner import start_stream


class SilenceMonitor:
    """Maintains the alert state for every minute from ``first`` to ``last``.

    Every minute is initialised as firing, so the alert does not depend on a later call to trigger it. The only state
    is the latest call time as of each minute, so out-of-order and duplicate input do not affect the result.
    """

    SCHEMA = "as_of timestamp_ntz, last_called_at timestamp_ntz, silent_seconds double, state string, firing boolean"

    def __init__(self, spark: SparkSession, root: str, first: datetime, last: datetime):
        self.spark, self.root = spark, root
        self.first = time_literal(first)
        self.minutes = (last - first) // timedelta(minutes=1) + 1
        self.table = VersionedTable(spark, f"{root}/ongoing_silence", self.SCHEMA)

    def start(self, calls: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over HTTP calls. The table is initialised even if no calls arrive."""
        if not self.table.manifest().version:
            self.process(create_empty_df(self.spark, "called_at timestamp_ntz"), -1)
        return start_stream(calls, self.process, self.root, interval)

    def read(self) -> DataFrame:
        """Read the alert states, one row per minute."""
        return self.table.read()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Calls are partially aggregated to one row per minute before the shuffle."""
        call_times_df = (
            self.table.read()
            .select("last_called_at")
            .union(batch_df.select("called_at"))
            .dropna()
        )
        minute_index = F.greatest(
            F.ceil(seconds_between(self.first, "last_called_at") / 60), F.lit(0)
        )
        indexed_df = call_times_df.withColumn("id", minute_index).filter(
            F.col("id") < self.minutes
        )
        time_spine_df = indexed_df.unionByName(
            self.spark.range(self.minutes), allowMissingColumns=True
        )
        latest_df = time_spine_df.groupBy("id").agg(
            F.max("last_called_at").alias("last_called_at")
        )
        # This unpartitioned window processes only one row per minute in the range, regardless of call volume.
        forward_filled_df = latest_df.select(
            (self.first + minutes(F.col("id").cast("int"))).alias("as_of"),
            F.max("last_called_at").over(Window.orderBy("id")).alias("last_called_at"),
        )
        silent_seconds = seconds_between("last_called_at", "as_of")
        state = (
            F.when(silent_seconds.isNull(), "NoData")
            .when(silent_seconds > 60 * SILENCE_THRESHOLD_MINUTES, "Silent")
            .otherwise("Normal")
        )
        states_df = forward_filled_df.withColumns(
            {
                "silent_seconds": silent_seconds,
                "state": state,
                "firing": state != "Normal",
            }
        )
        self.table.replace(states_df, notes={"batch_id": batch_id})
