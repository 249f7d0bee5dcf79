"""Traffic streams. Both keep the top-ranked row per key, so they tolerate out-of-order and duplicate input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlake.operators.dedup import first_per_key
from crashlake.plans.lake.layout import ACCIDENT_KEY
from crashlake.plans.traffic import city, feed
from crashlake.plans.traffic.sensors import READING, preferred_reading
from crashlake.sources.versioned import VersionedTable
from crashlake.streaming.runner import cached, start_stream


class LatestMeasurements:
    """Maintains the latest measurement for each national site from a stream of XML snapshots."""

    SCHEMA = (
        "site_id string, snapshot_id bigint, seq int, measured_at timestamp_ntz, flow_veh_per_h double, "
        "avg_speed_kmh double, gestionnaire string, axe string"
    )

    def __init__(self, spark: SparkSession, root: str, sites: DataFrame):
        self.root = root
        self.sites = sites.select("site_id", "gestionnaire", "axe")
        self.table = VersionedTable(spark, f"{root}/latest_measurements", self.SCHEMA)

    def start(
        self, snapshots: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over snapshots."""
        with feed.snapshot_scan_settings(snapshots.sparkSession):
            return start_stream(snapshots, self.process, self.root, interval)

    def read(self) -> DataFrame:
        """Read the latest measurements, one row per site."""
        return self.table.read().drop("seq")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. A stale measurement never replaces a newer one."""
        updates_df = feed.measurements(batch_df).dropna(
            subset=["site_id", "measured_at"]
        )
        updates_df = updates_df.withColumn(
            "avg_speed_kmh", F.when(feed.has_plausible_speed(), F.col("avg_speed_kmh"))
        )
        # A union uses its left side's SparkSession, and only the stream's session is configured for small XML batches.
        combined_df = updates_df.unionByName(
            self.table.read().select(*updates_df.columns)
        )
        latest_df = first_per_key(
            combined_df,
            ["site_id"],
            [F.desc("measured_at"), F.desc("snapshot_id"), F.desc("seq")],
        )
        self.table.replace(
            latest_df.join(self.sites, "site_id", "left"), notes={"batch_id": batch_id}
        )


class AccidentTraffic:
    """Enriches a static set of city accidents with the preferred reading streamed so far for their sensor and hour."""

    SCHEMA = (
        "millesime int, num_acc string, acc_hour timestamp_ntz, iu_ac string, debit double, "
        "taux_occupation double, etat_trafic string, week_file string"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        caracteristiques: DataFrame,
        sensors: DataFrame,
    ):
        self.root = root
        self.slots = city.sensor_slots(city.city_accidents(caracteristiques), sensors)
        self.table = VersionedTable(
            spark, f"{root}/accident_traffic", self.SCHEMA, "millesime"
        )

    def start(
        self, sensor_hours: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over raw sensor readings."""
        return start_stream(sensor_hours, self.process, self.root, interval)

    def read(self) -> DataFrame:
        """Read the enriched accidents, one row per accident that has a reading."""
        return self.table.read()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, rewriting only the year partitions that it has readings for."""
        key_columns = [*ACCIDENT_KEY, "acc_hour", "iu_ac"]
        with cached(
            city.with_readings(self.slots, batch_df).select(*key_columns, *READING)
        ) as updates_df:
            years = [
                year for (year,) in updates_df.select("millesime").distinct().collect()
            ]
            if years:
                combined_df = self.table.read(years).unionByName(updates_df)
                preferred_df = combined_df.groupBy(*key_columns).agg(
                    preferred_reading().alias("best")
                )
                self.table.replace(
                    preferred_df.select(*key_columns, "best.*"),
                    years,
                    {"batch_id": batch_id},
                )
