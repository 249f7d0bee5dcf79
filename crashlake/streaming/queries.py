"""Streaming queries that process all available data in a folder of raw tables and return their output table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from crashlake.plans.models.queries import staged_registry
from crashlake.plans.traffic.queries import site_reference_load
from crashlake.sources.scratch import create_scratch_folder
from crashlake.sources.tables import read_table, stream_table
from crashlake.streaming import metrics
from crashlake.streaming.monitor import ServiceMonitor
from crashlake.streaming.silence import SilenceMonitor
from crashlake.streaming.traffic import AccidentTraffic, LatestMeasurements

FIRST_AS_OF = datetime(2026, 5, 25, tzinfo=UTC)
LAST_AS_OF = datetime(2026, 6, 8, tzinfo=UTC)


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    metric: metrics.DerivedMetric | metrics.IncrementalAggregate,
) -> DataFrame:
    monitor = ServiceMonitor(spark, create_scratch_folder(spark, "monitor"), [metric])
    monitor.start(stream_table(spark, data_dir, "http_calls")).awaitTermination()
    return monitor.read(metric)


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by endpoint and minute."""
    return _run_monitor(spark, data_dir, metrics.REQUEST_RATE)


def stream_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative request counts by endpoint and status."""
    return _run_monitor(spark, data_dir, metrics.REQUEST_TOTALS)


def stream_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50 and p95 scoring latency over a five-minute window that slides every minute."""
    return _run_monitor(spark, data_dir, metrics.LATENCY_PERCENTILES)


def stream_error_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of failed calls over a five-minute window that slides every minute."""
    return _run_monitor(spark, data_dir, metrics.ERROR_RATIO)


def stream_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latency and error alerts every minute: normal, pending, or firing after a five-minute breach."""
    return _run_monitor(spark, data_dir, metrics.ALERT_STATES)


def stream_silence_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which the service logged no calls for more than a minute."""
    return _run_monitor(spark, data_dir, metrics.SILENCES)


def stream_ongoing_silence(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_AS_OF,
    last: datetime = LAST_AS_OF,
) -> DataFrame:
    """Evaluate the service-down alert for each minute in a time range. It fires during a silence or with no data."""
    monitor = SilenceMonitor(
        spark, create_scratch_folder(spark, "silence"), first, last
    )
    monitor.start(stream_table(spark, data_dir, "http_calls")).awaitTermination()
    return monitor.read()


def stream_snapshot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measurement for each national site."""
    job = LatestMeasurements(
        spark,
        create_scratch_folder(spark, "feed"),
        site_reference_load(spark, data_dir),
    )
    job.start(stream_table(spark, data_dir, "site_snapshots")).awaitTermination()
    return job.read()


def stream_accident_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich city accidents with the preferred streamed reading for their sensor and hour."""
    static_dfs = (
        read_table(spark, data_dir, name) for name in ("caracteristiques", "sensors")
    )
    job = AccidentTraffic(spark, create_scratch_folder(spark, "readings"), *static_dfs)
    job.start(stream_table(spark, data_dir, "sensor_hours")).awaitTermination()
    return job.read().drop("etat_trafic")
