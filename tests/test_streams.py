"""Streaming results match batch results regardless of input order, batching, duplicates or restarts."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from crashlake.plans.traffic.queries import site_reference_load, snapshot_measurements
from crashlake.sources.tables import read_table, stream_table
from crashlake.streaming import metrics, sql
from crashlake.streaming.monitor import ServiceMonitor
from crashlake.streaming.silence import SilenceMonitor
from crashlake.streaming.traffic import AccidentTraffic, LatestMeasurements
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_in_batches,
    create_raw_table,
    collect_sorted_rows,
    run_sql,
)

SQL_BY_METRIC = {
    metrics.REQUEST_RATE: sql.REQUEST_RATE,
    metrics.REQUEST_TOTALS: sql.REQUEST_TOTALS,
    metrics.ERROR_RATIO: sql.ERROR_RATIO,
    metrics.ALERT_STATES: sql.ALERT_STATES,
    metrics.SILENCES: sql.SILENCES,
}


def test_monitor_handles_out_of_order_data_redelivery_and_crashes(
    spark, medium_dir, tmp_path, monkeypatch
):
    root = str(tmp_path / "monitor")
    for failing_step in write_in_batches(
        medium_dir, tmp_path, "http_calls", ["_add", "_refresh", "_refresh"]
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(ServiceMonitor, failing_step, lambda *_: 1 / 0)
            ServiceMonitor(spark, root).start(
                stream_table(spark, str(tmp_path), "http_calls")
            ).awaitTermination()
        monitor = ServiceMonitor(spark, root)
        monitor.start(
            stream_table(spark, str(tmp_path), "http_calls")
        ).awaitTermination()

    for table, statement in SQL_BY_METRIC.items():
        assert_matches_sql(monitor.read(table), medium_dir, statement)
    assert {row.state for row in monitor.read(metrics.ALERT_STATES).collect()} == {
        "Normal",
        "Pending",
        "Firing",
    }

    sorted_durations_sql = f"""
    SELECT window_end, list(duration_ms ORDER BY duration_ms) FROM ({sql.CALLS_IN_WINDOWS})
    WHERE endpoint = '/v1/predict-severity' AND isfinite(duration_ms) GROUP BY window_end"""
    durations_by_window = dict(run_sql(medium_dir, sorted_durations_sql)[1])
    percentiles = monitor.read(metrics.LATENCY_PERCENTILES).collect()
    assert {row.window_end: row.calls for row in percentiles} == {
        end: len(values) for end, values in durations_by_window.items()
    }
    for end, n, *estimates in percentiles:
        for q, estimate in zip((0.5, 0.95), estimates, strict=True):
            assert (
                estimate
                in durations_by_window[end][
                    max(1, math.floor((q - 0.01) * n))
                    - 1 : math.ceil((q + 0.01) * n)
                    + 1
                ]
            )


def test_latency_sketch_rank_error_is_within_one_percent_after_compaction(
    spark, tmp_path
):
    monitor = ServiceMonitor(spark, str(tmp_path), [metrics.LATENCY_PERCENTILES])
    columns = (
        "id AS call_id",
        "timestamp_ntz '2026-06-01' AS called_at",
        "double(id) AS duration_ms",
    )
    for batch_id in range(3):
        calls = spark.range(batch_id, 300_000, 3).selectExpr(
            *columns, "'/v1/predict-severity' AS endpoint"
        )
        monitor.process(calls, batch_id)
    for _, calls, p50, p95 in monitor.read(metrics.LATENCY_PERCENTILES).collect():
        assert (calls, p50, p95) == (
            300_000,
            pytest.approx(150_000, abs=3000),
            pytest.approx(285_000, abs=3000),
        )


def test_late_calls_split_and_remove_silences_across_days(spark, tmp_path):
    monitor = ServiceMonitor(
        spark, str(tmp_path), [metrics.SILENCES, metrics.REQUEST_TOTALS]
    )
    start, day = datetime(2026, 6, 1, 23, 59), 86_400

    def process_and_get_silences(batch_id, *seconds):
        calls = (
            {"call_id": second, "called_at": start + timedelta(seconds=second)}
            for second in seconds
        )
        monitor.process(
            create_raw_table(spark, "http_calls", calls, status=200), batch_id
        )
        return [
            duration
            for _, duration in collect_sorted_rows(
                monitor.read(metrics.SILENCES), "silent_from", "silent_seconds"
            )
        ]

    assert monitor.ongoing_silence(start).count() == 1
    assert process_and_get_silences(0, 0, 120, 9 * day) == [120, 9 * day - 120]
    assert process_and_get_silences(1, 4 * day) == [120, 4 * day - 120, 5 * day]
    assert process_and_get_silences(2, 60) == [4 * day - 120, 5 * day]
    last_call_at = start + timedelta(days=9)
    assert [
        monitor.ongoing_silence(last_call_at + timedelta(seconds=elapsed)).count()
        for elapsed in (60, 61)
    ] == [0, 1]


def test_alert_fires_on_no_data_or_silence_and_clears_on_late_call(spark, tmp_path):
    start = datetime(2026, 6, 1)
    (tmp_path / "http_calls.parquet").mkdir()

    def process_and_get_states(*seconds):
        calls = create_raw_table(
            spark,
            "http_calls",
            ({"called_at": start + timedelta(seconds=second)} for second in seconds),
        )
        if seconds:
            calls.write.mode("append").parquet(str(tmp_path / "http_calls.parquet"))
        monitor = SilenceMonitor(
            spark, str(tmp_path / "watch"), start, start + timedelta(minutes=3)
        )
        monitor.start(
            stream_table(spark, str(tmp_path), "http_calls")
        ).awaitTermination()
        return [
            row[1:]
            for row in collect_sorted_rows(
                monitor.read(), "as_of", "silent_seconds", "state"
            )
        ]

    assert process_and_get_states() == [(None, "NoData")] * 4
    assert process_and_get_states(60, 60, 181) == [
        (None, "NoData"),
        (0, "Normal"),
        (60, "Normal"),
        (120, "Silent"),
    ]
    assert process_and_get_states(-86_400, 60, 120.5) == [
        (86_400, "Silent"),
        (0, "Normal"),
        (60, "Normal"),
        (59.5, "Normal"),
    ]


def test_ledger_records_only_new_ids(spark, tmp_path):
    monitor = ServiceMonitor(spark, str(tmp_path), [metrics.REQUEST_TOTALS])
    for batch_id, call_ids in enumerate([(1, 1, 2), (2, 3)]):
        calls = (
            {"call_id": call_id, "called_at": datetime(2026, 6, 1)}
            for call_id in call_ids
        )
        monitor.process(
            create_raw_table(spark, "http_calls", calls, status=200), batch_id
        )
    assert collect_sorted_rows(monitor.ledger.table.read(), "call_id", "batch_id") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_keeps_latest_measurement_per_site_regardless_of_arrival_order(
    spark, medium_dir, tmp_path
):
    sites = site_reference_load(spark, medium_dir)
    for _ in write_in_batches(medium_dir, tmp_path, "site_snapshots", range(3)):
        stream = LatestMeasurements(spark, str(tmp_path / "feed"), sites)
        stream.start(
            stream_table(spark, str(tmp_path), "site_snapshots")
        ).awaitTermination()

    site_lookup = {row.site_id: (row.gestionnaire, row.axe) for row in sites.collect()}
    measurements = snapshot_measurements(spark, medium_dir).dropna(
        subset=["site_id", "measured_at"]
    )
    expected = {}
    for snapshot_id, _, site_id, measured_at, flow, speed in measurements.orderBy(
        "measured_at", "snapshot_id", "seq"
    ).collect():
        valid_speed = speed if speed is not None and speed < 200 else None
        expected[site_id] = (
            site_id,
            snapshot_id,
            measured_at,
            flow,
            valid_speed,
            *site_lookup.get(site_id, (None, None)),
        )
    assert_same_rows(stream.read().collect(), expected.values())


def test_keeps_best_sensor_reading_regardless_of_arrival_order(
    spark, medium_dir, tmp_path
):
    static_tables = [
        read_table(spark, medium_dir, name) for name in ("caracteristiques", "sensors")
    ]
    for _ in write_in_batches(medium_dir, tmp_path, "sensor_hours", range(3)):
        stream = AccidentTraffic(spark, str(tmp_path / "traffic"), *static_tables)
        stream.start(
            stream_table(spark, str(tmp_path), "sensor_hours")
        ).awaitTermination()
    assert_matches_sql(
        stream.read().drop("etat_trafic"), medium_dir, sql.ACCIDENT_READINGS
    )
