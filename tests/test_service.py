"""Tests for requests, request archiving and the prediction log. All requests and log lines are synthetic."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from crashlake.plans.lake.features import build_feature_matrix
from crashlake.plans.lake.queries import accident_frame
from crashlake.plans.service.prediction_log import PredictionTable, parse_predictions
from tests.support import create_raw_table, collect_sorted_rows, list_parquet_files


def dump_parquet_contents(directory):
    return repr(
        [pq.read_table(path).to_pylist() for path in list_parquet_files(directory)]
    )


class TestPredictionTable:
    TIMES = [
        "2025-06-30T10:00:00Z",
        "2025-07-01T13:59:59+02:00",
        "2025-07-01T12:00:00Z",
        "2027-01-01T00:00:00Z",
    ]
    AS_OF = datetime(2026, 7, 1, 12)

    def lines(self, spark, timestamps):
        entries = (
            {"event": "prediction", "timestamp": ts, "modele_version": ts}
            for ts in timestamps
        )
        return create_raw_table(
            spark,
            "prediction_log",
            ({"raw_line": json.dumps(entry)} for entry in entries),
        )

    def test_rerun_inserts_only_new_records(self, spark, tmp_path):
        table = PredictionTable(spark, str(tmp_path))
        table.load(self.lines(spark, self.TIMES[2:]))
        table.load(self.lines(spark, self.TIMES * 2))
        assert collect_sorted_rows(table.read(), "modele_version") == [
            (ts,) for ts in sorted(self.TIMES)
        ]

    def test_retention_purges_expired_rows_incrementally_and_is_idempotent(
        self, spark, tmp_path
    ):
        table = PredictionTable(spark, str(tmp_path))
        table.load(self.lines(spark, self.TIMES))
        table.apply_retention(datetime(2026, 7, 1))
        table.apply_retention(self.AS_OF)
        assert [ts in dump_parquet_contents(tmp_path) for ts in self.TIMES] == [
            False,
            False,
            True,
            True,
        ]
        expected_counts = [
            (date(2025, 6, 30), 1, 0),
            (date(2025, 7, 1), 2, 1),
            (date(2027, 1, 1), 1, 1),
        ]
        assert collect_sorted_rows(table.retention_account()) == expected_counts

        files_before = list_parquet_files(tmp_path)
        table.apply_retention(self.AS_OF)
        assert list_parquet_files(tmp_path) == files_before
