"""Tests against hand-computed results, with a focus on boundary cases. All rows are synthetic."""

from datetime import datetime, timedelta

import pytest

from crashlake.plans.evaluation import reports
from crashlake.plans.evaluation.policies import Thresholds
from crashlake.plans.exploration import reidentification, severity
from crashlake.plans.lake import accidents, silver
from crashlake.plans.service import access_log, prediction_log
from crashlake.plans.traffic import roads
from crashlake.sources.literal import create_local_df
from crashlake.streaming import metrics
from tests.support import assert_same_rows, create_raw_table, collect_sorted_rows


def test_rejected_record_gets_first_matching_reason(spark):
    invalid_fields = {"jour": "30", "hrmn": "7:45", "dep": None}
    cases = [
        ({"num_acc": "alone", **invalid_fields}, "no_persons"),
        ({"num_acc": "unread", **invalid_fields}, "no_label"),
        (invalid_fields, "bad_date"),
        ({"hrmn": "7:45", "dep": None}, "no_hour"),
        ({"dep": None}, "no_department"),
        ({"hrmn": "27:10"}, None),
        ({}, "repeated_id"),
        ({"dep": None}, "no_department"),
    ]
    defaults = {
        "num_acc": "1",
        "an": "2023",
        "mois": "2",
        "jour": "28",
        "hrmn": "08h30",
        "dep": "75",
    }
    persons = create_raw_table(
        spark,
        "usagers",
        [{"num_acc": "1", "grav": "1"}, {"num_acc": "unread", "grav": "x"}],
    )
    cleaned_df = silver.clean_table(
        "caracteristiques",
        create_raw_table(
            spark, "caracteristiques", [row for row, _ in cases], **defaults
        ),
    )
    rejected_df = accidents.get_rejected_records(
        cleaned_df, silver.clean_table("usagers", persons)
    )
    assert collect_sorted_rows(rejected_df, "line_no", "reason") == [
        (n, reason) for n, (_, reason) in enumerate(cases, 1) if reason
    ]


class TestThresholds:
    """The recall target requires detecting 56 of 69 severe validation accidents, and 32 of the 39 in built-up areas."""

    @pytest.fixture
    def scored(self, spark):
        rows = [
            ("valid", "01", False, True, 0.6, 30),
            ("valid", "02", True, True, 0.4, 29),
            ("valid", "75", True, True, 0.1, 10),
            ("test", "01", True, True, 0.5, 2),
            ("test", "02", True, True, 0.5, 3),
            ("test", "02", False, False, 0.7, 3),
            ("test", "75", True, True, 0.1, 4),
            ("test", "75", True, False, 0.05, 8),
        ]
        schema = "split string, departement string, agglomeration boolean, is_grave boolean, probabilite double"
        return create_local_df(spark, rows, f"{schema}, accidents long")

    def test_department_threshold_requires_30_severe_accidents_and_zone_ties_default_to_rural(
        self, scored
    ):
        thresholds = Thresholds.calibrate(scored)
        assert (thresholds.national, thresholds.zones) == (0.4, {False: 0.6, True: 0.1})
        assert collect_sorted_rows(thresholds.departments) == [
            ("01", 30, True, "department", 0.6),
            ("02", 29, False, "zone", 0.6),
            ("75", 10, True, "zone", 0.1),
        ]

    def test_reports_compute_class_and_department_metrics(self, scored):
        report = reports.classification_report(scored, 0.4).filter(
            "policy = 'calibrated' AND label LIKE '%grave'"
        )
        expected_by_class = [
            ("grave", 5 / 8, 5 / 9, 10 / 17, 9, 0.65),
            ("non_grave", 8 / 12, 8 / 11, 16 / 23, 11, 0.65),
        ]
        assert_same_rows(report.drop("policy").collect(), expected_by_class)
        departments = collect_sorted_rows(
            reports.metrics_by_department(scored, 0.4),
            "departement",
            "p_median",
            "below_target",
        )
        assert_same_rows(
            departments, [("01", 0.5, False), ("02", 0.6, False), ("75", 0.05, True)]
        )


def test_feature_value_requires_500_accidents_and_excludes_sentinel(spark):
    lighting_expr = (
        "CASE WHEN id < 500 THEN 1 WHEN id < 999 THEN 2 ELSE -1 END AS luminosite"
    )
    df = spark.range(1600).selectExpr(
        lighting_expr, "id % 4 = 0 AS is_grave", "'train' AS split", "id < 2 AS flag"
    )
    assert collect_sorted_rows(severity.by_feature_value(df, ("luminosite",))) == [
        ("luminosite", "1", 500, 125, 0.25)
    ]
    assert_same_rows(
        severity.by_split(df).collect(), [("train", 1600, 400, 0.25, 2.0, 2 / 3, 3.0)]
    )
    assert collect_sorted_rows(
        severity.by_flag(df, ("flag",)), "present", "n", "severe"
    ) == [(False, 1598, 399), (True, 2, 1)]


def test_top_departments_are_selected_by_count_and_ranked_by_severe_rate(spark):
    rows = [("03", True), ("03", True), ("02", False), ("01", False)]
    top_departments = severity.rank_top_departments(
        create_local_df(spark, rows, "departement string, is_grave boolean"), 2
    )
    assert collect_sorted_rows(top_departments, "rate_rank", "departement") == [
        (1, "01"),
        (2, "03"),
    ]


def test_match_funnel_counts_location_rows_and_distinct_matched_accidents(spark):
    rows = [
        {},
        {"pr": "13"},
        {"num_acc": "2"},
        {"num_acc": "3", "voie": "RUE HAUTE"},
        {"num_acc": "4", "catr": "4"},
    ]
    locations = create_raw_table(
        spark, "lieux", rows, num_acc="1", catr="1", voie="7", pr="12"
    )
    matches = create_local_df(
        spark, [(2023, "1"), (2023, "1")], "millesime int, num_acc string"
    )
    assert_same_rows(
        roads.match_funnel(locations, matches).collect(),
        [(2023, 5, 4, 3, 1, 0.6, 0.2, 1 / 3)],
    )


def test_coarser_locations_reduce_reidentification_risk(spark):
    rows = [
        {"lat": "48,50"},
        {"lat": " 48.5"},
        {},
        {"com": "b"},
        {"jour": "2"},
        {"num_acc": "0", "dep": "13"},
    ]
    defaults = {
        "com": "a",
        "dep": "75",
        "an": "2023",
        "mois": "1",
        "jour": "1",
        "hrmn": "08:00",
    }
    raw_df = create_raw_table(
        spark,
        "caracteristiques",
        ({"num_acc": str(n), **row} for n, row in enumerate(rows)),
        **defaults,
    )
    assert collect_sorted_rows(
        reidentification.audit_reidentification_risk(raw_df).drop("millesime")
    ) == [
        ("commune_day", 5, 3, 2, 0.4),
        ("department_day", 5, 2, 1, 0.2),
        ("department_month_hour", 5, 1, 0, 0),
        ("point_day", 5, 4, 3, 0.6),
    ]


class TestService:
    MIDNIGHT = datetime(2026, 6, 1)

    def calls(self, spark, *rows):
        records = (
            {
                "call_id": call_id,
                "called_at": self.MIDNIGHT + timedelta(seconds=second),
                "status": status,
            }
            for call_id, (second, status) in enumerate(rows)
        )
        return create_raw_table(
            spark,
            "http_calls",
            (call | {"duration_ms": 10.0 * call["call_id"]} for call in records),
        )

    def test_alert_fires_in_sixth_breached_window(self, spark):
        def get_alert_states(*rows):
            alerts = metrics.ALERT_STATES.derive(
                metrics.MINUTE_COUNTS.summarise(self.calls(spark, *rows))
            )
            return [
                state for _, state in collect_sorted_rows(alerts, "window_end", "state")
            ]

        assert get_alert_states((0, 500), (59, 500), (60, 200)) == ["Pending"] * 5 + [
            "Normal"
        ]
        assert get_alert_states((0, 500), (60, 500), (120, 200)) == ["Pending"] * 5 + [
            "Firing",
            "Normal",
        ]
        assert get_alert_states((0, 500), *[(1, 200)] * 99) == ["Normal"] * 5

    def test_availability_is_split_at_month_boundary(self, spark):
        calls = self.calls(spark, (-180, 200), (-1, 500), (0, 200), (59, 200))
        expected = [("2026-05", 3, 2, 2 / 3, False), ("2026-06", 1, 1, 1, True)]
        assert collect_sorted_rows(access_log.monthly_availability(calls)) == expected

    def test_latency_stats_use_deduplicated_successful_calls(self, spark):
        calls = self.calls(spark, *((second, 200) for second in range(20)), (42, 500))
        summary = access_log.latency_summary(calls.union(calls))
        assert collect_sorted_rows(summary) == [
            ("none", 21, 1, 0.5, 100, 190, 190, 190, 95, True)
        ]

    def test_monthly_audit_includes_last_second_of_month(self, spark):
        rows = [
            (self.MIDNIGHT - timedelta(seconds=1), "grave", 0.75),
            (self.MIDNIGHT, "grave", 0.5),
        ]
        schema = "logged_at timestamp_ntz, gravite_predite string, probabilite double"
        predictions = create_local_df(
            spark, [*rows, (self.MIDNIGHT, None, None)], schema
        )
        audit = prediction_log.monthly_audit(
            predictions.selectExpr(
                "*", "'1' modele_version", "string(NULL) departement"
            )
        )
        assert collect_sorted_rows(audit) == [
            ("2026-05", "1", "Inconnu", 1, 1, 1, 0.75),
            ("2026-06", "1", "Inconnu", 2, 1, 0.5, 0.5),
        ]


class TestSevereShares:
    """The fixture has five accidents, of which the first and last are severe."""

    @pytest.fixture
    def frame(self, spark):
        rows = [
            (2022, "train", "75", True, True, True),
            (2022, "train", "75", True, False, False),
            (2022, "train", "01", True, False, False),
            (2022, "train", "01", False, False, False),
            (2023, "test", "01", False, False, True),
        ]
        schema = "millesime int, split string, departement string, agglomeration boolean, flag_pieton boolean"
        return create_local_df(spark, rows, f"{schema}, is_grave boolean")

    def test_year_and_zone_cover_all_accidents_and_department_covers_only_paris(
        self, frame
    ):
        assert collect_sorted_rows(severity.by_year_and_zone(frame)) == [
            ("agglomeration", "false", 2, 1, 1 / 2),
            ("agglomeration", "true", 3, 1, 1 / 3),
            ("departement", "75", 2, 1, 1 / 2),
            ("millesime", "2022", 4, 1, 1 / 4),
            ("millesime", "2023", 1, 1, 1),
        ]

    def test_by_flag_groups_accidents_by_flag_value(self, frame):
        shares = collect_sorted_rows(severity.by_flag(frame, ("flag_pieton",)))
        assert shares == [
            ("flag_pieton", False, 4, 1, 1 / 4),
            ("flag_pieton", True, 1, 1, 1),
        ]

    def test_class_weights_are_balanced_and_null_for_missing_class(self, frame):
        assert collect_sorted_rows(severity.by_split(frame)) == [
            ("test", 1, 1, 1, 1 / 2, None, 0),
            ("train", 4, 1, 1 / 4, 2, 2 / 3, 3),
        ]


def test_sentinel_rate_counts_only_minus_one(spark):
    other_columns = (
        f"1 AS {name}" for name in accidents.CODED_COLUMNS if name != "meteo"
    )
    df = create_local_df(spark, [(-1,), (0,), (1,), (None,)], "meteo int").selectExpr(
        "meteo", *other_columns
    )
    assert collect_sorted_rows(
        severity.feature_sentinel_rates(df).filter("sentinel_count > 0")
    ) == [("meteo", 4, 1, 1 / 4)]
