"""Tests for the generic operators: results against brute-force references, and skew handling in query plans."""

import math
import statistics
import time
from random import Random

import pytest
from pyspark.sql import functions as F

from crashlake.concurrency import map_concurrently, run_concurrently
from crashlake.operators import classification, rules, stability, thresholds
from crashlake.operators.dedup import first_per_key
from crashlake.operators.joins import interval_join, lookup_join
from crashlake.operators.welch import welch_test
from crashlake.sources.literal import create_local_df
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

SCORE_COLUMNS = classification.ScoreColumns("label", "score")


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    deduplicated_df = first_per_key(
        spark.range(1000).selectExpr("id", "id % 2 AS key"), ["key"], [F.desc("id")]
    )
    plan = get_physical_plan(deduplicated_df)
    assert plan.index("Exchange") < plan.index("1, Partial")
    assert collect_sorted_rows(deduplicated_df) == [(998, 0), (999, 1)]


def test_lookup_join_splits_skewed_partition_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 512) AS load"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    max_df = (
        joined_df.groupBy("key")
        .agg(F.max("load").alias("a"), F.max("count").alias("b"))
        .agg(F.max("a"), F.max("b"))
    )
    assert max_df.collect()[0][1] == 20_000
    assert "skew=true" in get_physical_plan(max_df)


def test_interval_join_matches_brute_force(spark):
    rng = Random(1)
    limits = [-(2**31), 2**31 - 1]
    points = [
        (index, rng.choice("ab"), rng.choice([*range(-300, 300), *limits, None]))
        for index in range(400)
    ]
    spans = [
        (rng.randint(-300, 300), rng.choice([-3, 0, 1, 15, 16, 17, 300, 70_000]))
        for _ in range(120)
    ]
    intervals = [
        (index, rng.choice(["a", "b", None]), low, low + size)
        for index, (low, size) in enumerate(spans)
    ]
    intervals += [(-1, "a", *limits), (-2, "a", None, 5)]

    joined_df = interval_join(
        create_local_df(spark, points, "p int, key string, at int"),
        create_local_df(spark, intervals, "i int, key string, low int, high int"),
        *(["key"], "at", "low", "high"),
    )
    assert collect_sorted_rows(joined_df, "p", "i") == sorted(
        (p, i)
        for p, point_key, position in points
        for i, interval_key, low, high in intervals
        if point_key == interval_key
        and None not in (position, low)
        and low <= position <= high
    )


def test_rules_skip_nulls_and_apply_configured_tolerance(spark):
    df = spark.range(1001).selectExpr(
        "2020 AS year", "nullif(id, 0) AS a", "least(id, 998) AS b", "int(NULL) AS c"
    )
    suite = [
        rules.between("a", 1, 999, per_thousand=1),
        rules.between("a", 1, 998, per_thousand=1),
        rules.not_null("a"),
        rules.unique("b"),
        rules.one_of("c", (1,)),
        rules.not_null("c", since=2021),
    ]
    assert collect_sorted_rows(
        rules.evaluate_rules(df, suite, "year"),
        "rule",
        "checked",
        "unexpected",
        "success",
    ) == [
        ("between 1 and 998", 1000, 2, False),
        ("between 1 and 999", 1000, 1, True),
        ("not null", 1001, 1, False),
        ("one of 1", 0, 0, True),
        ("unique", 1001, 3, False),
    ]


def test_highest_step_is_inclusive_at_grid_boundaries(spark):
    scores = [(step / 100, min(step, 99)) for step in range(101)]
    scores += [(math.nextafter(step / 100, 0), step - 1) for step in range(1, 101)]
    df = create_local_df(spark, scores, "score double, step int")
    assert (
        df.filter(thresholds.highest_step(F.col("score")) != F.col("step")).count() == 0
    )


def test_calibrate_selects_highest_threshold_meeting_recall_or_falls_back_to_lowest(
    spark,
):
    rows = [
        ("met", index >= 3, p)
        for index, p in enumerate([0.05, 0.1, 0.15, 0.6, 0.65, 0.7, 0.9, 0.95])
    ]
    rows += [
        ("missed", True, 0.9),
        ("missed", True, 0.001),
        ("no positives", False, 0.7),
    ]
    df = create_local_df(spark, rows, "grp string, label boolean, score double")
    thresholds_df = thresholds.calibrate(df, SCORE_COLUMNS, 0.8, ["grp"])
    assert collect_sorted_rows(thresholds_df) == [
        ("met", 5, 0.65),
        ("missed", 2, 0.01),
        ("no positives", 0, 0.01),
    ]


def test_average_precision_groups_tied_scores(spark):
    rows = [
        (1, True, 0.9),
        (1, False, 0.5),
        (1, True, 0.5),
        (1, False, 0.3),
        (1, True, 0.1),
        (2, False, 0.4),
    ]
    df = create_local_df(spark, rows, "grp int, label boolean, score double")
    expected = [(1, 5, 3, 4, (1 + 2 / 3 + 3 / 5) / 3), (2, 1, 0, 1, 0.0)]
    assert_same_rows(
        classification.average_precision(df, SCORE_COLUMNS, ["grp"]).collect(), expected
    )


def test_psi_distinguishes_drift_from_noise(spark):
    rng = Random(4)
    repeated = [rng.gauss(0, 1) for _ in range(500)] * 2
    rows = [
        (
            index >= 500,
            rng.gauss(130 if index >= 500 else 50, 5),
            rng.gauss(50, 5),
            x,
            "ab"[index >= 750],
        )
        for index, x in enumerate(repeated)
    ]
    df = create_local_df(
        spark,
        rows,
        "later boolean, shifted double, alike double, same double, code string",
    )
    psi_df = stability.compute_psi_per_column(df, df.columns[1:], F.col("later"))
    result = {row.feature: row for row in psi_df.collect()}
    assert result["shifted"].drifted and not result["alike"].drifted
    assert (result["same"].psi, result["same"].bins) == (0, 11)
    assert result["code"].psi == pytest.approx(
        0.5 * math.log(2) + 0.4999 * math.log(5000)
    )


def test_welch_test_matches_formula_and_returns_null_for_degenerate_samples(spark):
    samples = {
        "usual": ([1.0, 2.0, 4.0], [5.0, 9.0, 9.5, 20.0]),
        "lone": ([1.0], [2.0, 3.0]),
        "flat": ([0.1] * 7, [0.3] * 9),
    }
    rows = [
        (name, side == 0, x)
        for name, pair in samples.items()
        for side in (0, 1)
        for x in pair[side]
    ]
    rows += [("usual", None, 99.0), ("usual", True, None)]
    df = create_local_df(spark, rows, "grp string, a boolean, x double")
    result = {
        row.grp: row for row in welch_test(df, ["grp"], "x", F.col("a")).collect()
    }

    sample1, sample2 = samples["usual"]
    v1 = statistics.variance(sample1) / 3
    v2 = statistics.variance(sample2) / 4
    t_stat = (statistics.mean(sample1) - statistics.mean(sample2)) / math.sqrt(v1 + v2)
    assert result["usual"][1:5] == pytest.approx(
        (3, 4, t_stat, (v1 + v2) ** 2 / (v1**2 / 2 + v2**2 / 3))
    )
    assert 0.05 < result["usual"].p_value < 0.1
    assert result["lone"][3:] == result["flat"][3:] == (None, None, None)


def test_concurrent_actions_preserve_order_and_cancel_on_failure(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), range(20)
    ) == list(range(20))
    start_time = time.monotonic()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            spark.range(10**15).agg(F.max(F.xxhash64("id"))).collect,
            lambda: 1 / 0,
        )
    assert time.monotonic() - start_time < 60
