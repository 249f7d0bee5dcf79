"""Evaluation queries over a directory of raw tables, using scores from the segment baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.operators import classification
from crashlake.operators.thresholds import recall_curve
from crashlake.plans.evaluation import drift, fairness, reports
from crashlake.plans.evaluation.policies import (
    TARGET_RECALL,
    Thresholds,
    national_threshold,
)
from crashlake.plans.evaluation.scores import SCORE_COLUMNS, segment_scores
from crashlake.plans.lake.features import (
    ENRICHED,
    TEST_YEAR,
    build_feature_matrix,
    in_split,
)
from crashlake.plans.lake.queries import accident_frame, silver_usagers
from crashlake.sources.scratch import materialize


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_scores(build_feature_matrix(accident_frame(spark, data_dir)))


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation recall at each of 99 thresholds and flag the selected one."""
    validation_df = _load_scores(spark, data_dir).filter(in_split("valid"))
    return recall_curve(validation_df, SCORE_COLUMNS, TARGET_RECALL).withColumnRenamed(
        "positives", "severe"
    )


def threshold_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's threshold, falling back to its zone's when it has too few severe accidents."""
    return Thresholds.calibrate(
        materialize(_load_scores(spark, data_dir), "scores")
    ).departments


def threshold_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare national, zone and department thresholds on the test year, for the country and the city."""
    scored_df = materialize(_load_scores(spark, data_dir), "scores")
    return reports.policy_comparison(scored_df, Thresholds.calibrate(scored_df))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 on the test year at the default and calibrated thresholds."""
    scored_df = materialize(_load_scores(spark, data_dir), "scores")
    return reports.classification_report(scored_df, national_threshold(scored_df))


def metrics_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-department metrics at the national threshold and flag departments below the recall target."""
    scored_df = materialize(_load_scores(spark, data_dir), "scores")
    return reports.metrics_by_department(scored_df, national_threshold(scored_df))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision, a threshold-independent measure of score quality, for each year."""
    yearly_df = classification.average_precision(
        _load_scores(spark, data_dir), SCORE_COLUMNS, ["millesime"]
    )
    return yearly_df.withColumnRenamed("positives", "severe")


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's population stability index between the training years and the test year."""
    return drift.feature_drift(
        build_feature_matrix(accident_frame(spark, data_dir)), ENRICHED
    )


def single_driver_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accidents with exactly one driver, with that driver's sex and age band."""
    return fairness.single_driver_accidents(silver_usagers(spark, data_dir))


def fairness_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted severe rate, recall and false-positive rate per sex and age band, with the largest gaps."""
    usagers_df = silver_usagers(spark, data_dir).filter(F.col("millesime") == TEST_YEAR)
    features_df = fairness.with_driver_attributes(
        build_feature_matrix(accident_frame(spark, data_dir)), usagers_df
    )
    scored_df = materialize(segment_scores(features_df, *fairness.ATTRIBUTES), "scores")
    return fairness.audit_fairness(scored_df, national_threshold(scored_df)).drop(
        "severe", "tp", "fp"
    )
