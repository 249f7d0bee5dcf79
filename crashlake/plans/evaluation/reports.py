"""Performance reports for scores and thresholds on the test year."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.classification import (
    OUTCOMES,
    class_report,
    compute_confusion_counts,
    with_recall_and_f1,
)
from crashlake.operators.ordered import exact_median, ranked_values
from crashlake.plans.evaluation.policies import POLICIES, TARGET_RECALL, Thresholds
from crashlake.plans.evaluation.scores import SCORE_COLUMNS
from crashlake.plans.lake.accidents import CITY_DEPARTMENT
from crashlake.plans.lake.features import in_split

DEFAULT_THRESHOLD = 0.5
SEVERE, NOT_SEVERE = "grave", "non_grave"


def evaluate_default_and_calibrated(
    scored_df: DataFrame, calibrated_threshold: float
) -> DataFrame:
    """Compute test confusion counts, recall and F1 at the default (0.5) and calibrated thresholds."""
    thresholds = {"default": DEFAULT_THRESHOLD, "calibrated": calibrated_threshold}
    predictions = {
        (policy, threshold): SCORE_COLUMNS.reaches(threshold)
        for policy, threshold in thresholds.items()
    }
    test_df = scored_df.filter(in_split("test"))
    return with_recall_and_f1(
        compute_confusion_counts(
            test_df, SCORE_COLUMNS, ["policy", "threshold"], predictions
        )
    )


def classification_report(
    scored_df: DataFrame, calibrated_threshold: float
) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 at the default and calibrated thresholds."""
    return class_report(
        evaluate_default_and_calibrated(scored_df, calibrated_threshold),
        ["policy"],
        SEVERE,
        NOT_SEVERE,
    )


def evaluate_policies_by_scope(
    scored_df: DataFrame, thresholds: Mapping[str, Column | float]
) -> DataFrame:
    """Compute test confusion counts, recall and F1 per ``policy`` and ``scope`` (national or city only)."""
    scopes = {"national": F.lit(True), "city": F.col("departement") == CITY_DEPARTMENT}
    predictions = {
        (policy, scope): F.when(in_scope, SCORE_COLUMNS.reaches(threshold))
        for policy, threshold in thresholds.items()
        for scope, in_scope in scopes.items()
    }
    return with_recall_and_f1(
        compute_confusion_counts(
            scored_df.filter(in_split("test")),
            SCORE_COLUMNS,
            ["policy", "scope"],
            predictions,
        )
    )


def policy_comparison(scored_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compare the four threshold policies on the test year."""
    threshold_cols = {policy: F.col(f"{policy}_threshold") for policy in POLICIES}
    return evaluate_policies_by_scope(thresholds.attach(scored_df), threshold_cols)


def metrics_by_department(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Compute each department's test metrics at a single threshold, with its minimum, median and maximum score."""
    confusion_aggs = SCORE_COLUMNS.outcome_counts(SCORE_COLUMNS.reaches(threshold))
    ranked_df = ranked_values(
        scored_df.filter(in_split("test")),
        ["departement"],
        SCORE_COLUMNS.score,
        SCORE_COLUMNS.cases,
        confusion_aggs,
    )
    departments_df = ranked_df.groupBy("departement").agg(
        *(F.sum(outcome).alias(outcome) for outcome in OUTCOMES),
        F.min("value").alias("p_min"),
        exact_median().alias("p_median"),
        F.max("value").alias("p_max"),
    )
    below_target = (F.col("tp") + F.col("fn") > 0) & (F.col("recall") < TARGET_RECALL)
    return with_recall_and_f1(departments_df).select(
        "departement",
        *OUTCOMES,
        "recall",
        "f1_macro",
        "p_min",
        "p_median",
        "p_max",
        below_target.alias("below_target"),
    )
