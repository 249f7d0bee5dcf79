"""Feature and prediction drift. Neither requires labels, which only arrive with the next yearly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.operators.stability import PSI_DRIFT_THRESHOLD, compute_psi_per_column
from crashlake.plans.evaluation.scores import SCORE_COLUMNS
from crashlake.plans.lake.features import FeatureSet, in_split


def feature_drift(features_df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training years and the test year.

    ``bins`` is reported because high-cardinality features show a higher PSI by chance alone.
    """
    psi_df = compute_psi_per_column(
        features_df.filter(in_split("train", "test")),
        feature_set.columns,
        in_split("test"),
    )
    return psi_df.select("feature", "bins", "psi", "drifted")


def score_drift(scored_df: DataFrame) -> DataFrame:
    """Compute the PSI of test scores against the validation year, since a model is overconfident on training data."""
    psi_df = compute_psi_per_column(
        scored_df.filter(in_split("valid", "test")),
        [SCORE_COLUMNS.score],
        in_split("test"),
    )
    return psi_df.select("feature", "bins", "psi", "drifted")


def drift_report(
    features_df: DataFrame, feature_set: FeatureSet, scored_df: DataFrame
) -> DataFrame:
    """Return the features by descending PSI, with the prediction PSI and a flag recommending retraining."""
    psi_df = feature_drift(features_df, feature_set).unionByName(score_drift(scored_df))
    is_score = F.col("feature") == SCORE_COLUMNS.score
    global_window = Window.partitionBy()
    summary_cols = {
        "prediction_psi": F.max(F.when(is_score, F.col("psi"))).over(global_window),
        "retrain": F.coalesce(
            F.max("psi").over(global_window) >= PSI_DRIFT_THRESHOLD, F.lit(False)
        ),
    }
    return (
        psi_df.drop("bins")
        .withColumns(summary_cols)
        .filter(~is_score)
        .orderBy(F.desc("psi"), "feature")
    )
