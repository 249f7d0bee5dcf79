"""Shared training workflow: fit on the training years, calibrate on the validation year, evaluate on the test year."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.classification import OUTCOMES, with_recall_and_f1
from crashlake.plans.evaluation.policies import TARGET_RECALL, national_threshold
from crashlake.plans.evaluation.scores import SCORE_COLUMNS
from crashlake.plans.lake.features import FeatureSet, in_split
from crashlake.plans.models.encoding import MAX_FIT_ROWS, prepare_training_set
from crashlake.plans.models.families import Logistic, ModelConfig
from crashlake.plans.models.model import SeverityModel
from crashlake.sources.scratch import materialize

MIN_F1_MACRO = 0.70

TEST_METRICS = (
    "test_rows",
    "test_severe",
    "threshold",
    *OUTCOMES,
    "recall",
    "f1_macro",
)
# Columns needed alongside the scores to calibrate and evaluate thresholds.
POLICY_COLUMNS = ("split", "departement", "agglomeration", SCORE_COLUMNS.label)


@dataclass(frozen=True)
class TrainingResult:
    """A calibrated model and its scores for the validation and test years."""

    model: SeverityModel
    scored: DataFrame
    train_rows: int

    def test_metrics(self) -> DataFrame:
        """Return one row with ``train_rows``, the ``TEST_METRICS`` and the promotion check (``meets_gates``)."""
        threshold = self.model.threshold
        confusion_df = self.scored.filter(in_split("test")).agg(
            *SCORE_COLUMNS.outcome_counts(SCORE_COLUMNS.reaches(threshold))
        )
        metrics_df = with_test_size(with_recall_and_f1(confusion_df)).withColumn(
            "threshold", F.lit(threshold)
        )
        train_rows = F.lit(self.train_rows).cast("long").alias("train_rows")
        return metrics_df.select(train_rows, *TEST_METRICS, meets_gates())


def meets_gates() -> Column:
    """Return whether ``recall`` and ``f1_macro`` meet the minimums required to stage a model."""
    return (
        (F.col("recall") >= TARGET_RECALL) & (F.col("f1_macro") >= MIN_F1_MACRO)
    ).alias("meets_gates")


def with_test_size(confusion_df: DataFrame) -> DataFrame:
    """Add ``test_rows`` and ``test_severe`` to confusion matrix counts."""
    return confusion_df.withColumns(
        {"test_rows": F.expr("tp + fp + fn + tn"), "test_severe": F.expr("tp + fn")}
    )


def score_held_out(
    model: SeverityModel, features_df: DataFrame, kept: Sequence[str] | None = None
) -> DataFrame:
    """Score and materialize the validation and test rows, retaining the ``kept`` input columns (default: all)."""
    scored_df = model.score(features_df.filter(in_split("valid", "test"))).withColumn(
        SCORE_COLUMNS.weight, F.lit(1)
    )
    return materialize(
        (
            scored_df
            if kept is None
            else scored_df.select(*kept, SCORE_COLUMNS.score, SCORE_COLUMNS.weight)
        ),
        "scores",
    )


def train(
    features_df: DataFrame,
    feature_set: FeatureSet,
    config: ModelConfig,
    max_fit_rows: int = MAX_FIT_ROWS,
    kept: Sequence[str] | None = None,
) -> TrainingResult:
    """Fit a model and calibrate its threshold. ``features_df`` is read several times, so materialize it first.

    Logistic regression uses all training rows; tree models use a sample if there are more than ``max_fit_rows``.
    ``kept`` lists the columns to store with the scores (default: all).
    """
    max_rows = math.inf if isinstance(config, Logistic) else max_fit_rows
    train_set = prepare_training_set(
        features_df.filter(in_split("train")), feature_set, max_rows
    )
    model = SeverityModel.fit(train_set, config)
    scored_df = score_held_out(model, features_df, kept)
    return TrainingResult(
        replace(model, threshold=national_threshold(scored_df)),
        scored_df,
        train_set.size,
    )
