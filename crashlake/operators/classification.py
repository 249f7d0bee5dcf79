"""Binary classification metrics. All except average precision are derived from the confusion matrix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.stats import ratio_or_zero, sum_if
from crashlake.operators.ordered import running_totals
from crashlake.operators.reshape import explode_records

OUTCOMES = ("tp", "fp", "fn", "tn")


@dataclass(frozen=True)
class ScoreColumns:
    """Column names for a boolean label, its score and an optional frequency weight (cases per row)."""

    label: str
    score: str
    weight: str | None = None

    @property
    def cases(self) -> Column:
        return F.col(self.weight) if self.weight else F.lit(1)

    @property
    def positives(self) -> Column:
        """Aggregate expression for the number of positive cases."""
        return sum_if(F.col(self.label), self.cases)

    def reaches(self, threshold: Column | float) -> Column:
        """Return the predicted label: true if the score is at or above ``threshold``."""
        return F.col(self.score) >= threshold

    def outcome_counts(self, predicted: Column, suffix: str = "") -> list[Column]:
        """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``. Null predictions are not counted."""
        actual = F.col(self.label)
        conditions = (
            actual & predicted,
            ~actual & predicted,
            actual & ~predicted,
            ~actual & ~predicted,
        )
        return [
            sum_if(cond, self.cases).alias(name + suffix)
            for name, cond in zip(OUTCOMES, conditions, strict=True)
        ]


def compute_confusion_counts(
    df: DataFrame,
    columns: ScoreColumns,
    key_cols: Sequence[str],
    predictions: Mapping[tuple, Column],
) -> DataFrame:
    """Compute confusion counts for several prediction columns in one pass. Each gets a row, even if it is all null.

    The keys of ``predictions`` are tuples of literals, which are output in the ``key_cols`` columns.
    """
    agg_groups = (
        columns.outcome_counts(predicted, f"_{index}")
        for index, predicted in enumerate(predictions.values())
    )
    records = (
        dict(zip(key_cols, key, strict=True))
        | {outcome: F.col(f"{outcome}_{index}") for outcome in OUTCOMES}
        for index, key in enumerate(predictions)
    )
    return df.agg(*(agg for aggs in agg_groups for agg in aggs)).select(
        explode_records(records)
    )


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def with_recall_and_f1(confusion_df: DataFrame) -> DataFrame:
    """Add the positive class's ``recall`` and ``f1_macro``, the mean F1 of both classes."""
    positive = _class_metrics("tp", "fp", "fn")
    negative = _class_metrics("tn", "fn", "fp")
    return confusion_df.withColumns(
        {
            "recall": positive["recall"],
            "f1_macro": (positive["f1"] + negative["f1"]) / 2,
        }
    )


def class_report(
    confusion_df: DataFrame,
    group_cols: Sequence[str],
    positive_name: str,
    negative_name: str,
) -> DataFrame:
    """Return four report rows per confusion matrix: one per class, the macro average and the support-weighted average."""
    positive = _class_metrics("tp", "fp", "fn")
    negative = _class_metrics("tn", "fn", "fp")
    n_positive = F.col("tp") + F.col("fn")
    n_negative = F.col("tn") + F.col("fp")
    total = n_positive + n_negative
    macro_avg = {name: (positive[name] + negative[name]) / 2 for name in positive}
    weighted_avg = {
        name: ratio_or_zero(
            positive[name] * n_positive + negative[name] * n_negative, total
        )
        for name in macro_avg
    }
    records = (
        {"label": positive_name, **positive, "support": n_positive},
        {"label": negative_name, **negative, "support": n_negative},
        {"label": "macro_avg", **macro_avg, "support": total},
        {"label": "weighted_avg", **weighted_avg, "support": total},
    )
    accuracy = ratio_or_zero(F.col("tp") + F.col("tn"), total)
    return confusion_df.select(
        *group_cols, explode_records(records), accuracy.alias("accuracy")
    )


def average_precision(
    df: DataFrame, columns: ScoreColumns, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``positives``, ``distinct_scores`` and the exact ``avg_precision`` for each group.

    Average precision is the sum of precision times the increase in recall over the distinct scores, highest first.
    Spark ML's area under the precision-recall curve differs: it interpolates and bins the scores.
    """
    score_counts = df.groupBy(*group_cols, columns.score).agg(
        F.sum(columns.cases).alias("n"), columns.positives.alias("hits")
    )
    cumulative_df = running_totals(
        score_counts, group_cols, [F.desc(columns.score)], ["n", "hits"]
    )
    precision_sum = F.sum(F.col("running_hits") / F.col("running_n") * F.col("hits"))
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        F.sum("hits").alias("positives"),
        F.count("*").alias("distinct_scores"),
        ratio_or_zero(precision_sum, F.sum("hits")).alias("avg_precision"),
    )
