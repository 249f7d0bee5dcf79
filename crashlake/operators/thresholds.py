"""Decision threshold selection on the grid 0.01, 0.02, ..., 0.99 for a target recall.

Scores are aggregated per grid step before the shuffle, so a group of any size reduces to at most 100 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.stats import ratio_or_zero
from crashlake.operators.classification import ScoreColumns

STEPS = 100


def highest_step(score: Column) -> Column:
    """Return the highest grid step whose threshold is at or below the score, or 0 if there is none.

    ``floor(score * 100)`` would be wrong for scores on the grid, since 0.29 * 100 is just below 29 in floating point.
    """
    nearest = F.rint(score * STEPS)
    step = F.when(score < nearest / STEPS, nearest - 1).otherwise(nearest)
    return F.least(F.greatest(step, F.lit(0)), F.lit(STEPS - 1)).cast("int")


def calibrate(
    df: DataFrame,
    columns: ScoreColumns,
    target_recall: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``positives`` and highest ``threshold`` meeting the target recall (the lowest if none does)."""
    curve = _with_recall(_positives_per_step(df, columns, group_cols), group_cols)
    best_step = F.max(_step_if_target_met(target_recall))
    return curve.groupBy(*group_cols).agg(
        F.coalesce(F.max("positives"), F.lit(0)).alias("positives"),
        (F.greatest(best_step, F.lit(1)) / STEPS).alias("threshold"),
    )


def recall_curve(
    df: DataFrame, columns: ScoreColumns, target_recall: float
) -> DataFrame:
    """Return one row per threshold with its true positive count, its recall and whether ``calibrate`` selects it."""
    grid = df.sparkSession.range(1, STEPS, 1, 1).selectExpr(
        "int(id) AS step", "0L AS at_step"
    )
    step_counts = _positives_per_step(df, columns, ()).unionByName(grid)
    curve = _with_recall(
        step_counts.groupBy("step").agg(F.sum("at_step").alias("at_step")), ()
    )
    best_step = F.greatest(
        F.max(_step_if_target_met(target_recall)).over(Window.partitionBy()), F.lit(1)
    )
    step = F.col("step")
    return curve.filter(step > 0).select(
        step,
        (step / STEPS).alias("threshold"),
        "positives",
        "detected",
        "recall",
        (step == best_step).alias("chosen"),
    )


def _positives_per_step(
    df: DataFrame, columns: ScoreColumns, group_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(
        *group_cols, highest_step(F.col(columns.score)).alias("step")
    ).agg(columns.positives.alias("at_step"))


def _with_recall(step_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(F.desc("step"))
    totals = {
        "positives": F.sum("at_step").over(group_window),
        "detected": F.sum("at_step").over(running_window),
    }
    return step_counts.withColumns(totals).withColumn(
        "recall", ratio_or_zero("detected", "positives")
    )


def _step_if_target_met(target_recall: float) -> Column:
    return F.when(F.col("recall") >= target_recall, F.col("step"))
