"""Welch's t-test for two samples with unequal variances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.stats import student_two_sided_p


def welch_test(
    df: DataFrame, group_cols: Sequence[str], value_col: str, in_first_sample: Column
) -> DataFrame:
    """Compute ``n_first``, ``n_second``, ``t_stat``, ``dof`` and the two-sided ``p_value`` for each group.

    Rows where the value or ``in_first_sample`` is null are excluded from both samples. The three statistics are
    null when a sample has fewer than two values or both samples are constant.
    """

    def build_sample_aggs(sample: str, in_sample: Column) -> list[Column]:
        values = F.when(in_sample, F.col(value_col))
        # Merging partial variances can introduce floating-point error even when the sample is constant.
        variance = F.when(F.min(values) == F.max(values), 0.0).otherwise(
            F.var_samp(values)
        )
        sq_se = F.when(F.count(values) > 1, variance / F.count(values))
        return [
            F.count(values).alias(f"n_{sample}"),
            F.avg(values).alias(f"m_{sample}"),
            sq_se.alias(sample),
        ]

    moments_df = df.groupBy(*group_cols).agg(
        *build_sample_aggs("first", in_first_sample),
        *build_sample_aggs("second", ~in_first_sample),
    )
    sq_se1, sq_se2 = F.col("first"), F.col("second")
    diff_var = F.nullif(sq_se1 + sq_se2, F.lit(0.0))
    t_stat = (F.col("m_first") - F.col("m_second")) / F.sqrt(diff_var)
    dof = 1 / (
        (sq_se1 / diff_var) ** 2 / (F.col("n_first") - 1)
        + (sq_se2 / diff_var) ** 2 / (F.col("n_second") - 1)
    )
    stats_df = moments_df.select(
        *group_cols,
        "n_first",
        "n_second",
        t_stat.alias("t_stat"),
        F.when(diff_var.isNotNull(), dof).alias("dof"),
    )
    return stats_df.withColumn(
        "p_value", student_two_sided_p(F.col("t_stat"), F.col("dof"))
    )
