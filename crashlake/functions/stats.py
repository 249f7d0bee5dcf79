"""Column expressions for basic statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero, as is conventional for classification metrics."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def student_two_sided_p(t_stat: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic with ``dof`` degrees of freedom.

    Uses the regularised incomplete beta function from the Commons Math library that ships with Spark.
    """
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        dof / (dof + t_stat * t_stat),
        dof / 2,
        F.lit(0.5),
    )
    return F.when(t_stat.isNotNull() & dof.isNotNull(), beta.cast("double"))
