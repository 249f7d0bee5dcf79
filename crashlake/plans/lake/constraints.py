"""Audit the star schema's primary-key, not-null and foreign-key constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.concurrency import map_concurrently
from crashlake.functions.stats import sum_if
from crashlake.plans.lake.dimensions import DimensionTable
from crashlake.plans.lake.star import Star

# Columns with no default or sentinel for missing values.
NOT_NULL_COLUMNS = ("heure", "departement", "is_grave")


def audit_constraints(star: Star, candidates: DataFrame) -> DataFrame:
    """Count, per year, the candidate facts that would violate each constraint if loaded unchanged.

    Raises ``ValueError`` if a dimension contains a duplicate surrogate or natural key.
    """
    map_concurrently(
        star.spark, DimensionTable.require_unique, star.dimensions.values()
    )

    with_keys = candidates
    for table in star.dimensions.values():
        with_keys = table.with_key(with_keys)
    null_counts = with_keys.groupBy("millesime").agg(
        F.count("*").alias("facts"),
        *(
            F.count_if(F.isnull(name)).alias(f"not_null_{name}")
            for name in NOT_NULL_COLUMNS
        ),
        *(
            F.count_if(F.isnull(dimension.key)).alias(f"foreign_{dimension.name}")
            for dimension in star.dimensions
        ),
    )

    # Pre-aggregate so each window partition has at most one row per year, however often an id is duplicated.
    id_counts = candidates.groupBy("accident_id", "millesime").count()
    id_counts = id_counts.withColumn(
        "overall", F.sum("count").over(Window.partitionBy("accident_id"))
    )
    duplicate_counts = id_counts.groupBy("millesime").agg(
        sum_if(F.col("overall") > 1, F.col("count")).alias("primary_key")
    )

    counts = null_counts.join(duplicate_counts, "millesime").unpivot(
        ["millesime", "facts"], None, "constraint_name", "violations"
    )
    return counts.select(
        "millesime",
        "constraint_name",
        "facts",
        "violations",
        F.expr("violations = 0 AS holds"),
    )
