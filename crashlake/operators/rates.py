"""Counts and rates of rows that match given conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.reshape import explode_records


def condition_rates(
    df: DataFrame, conditions: Mapping[str, Column], key_col: str, metric: str
) -> DataFrame:
    """Compute ``n``, ``<metric>_count`` and ``<metric>_rate`` in one pass, one row per condition keyed by ``key_col``."""
    count_aggs = (
        F.count_if(condition).alias(f"count_{index}")
        for index, condition in enumerate(conditions.values())
    )
    records = (
        {key_col: key, "n": F.col("n"), f"{metric}_count": F.col(f"count_{index}")}
        for index, key in enumerate(conditions)
    )
    long_df = df.agg(F.count("*").alias("n"), *count_aggs).select(
        explode_records(records)
    )
    return long_df.withColumn(f"{metric}_rate", F.try_divide(f"{metric}_count", "n"))
