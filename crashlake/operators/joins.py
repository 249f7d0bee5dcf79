"""Joins and unions that tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_LEVEL = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe, many-to-one join of ``df`` to ``lookup_df``, which must have one row per key.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides of the join come
    directly from a shuffle and nothing downstream relies on the join's partitioning. A lookup table that was just
    aggregated by the same keys breaks the first condition, and a later grouping breaks the second. Packing the join
    keys into one struct restores both. A lookup table that turns out to be small at runtime is broadcast instead.
    """
    packed_df, packed_lookup_df = (
        side.withColumn("_key", F.struct(*join_keys)).drop(*join_keys)
        for side in (df, lookup_df)
    )
    left_cols = (f"_key.{name}" if name in join_keys else name for name in df.columns)
    lookup_cols = (name for name in lookup_df.columns if name not in join_keys)
    return packed_df.join(packed_lookup_df, "_key", how).select(
        *left_cols, *lookup_cols
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    join_keys: Sequence[str],
    point_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Range join on equal keys and ``start_col <= point_col <= end_col``, for 32-bit integer positions.

    Joining on the keys alone would compare every point of a key with every interval of that key. Instead each
    interval is assigned the smallest bin size (16, 256, 4096, ...) that exceeds its length, so it overlaps at
    most two bins however long it is, and each point probes its own bin at every bin size in use.
    """

    def get_bin_index(position_col: str) -> Column:
        return F.call_function(
            "shiftright", F.col(position_col).cast("long"), F.col("_bits")
        )

    length_bits = F.length(F.bin(F.col(end_col).cast("long") - F.col(start_col)))
    bin_bits = (F.ceil(length_bits / _BITS_PER_LEVEL) * _BITS_PER_LEVEL).cast("int")
    sized_intervals = intervals.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "_bits", bin_bits
    )
    # Safe to collect: there are at most 32 / 4 = 8 bin sizes.
    distinct_bin_bits = F.lit(
        [row._bits for row in sized_intervals.select("_bits").distinct().collect()]
    ).cast("array<int>")

    binned_intervals = sized_intervals.withColumn(
        "_cell", F.explode(F.sequence(get_bin_index(start_col), get_bin_index(end_col)))
    )
    binned_points = points.withColumn("_bits", F.explode(distinct_bin_bits)).withColumn(
        "_cell", get_bin_index(point_col)
    )
    candidates = binned_points.join(binned_intervals, [*join_keys, "_bits", "_cell"])
    return candidates.filter(
        F.col(point_col).between(F.col(start_col), F.col(end_col))
    ).drop("_bits", "_cell")
