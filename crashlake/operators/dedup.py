"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire first row according to ``order_by``.

    Spark plans a filter on ``row_number() = 1`` as a partial top-1 *before* the shuffle, so a hot key shuffles
    one row per input task, not all its rows. Unlike ``min_by`` on a struct, this also preserves column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
