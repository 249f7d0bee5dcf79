"""Content fingerprints for change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_fingerprints(df: DataFrame, year_col: str) -> dict[str, str]:
    """Map each year, as a string, to a ``row_count:checksum`` fingerprint that is independent of row order."""
    checksum = F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(28,0)"))
    fingerprints = df.groupBy(F.col(year_col).cast("string")).agg(
        F.concat_ws(":", F.count("*"), checksum)
    )
    return dict(fingerprints.collect())
