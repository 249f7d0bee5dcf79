"""Names, join key and storage layout of the four yearly tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crashlake.sources.partitioned import PartitionedTable
from crashlake.sources.tables import read_table

TABLES = ("caracteristiques", "lieux", "vehicules", "usagers")

# Accident numbers are reused across years, so the source file year is part of the key.
ACCIDENT_KEY = ["millesime", "num_acc"]

Tables = Mapping[str, DataFrame]


class MissingYearError(FileNotFoundError):
    """Raised when a requested year partition is missing from the upstream layer."""


def validate_table_name(table: str) -> None:
    """Raise ``ValueError`` unless ``table`` is one of the four yearly tables."""
    if table not in TABLES:
        raise ValueError(
            f"unknown table {table!r}; expected one of {', '.join(TABLES)}"
        )


def get_layer_table(
    spark: SparkSession,
    lake_root: str,
    layer: str,
    table: str,
    schema: str | None = None,
) -> PartitionedTable:
    """Return a Bronze or Silver table partitioned by year. ``lake_root`` may be a local path or any Hadoop URI."""
    validate_table_name(table)
    return PartitionedTable(spark, f"{lake_root}/{layer}/{table}", "millesime", schema)


def require_years(
    table: PartitionedTable, years: list[int], upstream_step: str
) -> None:
    """Raise ``MissingYearError``, naming the upstream step to run, if any year partition is missing."""
    missing = sorted(set(map(str, years)) - table.partitions())
    if missing:
        raise MissingYearError(
            f"{table.path} lacks the years {', '.join(missing)}; run {upstream_step} for them first"
        )


def read_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the four raw Parquet tables, which follow the Bronze schema, from ``data_dir``."""
    return {table: read_table(spark, data_dir, table) for table in TABLES}
