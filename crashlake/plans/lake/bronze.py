"""Bronze layer: ingest the yearly source files into Parquet with unchanged values and lineage columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.concurrency import map_concurrently, run_concurrently
from crashlake.functions.times import time_literal
from crashlake.operators.joins import union_all
from crashlake.operators.reshape import explode_records
from crashlake.plans.lake.layout import (
    TABLES,
    get_layer_table,
    validate_table_name,
    require_years,
)
from crashlake.sources import files
from crashlake.sources.delimited import FileProfile, profile_files, read_delimited
from crashlake.sources.literal import create_empty_df

# The prefixes that the publisher has used in "<prefix>-<year>.csv", in order of preference.
FILE_NAME_VARIANTS = {
    "caracteristiques": ("caracteristiques", "carcteristiques", "caract"),
    "lieux": ("lieux",),
    "vehicules": ("vehicules",),
    "usagers": ("usagers",),
}
# The headers under which the accident number has been published.
ID_HEADERS = ("Num_Acc", "Accident_Id")
# Maps source headers that clash with SQL type names to the names used downstream of Bronze.
RESERVED_HEADER_RENAMES = {"int": "inter", "long": "lon"}

LINEAGE_COLUMNS = ("line_no", "source_file", "ingested_at", "millesime")
PROFILE_SCHEMA = (
    "table_name string, millesime int, column_name string, source_file string, line_count bigint, "
    "filled_cells bigint, total_chars bigint"
)


class MissingSourceError(FileNotFoundError):
    """Raised when the source file for a table and year is not found under any known name."""


@dataclass(frozen=True)
class Delivery:
    """The source file for one table and year."""

    table: str
    year: int
    path: str
    shape: FileProfile


def find_source_file(
    spark: SparkSession, source_dir: str, table: str, year: int
) -> str:
    """Return the first file name variant that exists for the table and year."""
    validate_table_name(table)
    candidates = [f"{prefix}-{year}.csv" for prefix in FILE_NAME_VARIANTS[table]]
    file_name = next(
        (name for name in candidates if files.exists(spark, f"{source_dir}/{name}")),
        None,
    )
    if file_name is None:
        raise MissingSourceError(
            f"no {table} file for {year} in {source_dir}; tried {', '.join(candidates)}"
        )
    return file_name


def ingest(
    spark: SparkSession, source_dir: str, lake_root: str, years: Iterable[int]
) -> None:
    """Ingest each year's four source files into Bronze. A rerun overwrites only those years' partitions."""
    ingest_files(
        spark,
        source_dir,
        lake_root,
        [(table, year) for year in years for table in TABLES],
    )


def ingest_files(
    spark: SparkSession,
    source_dir: str,
    lake_root: str,
    table_years: Iterable[tuple[str, int]],
) -> None:
    """Ingest the source file for each (table, year) pair into Bronze."""
    write_bronze(spark, inspect_files(spark, source_dir, table_years), lake_root)


def inspect_files(
    spark: SparkSession, source_dir: str, table_years: Iterable[tuple[str, int]]
) -> list[Delivery]:
    """Locate the source file for each (table, year) pair and profile them all in one scan."""
    paths = {
        key: f"{source_dir}/{find_source_file(spark, source_dir, *key)}"
        for key in sorted(set(table_years))
    }
    profiles = profile_files(spark, list(paths.values()))
    return [
        Delivery(*key, paths[key], profile)
        for key, profile in zip(paths, profiles, strict=True)
    ]


def write_bronze(
    spark: SparkSession, source_files: Sequence[Delivery], lake_root: str
) -> None:
    """Write the source files to Bronze with a shared ingestion timestamp.

    All values stay strings and no rows are dropped. Only the id header is renamed, so that all years share the
    same join key. The headers and quoting of all files are validated before anything is written.
    """
    ingested_at = time_literal(datetime.now(UTC))

    def read_source_file(file: Delivery) -> DataFrame:
        df = read_delimited(spark, file.path, file.shape.multiline)
        id_header = next(
            (header for header in ID_HEADERS if header in df.columns), None
        )
        if id_header is None:
            raise ValueError(
                f"{file.path} has neither of the id headers {' and '.join(ID_HEADERS)}"
            )
        lineage = {"ingested_at": ingested_at, "millesime": F.lit(file.year)}
        return df.withColumnRenamed(id_header, "num_acc").withColumns(lineage)

    # Write files with the same header in one job, so each year keeps its own schema.
    dfs_by_header = defaultdict(list)
    for file, df in zip(
        source_files,
        map_concurrently(spark, read_source_file, source_files),
        strict=True,
    ):
        target = get_layer_table(spark, lake_root, "bronze", file.table)
        if file.shape.has_data:
            dfs_by_header[target, tuple(df.columns)].append(df)
        else:
            target.mark_empty(file.year, df)
    run_concurrently(
        spark,
        *(
            partial(target.rewrite, union_all(dfs))
            for (target, _), dfs in dfs_by_header.items()
        ),
    )


def read_grouped_by_schema(
    spark: SparkSession, lake_root: str, table: str, years: Iterable[int]
) -> list[DataFrame]:
    """Read the given years of a Bronze table as one DataFrame per distinct schema."""
    years = sorted(set(years))
    bronze_table = get_layer_table(spark, lake_root, "bronze", table)
    require_years(bronze_table, years, "the Bronze ingest")
    headers = map_concurrently(
        spark, lambda year: tuple(bronze_table.read([year]).columns), years
    )
    years_by_header = defaultdict(list)
    for year, header in zip(years, headers, strict=True):
        years_by_header[header].append(year)
    return [bronze_table.read(year_group) for year_group in years_by_header.values()]


def read_bronze(
    spark: SparkSession, lake_root: str, years: Iterable[int]
) -> dict[str, DataFrame]:
    """Read the four Bronze tables, unioning the given years by column name."""
    years = list(years)
    dfs = map_concurrently(
        spark,
        lambda table: union_all(read_grouped_by_schema(spark, lake_root, table, years)),
        TABLES,
    )
    return {
        table: df.withColumnsRenamed(RESERVED_HEADER_RENAMES)
        for table, df in zip(TABLES, dfs, strict=True)
    }


def profile_bronze(spark: SparkSession, lake_root: str) -> DataFrame:
    """Count rows, non-empty values and characters per file and column, to reconcile Bronze with the source files."""

    def profile_table(table: str) -> list[DataFrame]:
        years = map(
            int, get_layer_table(spark, lake_root, "bronze", table).partitions()
        )
        dfs = read_grouped_by_schema(spark, lake_root, table, years)
        return [
            _profile_columns(df).withColumn("table_name", F.lit(table)) for df in dfs
        ]

    profiles = chain.from_iterable(map_concurrently(spark, profile_table, TABLES))
    return union_all([create_empty_df(spark, PROFILE_SCHEMA), *profiles])


def _profile_columns(df: DataFrame) -> DataFrame:
    data_columns = [name for name in df.columns if name not in LINEAGE_COLUMNS]
    lengths = [F.coalesce(F.length(f"`{name}`"), F.lit(0)) for name in data_columns]
    totals = df.groupBy("millesime", "source_file").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(length > 0).alias(f"filled_{index}")
            for index, length in enumerate(lengths)
        ),
        *(
            F.sum(length).alias(f"chars_{index}")
            for index, length in enumerate(lengths)
        ),
    )
    records = (
        {
            "column_name": name,
            "source_file": F.col("source_file"),
            "line_count": F.col("line_count"),
            "filled_cells": F.col(f"filled_{index}"),
            "total_chars": F.col(f"chars_{index}"),
        }
        for index, name in enumerate(data_columns)
    )
    return totals.select("millesime", explode_records(records))
