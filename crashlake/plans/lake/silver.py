"""Silver layer: typed and pseudonymised tables. Each table is cleaned independently; joins happen in Gold."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.concurrency import map_concurrently, run_concurrently
from crashlake.functions.text import strip, to_decimal, to_integer
from crashlake.operators.dedup import first_per_key
from crashlake.operators.joins import union_all
from crashlake.plans.lake.bronze import RESERVED_HEADER_RENAMES, read_grouped_by_schema
from crashlake.plans.lake.layout import (
    ACCIDENT_KEY,
    TABLES,
    Tables,
    get_layer_table,
    validate_table_name,
    require_years,
)
from crashlake.sources.literal import create_local_df
from crashlake.sources.partitioned import PartitionedTable

logger = logging.getLogger(__name__)

_COMMON_SCHEMA = "line_no bigint, millesime int, num_acc string"

# These schemas act as a column allowlist, so a new or renamed PII column cannot leak into Silver.
SCHEMAS = {
    "caracteristiques": f"{_COMMON_SCHEMA}, jour tinyint, mois tinyint, an int, hrmn string, lum tinyint, dep string, "
    "agg tinyint, inter tinyint, atm tinyint, col tinyint",
    "lieux": "millesime int, num_acc string, line_no bigint, catr tinyint, circ tinyint, nbv smallint, "
    "vosp tinyint, prof tinyint, plan tinyint, lartpc double, larrout double, surf tinyint, infra tinyint, "
    "situ tinyint, vma smallint",
    "vehicules": f"{_COMMON_SCHEMA}, id_vehicule string, num_veh string, senc tinyint, catv tinyint, obs tinyint, "
    "obsm tinyint, choc tinyint, manv tinyint, motor tinyint, occutc smallint",
    "usagers": f"{_COMMON_SCHEMA}, id_usager string, id_vehicule string, num_veh string, place tinyint, catu tinyint, "
    "grav tinyint, sexe tinyint, trajet tinyint, secu1 tinyint, secu2 tinyint, secu3 tinyint, locp tinyint, "
    "actp string, etatp tinyint, tranche_age string",
}

# Columns that could identify a person. A missing one indicates a source schema change that needs manual review.
PII_COLUMNS = {
    "caracteristiques": ("lat", "lon", "adr", "com"),
    "lieux": ("voie", "v1", "v2", "pr", "pr1"),
    "vehicules": (),
    "usagers": ("an_nais",),
}

NOT_SPECIFIED_CODE = -1
# Error values from the publisher's spreadsheet that appear in the lane count column.
SPREADSHEET_ERRORS = ("#ERREUR", "#VALEURMULTI")

# Maps each age band to its inclusive upper bound.
AGE_BANDS = {"0-17": 17, "18-24": 24, "25-34": 34, "35-49": 49, "50-64": 64, "65+": 110}
UNKNOWN_AGE = "Inconnu"

RECONCILIATION_SCHEMA = "table_name string, millesime int, rows_in bigint, blank_dropped bigint, repeats_dropped bigint, rows_out bigint"


def age_band(age: Column) -> Column:
    """Map an age to its band. Null, negative or implausible ages map to ``UNKNOWN_AGE``."""
    band = F.when(age < 0, UNKNOWN_AGE)
    for label, max_age in AGE_BANDS.items():
        band = band.when(age <= max_age, label)
    return band.otherwise(UNKNOWN_AGE)


def clean_table(table: str, bronze_df: DataFrame) -> DataFrame:
    """Transform a Bronze table to its Silver schema.

    Drops rows without an accident ID, casts codes to integers (null if unparseable, -1 if the source says
    "not specified") and removes PII columns. ``lieux`` is deduplicated to the first row per accident, and
    in ``usagers`` the birth year is replaced by an age band.
    """
    validate_table_name(table)
    df = bronze_df.withColumnsRenamed(RESERVED_HEADER_RENAMES).filter(
        F.col("num_acc").isNotNull()
    )
    missing_columns = [name for name in PII_COLUMNS[table] if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{table} lacks the identifying columns {', '.join(missing_columns)}; were they renamed?"
        )

    columns = {
        name: _cast_column(name, data_type)
        for name, data_type in map(str.split, SCHEMAS[table].split(", "))
    }
    if table == "lieux":
        columns["nbv"] = F.coalesce(
            columns["nbv"],
            F.when(strip("nbv").isin(*SPREADSHEET_ERRORS), NOT_SPECIFIED_CODE),
        )
        columns["nbv"] = columns["nbv"].cast("smallint")
    if table == "usagers":
        columns["tranche_age"] = age_band(F.col("age"))
        df = df.withColumn(
            "age", F.col("millesime").cast("long") - to_integer("an_nais")
        )
        if "id_usager" not in df.columns:
            columns["id_usager"] = F.lit(None).cast("string")

    typed_df = df.select(*(column.alias(name) for name, column in columns.items()))
    return (
        first_per_key(typed_df, ACCIDENT_KEY, ["line_no"])
        if table == "lieux"
        else typed_df
    )


@cache
def _cast_column(name: str, data_type: str) -> Column:
    if data_type == "string" or name in ("line_no", "millesime"):
        return F.col(name)
    return to_decimal(name) if data_type == "double" else to_integer(name, data_type)


def clean_tables(bronze: Tables) -> dict[str, DataFrame]:
    """Transform each Bronze table to its Silver schema without writing it."""
    return {table: clean_table(table, df) for table, df in bronze.items()}


def bronze_to_silver(
    spark: SparkSession, lake_root: str, years: Iterable[int]
) -> DataFrame:
    """Load the given years from Bronze into Silver and return the row count reconciliation from ``write_silver``."""
    years = sorted(set(years))
    bronze_dfs = map_concurrently(
        spark,
        lambda table: read_grouped_by_schema(spark, lake_root, table, years),
        TABLES,
    )
    return write_silver(
        spark, dict(zip(TABLES, bronze_dfs, strict=True)), lake_root, years
    )


def write_silver(
    spark: SparkSession,
    bronze: dict[str, list[DataFrame]],
    lake_root: str,
    years: Iterable[int] = (),
) -> DataFrame:
    """Clean each table's Bronze DataFrames and overwrite the matching year partitions in Silver.

    Returns row counts per table and year: input, dropped blanks, dropped duplicates and output (read back).
    A year with no rows after cleaning, or listed in ``years`` with no input rows, is written as an empty
    partition. It is an error if Silver already has rows for such a year.
    """
    years = set(years)
    cleaned_dfs = {
        table: union_all(clean_table(table, df) for df in dfs)
        for table, dfs in bronze.items()
    }

    def write_table(table: str) -> list[tuple]:
        target = _get_silver_table(spark, lake_root, table)
        keys_df = union_all(df.select(*ACCIDENT_KEY) for df in bronze[table])
        duplicates = (
            F.count("num_acc") - F.count_distinct("num_acc")
            if table == "lieux"
            else F.lit(0)
        )
        counts_df = keys_df.groupBy("millesime").agg(
            F.count("*"), F.count_if(F.col("num_acc").isNull()), duplicates
        )
        input_counts, _ = run_concurrently(
            spark, counts_df.collect, lambda: target.rewrite(cleaned_dfs[table])
        )

        non_empty_years = {
            year
            for year, rows_in, blank_rows, _ in input_counts
            if rows_in > blank_rows
        }
        for year in (
            years.union(row.millesime for row in input_counts) - non_empty_years
        ):
            target.mark_empty(year, cleaned_dfs[table])
        output_counts = dict(
            target.read(non_empty_years).groupBy("millesime").count().collect()
        )

        report = []
        for year, rows_in, blank_rows, dupes in sorted(input_counts):
            if blank_rows:
                logger.warning("%s %d: dropped %d blank lines", table, year, blank_rows)
            rows_out = output_counts.get(year, 0)
            if rows_out != rows_in - blank_rows - dupes:
                raise RuntimeError(
                    f"{table} {year}: stored {rows_out} rows instead of {rows_in - blank_rows - dupes}"
                )
            report.append((table, year, rows_in, blank_rows, dupes, rows_out))
        return report

    reports = map_concurrently(spark, write_table, bronze)
    return create_local_df(
        spark, (row for report in reports for row in report), RECONCILIATION_SCHEMA
    )


def read_silver(
    spark: SparkSession, lake_root: str, years: Iterable[int]
) -> dict[str, DataFrame]:
    """Read the given years from the four Silver tables."""
    years = sorted(set(years))
    silver_tables = {
        table: _get_silver_table(spark, lake_root, table) for table in TABLES
    }
    for table in silver_tables.values():
        require_years(table, years, "the Silver cleaning")
    return {name: table.read(years) for name, table in silver_tables.items()}


def _get_silver_table(
    spark: SparkSession, lake_root: str, table: str
) -> PartitionedTable:
    return get_layer_table(spark, lake_root, "silver", table, SCHEMAS[table])
