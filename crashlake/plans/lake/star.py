"""Gold layer: a star schema with one fact row per accident and four dimensions, loaded by year partition."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.concurrency import map_concurrently
from crashlake.operators.fingerprint import compute_fingerprints
from crashlake.plans.lake.accidents import BAD_DATE, build_candidate_facts
from crashlake.plans.lake.dimensions import DIMENSIONS, PLACE, DimensionTable
from crashlake.plans.lake.layout import Tables
from crashlake.plans.lake.silver import read_silver
from crashlake.sources import files
from crashlake.sources.scratch import materialize
from crashlake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

FACT_SCHEMA = (
    "millesime int, accident_id string, date_key bigint, lieu_key bigint, conditions_key bigint, "
    "collision_key bigint, nb_vehicules int, nb_usagers int, flag_2roues_motorise boolean, "
    "flag_poids_lourd boolean, flag_velo_edp boolean, flag_pieton boolean, is_grave boolean"
)


class Star:
    """The five Gold tables under ``<lake_root>/gold``, created empty if they do not exist."""

    def __init__(self, spark: SparkSession, lake_root: str):
        self.spark = spark
        self.dimensions = {
            dimension: DimensionTable(
                spark, f"{lake_root}/gold/dim_{dimension.name}", dimension
            )
            for dimension in DIMENSIONS
        }
        self.fact_table = VersionedTable(
            spark, f"{lake_root}/gold/fact_accident", FACT_SCHEMA, "millesime"
        )
        files.make_folder(spark, self.fact_table.path)

    def years(self) -> list[int]:
        """List the years present in the fact table."""
        return sorted(map(int, self.fact_table.manifest().folders))

    def facts(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read the fact table for the given years (all years by default)."""
        return self.fact_table.read(years)

    def flatten(self, years: Iterable[int] | None = None) -> DataFrame:
        """Denormalize the facts, replacing surrogate keys with dimension attributes."""
        flat_df = self.facts(years)
        for dimension, table in self.dimensions.items():
            flat_df = flat_df.join(
                table.read().drop("first_millesime"), dimension.key
            ).drop(dimension.key)
        return flat_df

    def yearly_summary(self) -> DataFrame:
        """Return yearly control totals for reconciling a reload. ``place_rows`` is the place dimension's row count."""
        places_df = self.dimensions[PLACE].read()
        by_place = self.facts().groupBy("millesime", PLACE.key)
        counts_df = by_place.agg(
            F.count("*").alias("accidents"), F.count_if("is_grave").alias("severe")
        )
        aggregations = (
            F.sum("accidents").alias("accidents"),
            F.sum("severe").alias("severe"),
            F.count("*").alias("places"),
            F.sum(F.col("accidents") * F.col("vitesse_max")).alias("speed_sum"),
        )
        yearly_df = (
            counts_df.join(places_df, PLACE.key).groupBy("millesime").agg(*aggregations)
        )
        return yearly_df.withColumn(
            "place_rows", places_df.select(F.count("*")).scalar()
        )

    def extend_dimensions(self, accidents_df: DataFrame) -> None:
        """Insert new attribute combinations into all four dimensions, scanning the accidents only once."""
        columns = [name for dimension in DIMENSIONS for name in dimension.columns]
        grouped = accidents_df.groupingSets(
            [dimension.columns for dimension in DIMENSIONS], *columns
        )
        flags = (
            (F.grouping(dimension.columns[0]) == 0).alias(f"of_{dimension.name}")
            for dimension in DIMENSIONS
        )
        dims_df = materialize(
            grouped.agg(F.min("millesime").alias("millesime"), *flags), "combinations"
        )
        tables = self.dimensions.values()
        map_concurrently(
            self.spark,
            lambda table: table.add_new(dims_df.filter(f"of_{table.dimension.name}")),
            tables,
        )

    def replace_years(
        self, accidents_df: DataFrame, years: Iterable[int] | None = None
    ) -> None:
        """Overwrite the given year partitions (by default those in the input) with the rows of ``accidents_df``.

        New dimension rows are written first and the facts are then committed atomically, so an interrupted load
        leaves no partially updated years or orphaned facts. Years with an unchanged input fingerprint are
        skipped. ``accidents_df`` is read several times, so materialize it first.
        """
        fingerprints = compute_fingerprints(accidents_df, "millesime")
        if years is not None:
            fingerprints = {
                year: fingerprints.get(year, "empty") for year in map(str, years)
            }
        changed_years = dict(
            fingerprints.items() - self.fact_table.manifest().notes.items()
        )
        if not changed_years:
            return

        facts_df = accidents_df.filter(
            F.col("millesime").isin(*map(int, changed_years))
        )
        self.extend_dimensions(facts_df)
        for table in self.dimensions.values():
            facts_df = table.with_key(facts_df)
        self.fact_table.replace(facts_df, changed_years, notes=changed_years)


@dataclass(frozen=True)
class LoadReport:
    """Per-year counts of accidents that caused the year to be rejected and of rows dropped for an invalid date."""

    refused: dict[int, int]
    impossible_dates: dict[int, int]


def load(spark: SparkSession, lake_root: str, years: Iterable[int]) -> LoadReport:
    """Load the given years from Silver into the Gold star schema."""
    years = sorted(set(years))
    return load_silver(
        Star(spark, lake_root), read_silver(spark, lake_root, years), years
    )


def load_silver(
    star: Star, silver: Tables, years: Iterable[int] | None = None
) -> LoadReport:
    """Load Silver tables into the star schema, atomically for each year.

    Rows with an invalid date are dropped with a warning. Any other rejected row (missing label, hour or
    department, or a duplicate ID) indicates bad source data, so its year is rejected and left unchanged.
    """
    bad_date = F.col("reason") == BAD_DATE
    candidates_df = materialize(build_candidate_facts(silver), "candidates")
    rejects = candidates_df.filter(F.isnotnull("reason")).groupBy("millesime")
    counts = rejects.agg(
        F.count_distinct(F.when(~bad_date, F.col("accident_id"))), F.count_if(bad_date)
    ).collect()
    valid_df = candidates_df.filter(F.isnull("reason")).drop("reason")
    report = LoadReport(
        refused={
            year: rejected_count
            for year, rejected_count, _ in sorted(counts)
            if rejected_count
        },
        impossible_dates={
            year: bad_date_count
            for year, _, bad_date_count in sorted(counts)
            if bad_date_count
        },
    )
    for year, bad_date_count in report.impossible_dates.items():
        logger.warning(
            "%d: left out %d lines with an impossible date", year, bad_date_count
        )
    for year, rejected_count in report.refused.items():
        logger.error(
            "%d: refused, because %d accidents cannot become facts",
            year,
            rejected_count,
        )

    accepted_years = None if years is None else set(years) - set(report.refused)
    star.replace_years(
        valid_df.filter(~F.col("millesime").isin(list(report.refused))), accepted_years
    )
    return report
