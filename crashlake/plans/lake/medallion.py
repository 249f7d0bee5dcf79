"""Orchestrate the Bronze, Silver, quality gate and Gold steps, isolating failures by year."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.plans.lake import bronze, quality, silver, star
from crashlake.plans.lake.layout import TABLES
from crashlake.sources.literal import create_local_df

logger = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 30.0

RUN_RESULT_SCHEMA = (
    "millesime int, status string, bronze_rows bigint, silver_rows bigint, fact_rows bigint, severe_rows bigint, "
    "cause string"
)

# A step processes a batch of years and returns the failure cause for each year it rejects.
Step = Callable[[list[int]], dict[int, str]]


@dataclass
class _YearResult:
    millesime: int
    status: str = "loaded"
    bronze_rows: int = 0
    silver_rows: int = 0
    fact_rows: int = 0
    severe_rows: int = 0
    cause: str | None = None


def run_pipeline(
    spark: SparkSession,
    source_dir: str,
    lake_root: str,
    years: Iterable[int],
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Process the given years through all layers and return each year's status, row counts and failure cause.

    Each step batches all years that have not failed into the same Spark jobs. Steps overwrite whole year
    partitions, so the pipeline is idempotent and can be rerun after an interruption at any point.
    """
    results = {year: _YearResult(year) for year in sorted(set(years))}
    source_files: dict[tuple[str, int], bronze.Delivery] = {}

    def check_files_exist(years: list[int]) -> dict[int, str]:
        missing = {}
        for year in years:
            try:
                for table in TABLES:
                    bronze.find_source_file(spark, source_dir, table, year)
            except bronze.MissingSourceError as error:
                missing[year] = str(error)
        return missing

    def profile_sources(years: list[int]) -> dict[int, str]:
        for file in bronze.inspect_files(spark, source_dir, product(TABLES, years)):
            source_files[file.table, file.year] = file
        return {}

    def check_files_have_data(years: list[int]) -> dict[int, str]:
        files = map(source_files.get, product(TABLES, years))
        return {
            file.year: f"{file.path} has no data lines"
            for file in files
            if not file.shape.has_data
        }

    def ingest_bronze(years: list[int]) -> dict[int, str]:
        bronze.write_bronze(
            spark, [source_files[key] for key in product(TABLES, years)], lake_root
        )
        return {}

    def build_silver(years: list[int]) -> dict[int, str]:
        for stats in silver.bronze_to_silver(spark, lake_root, years).collect():
            results[stats.millesime].bronze_rows += stats.rows_in
            results[stats.millesime].silver_rows += stats.rows_out
        return {}

    def check_quality(years: list[int]) -> dict[int, str]:
        failures = quality.get_failures_by_year(
            silver.read_silver(spark, lake_root, years)
        )
        return {year: "; ".join(rules) for year, rules in failures.items()}

    def load_gold(years: list[int]) -> dict[int, str]:
        rejected = star.load(spark, lake_root, years).refused
        facts = star.Star(spark, lake_root).facts(set(years) - set(rejected))
        for year, rows, severe in (
            facts.groupBy("millesime")
            .agg(F.count("*"), F.count_if("is_grave"))
            .collect()
        ):
            results[year].fact_rows, results[year].severe_rows = rows, severe
        return {
            year: f"{invalid_count} accidents cannot become facts"
            for year, invalid_count in rejected.items()
        }

    steps = (
        (check_files_exist, "missing_file"),
        (profile_sources, "bronze_failed"),
        (check_files_have_data, "missing_file"),
        (ingest_bronze, "bronze_failed"),
        (build_silver, "silver_failed"),
        (check_quality, "quality_failed"),
        (load_gold, "gold_failed"),
    )
    for step, status in steps:
        active_years = [
            year for year, result in results.items() if result.cause is None
        ]
        for year, cause in _run_with_retries(
            step, active_years, retry_delay_seconds
        ).items():
            logger.error("%d: %s: %s", year, status, cause)
            results[year].status, results[year].cause = status, cause
    return create_local_df(spark, map(astuple, results.values()), RUN_RESULT_SCHEMA)


def _run_with_retries(
    step: Step, years: list[int], retry_delay_seconds: float
) -> dict[int, str]:
    """Run a step for all years in one batch. If it raises, retry each year separately to isolate the failure."""
    rejected: dict[int, str] = {}
    errors: dict[int, str] = {}
    batches = [years] if years else []
    for attempt in range(1 + MAX_RETRIES):
        errors = {}
        for batch in batches:
            try:
                rejected |= step(batch)
            except Exception as error:
                logger.warning(
                    "attempt %d of %s failed for %s",
                    attempt + 1,
                    step.__name__,
                    batch,
                    exc_info=True,
                )
                errors |= dict.fromkeys(batch, f"{type(error).__name__}: {error}")
        batches = [[year] for year in errors]
        if batches and attempt < MAX_RETRIES:
            time.sleep(retry_delay_seconds)
    return rejected | errors
