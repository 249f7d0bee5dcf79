"""Entry points that run the traffic jobs against a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.operators.joins import lookup_join
from crashlake.plans.lake.layout import ACCIDENT_KEY
from crashlake.plans.traffic import feed, roads, sites
from crashlake.sources.reports import write_report
from crashlake.sources.scratch import materialize, create_scratch_folder
from crashlake.sources.tables import read_table


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def route_code_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the road number, marker and route code from each road record."""
    return roads.extract_route_codes(read_table(spark, data_dir, "lieux")).drop("catr")


def road_section_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up annual average traffic and truck share for accidents on major roads."""
    return roads.match_sections(
        *_read_tables(spark, data_dir, "caracteristiques", "lieux", "road_sections")
    )


def road_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count road records per road category, most frequent first."""
    return roads.count_by_road_category(read_table(spark, data_dir, "lieux"))


def road_section_funnel(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Compute the yearly section match rate of road records, and write the counts for all categories as a report."""
    write_report(
        road_category_counts(spark, data_dir), "road_category_counts", report_dir
    )
    return roads.match_funnel(
        read_table(spark, data_dir, "lieux"), road_section_match(spark, data_dir)
    )


def site_reference_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the national measurement sites, parsing fields by position."""
    return sites.build_site_reference(read_table(spark, data_dir, "site_lines"))


def nearest_national_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest national measurement site within 300 metres of each geolocated accident."""
    return sites.find_nearest_site(
        read_table(spark, data_dir, "caracteristiques"),
        site_reference_load(spark, data_dir),
    )


def snapshot_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's XML snapshots into one row per site measurement."""
    with feed.snapshot_scan_settings(spark):
        return materialize(
            feed.measurements(read_table(spark, data_dir, "site_snapshots")),
            "measurements",
        )


def snapshot_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow and speed statistics per snapshot, excluding measurements with a sentinel or missing speed."""
    return feed.snapshot_summary(snapshot_measurements(spark, data_dir))


def snapshot_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measurement completeness and geolocation coverage per operator."""
    return feed.site_coverage(
        *_read_tables(spark, data_dir, "site_snapshots", "site_lines")
    ).by_operator
