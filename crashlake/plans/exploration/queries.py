"""Descriptive statistics queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.plans.exploration import reidentification, severity
from crashlake.plans.lake.features import build_feature_matrix
from crashlake.plans.lake.layout import read_raw_tables
from crashlake.plans.lake.queries import accident_frame
from crashlake.sources.tables import read_table


def feature_sentinel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of missing-value sentinels in each coded model feature."""
    return severity.feature_sentinel_rates(accident_frame(spark, data_dir))


def severity_by_year_and_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severe accident rate per year, per zone and for the city."""
    return severity.by_year_and_zone(accident_frame(spark, data_dir))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 departments with the most accidents, ranked by severe accident rate."""
    return severity.rank_top_departments(accident_frame(spark, data_dir))


def severity_by_feature_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severe accident rate per lighting condition, collision type and road category."""
    feature_cols = ("luminosite", "type_collision", "categorie_route")
    return severity.by_feature_value(accident_frame(spark, data_dir), feature_cols)


def flag_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the severe accident rate with and without a motorised two-wheeler, a pedestrian or a heavy vehicle."""
    flag_cols = ("flag_2roues_motorise", "flag_pieton", "flag_poids_lourd")
    return severity.by_flag(accident_frame(spark, data_dir), flag_cols)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, severe accident rate and class weights of each temporal split."""
    return severity.by_split(build_feature_matrix(accident_frame(spark, data_dir)))


def reidentification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accidents uniquely identified by location and date, from raw coordinates down to Gold granularity."""
    return reidentification.audit_reidentification_risk(
        read_table(spark, data_dir, "caracteristiques")
    )
