"""Lake jobs that run on a directory of raw tables. Jobs that write tables use a new temporary lake for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.plans.lake import accidents, constraints, features, quality, silver
from crashlake.plans.lake.dimensions import PLACE, DimensionTable
from crashlake.plans.lake.layout import Tables, read_raw_tables
from crashlake.plans.lake.star import Star, load_silver
from crashlake.sources.scratch import materialize, create_scratch_folder
from crashlake.sources.tables import read_table


def _build_silver_tables(spark: SparkSession, data_dir: str) -> Tables:
    return silver.clean_tables(read_raw_tables(spark, data_dir))


def silver_caracteristiques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed accident records without the precise location columns."""
    return silver.clean_table(
        "caracteristiques", read_table(spark, data_dir, "caracteristiques")
    )


def silver_lieux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first road record per accident, typed and without the road name and markers."""
    return silver.clean_table("lieux", read_table(spark, data_dir, "lieux"))


def silver_vehicules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed vehicle records, keeping identifiers as strings."""
    return silver.clean_table("vehicules", read_table(spark, data_dir, "vehicules"))


def silver_usagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed person records with the birth year replaced by an age band."""
    return silver.clean_table("usagers", read_table(spark, data_dir, "usagers"))


def silver_clean_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four Silver tables and return the row count reconciliation."""
    bronze = {table: [df] for table, df in read_raw_tables(spark, data_dir).items()}
    return silver.write_silver(spark, bronze, create_scratch_folder(spark, "lake"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result and row counts of each data quality rule per table and year."""
    return quality.build_rule_report(_build_silver_tables(spark, data_dir)).drop("rule")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result per table and year, flagging the years blocked from Gold."""
    return quality.summarize_rule_report(
        quality.build_rule_report(_build_silver_tables(spark, data_dir))
    )


def vehicles_per_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle count and vehicle class flags for each accident."""
    return accidents.aggregate_vehicles_per_accident(silver_vehicules(spark, data_dir))


def persons_per_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person count, severity label and pedestrian flag for each accident."""
    return accidents.aggregate_persons_per_accident(silver_usagers(spark, data_dir))


def accident_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accident records rejected from the fact table, with the rejection reason."""
    return accidents.get_rejected_records(
        silver_caracteristiques(spark, data_dir), silver_usagers(spark, data_dir)
    )


def accident_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per accident for all years, ignoring the quality gate."""
    return accidents.build_accident_facts(_build_silver_tables(spark, data_dir))


def gold_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, rejecting invalid years entirely, and return the fact table."""
    star = Star(spark, create_scratch_folder(spark, "lake"))
    load_silver(star, _build_silver_tables(spark, data_dir))
    return star.facts()


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all accidents into a star schema and denormalize it into a typed feature table with dataset splits."""
    star = Star(spark, create_scratch_folder(spark, "lake"))
    star.replace_years(materialize(accident_frame(spark, data_dir), "accidents"))
    return features.build_feature_matrix(star.flatten())


def place_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the place dimension incrementally by year and count the accidents per surrogate key."""
    counts_df = (
        accident_frame(spark, data_dir).groupBy("millesime", *PLACE.columns).count()
    )
    places_df = materialize(counts_df.sortWithinPartitions("millesime"), "places")
    table = DimensionTable(spark, create_scratch_folder(spark, "dim-lieu"), PLACE)
    for (year,) in sorted(places_df.select("millesime").distinct().collect()):
        table.add_new(places_df.filter(F.col("millesime") == year))
    key_counts_df = (
        table.with_key(places_df)
        .groupBy(PLACE.key)
        .agg(F.sum("count").alias("accidents"))
    )
    return table.read().join(key_counts_df, PLACE.key)


def star_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all candidate facts, including rejected ones, against dimensions built from data before the test year."""
    candidates_df = materialize(
        accidents.build_candidate_facts(_build_silver_tables(spark, data_dir)),
        "candidates",
    )
    history_df = candidates_df.filter(
        F.col("reason").isNull() & (F.col("millesime") < features.TEST_YEAR)
    )
    star = Star(spark, create_scratch_folder(spark, "lake"))
    star.extend_dimensions(history_df)
    return constraints.audit_constraints(star, candidates_df)
