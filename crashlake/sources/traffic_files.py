"""Readers that load the traffic source files in the layout of the corresponding raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.operators.joins import union_all
from crashlake.sources import files
from crashlake.sources.delimited import read_delimited, read_file
from crashlake.sources.literal import create_empty_df
from crashlake.sources.tables import SCHEMAS

# Header of the ID column in the sensor list. The same column is named iu_ac in the readings.
SENSOR_ID_HEADER = "Identifiant arc"


def read_sensors(spark: SparkSession, path: str) -> DataFrame:
    """Read the city's sensor list."""
    raw_df = read_file(spark, path)
    return raw_df.withColumnRenamed(SENSOR_ID_HEADER, "iu_ac").select(
        "line_no", "iu_ac", "geo_point_2d"
    )


def read_sensor_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Read all weekly files in one scan. Their headers must match. An empty folder yields an empty DataFrame."""
    if not files.list_names(spark, folder):
        return create_empty_df(spark, SCHEMAS["sensor_hours"])
    readings_df = read_delimited(spark, folder)
    return readings_df.select(
        "iu_ac",
        "t_1h",
        "q",
        "k",
        "etat_trafic",
        F.col("source_file").alias("week_file"),
    )


def read_road_sections(
    spark: SparkSession, paths_by_year: Mapping[int, str]
) -> DataFrame:
    """Read and union the yearly road section files, matching headers case-insensitively."""
    empty_df = create_empty_df(spark, SCHEMAS["road_sections"])
    yearly_dfs = (
        read_file(spark, path).withColumn("millesime", F.lit(year))
        for year, path in paths_by_year.items()
    )
    normalized_dfs = (df.toDF(*map(str.lower, df.columns)) for df in yearly_dfs)
    return union_all(
        [empty_df, *(df.select(*empty_df.columns) for df in normalized_dfs)]
    )


def read_site_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read one snapshot per XML file. The payload stays binary so that its declared encoding is honoured.

    The snapshot ID is a hash of the file path, so it remains stable as new files arrive.
    """
    xml_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xml").load(folder)
    )
    return xml_df.select(
        F.xxhash64("path").alias("snapshot_id"), F.col("content").alias("payload")
    )
