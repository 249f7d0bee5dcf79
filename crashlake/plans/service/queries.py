"""Service batch jobs over a directory of raw tables. Persisted data is written to new scratch directories."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from crashlake.plans.service import access_log, prediction_log
from crashlake.plans.service.anonymisation import RequestArchive
from crashlake.sources.scratch import create_scratch_folder
from crashlake.sources.tables import read_table

AS_OF = datetime(2026, 7, 1, tzinfo=UTC)


def request_anonymisation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive the requests, anonymise those older than 30 days, and return the archive."""
    archive = RequestArchive(spark, create_scratch_folder(spark, "requests"))
    archive.add(read_table(spark, data_dir, "score_requests"))
    archive.anonymise(as_of)
    return archive.read()


def _load_prediction_table(
    spark: SparkSession, data_dir: str
) -> prediction_log.PredictionTable:
    table = prediction_log.PredictionTable(
        spark, create_scratch_folder(spark, "predictions")
    )
    table.load(read_table(spark, data_dir, "prediction_log"))
    return table


def prediction_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged predictions into a date-partitioned table and return them."""
    return _load_prediction_table(spark, data_dir).read().drop("log_day")


def prediction_log_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the predictions, purge those older than twelve months, and return daily row counts before and after."""
    table = _load_prediction_table(spark, data_dir)
    table.apply_retention(as_of)
    return table.retention_account()


def prediction_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the logged predictions by month, model version and department."""
    return prediction_log.monthly_audit(
        prediction_log.parse_predictions(read_table(spark, data_dir, "prediction_log"))
    )


def prediction_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month drift of the logged probabilities."""
    return prediction_log.monthly_drift(
        prediction_log.parse_predictions(read_table(spark, data_dir, "prediction_log"))
    )


def monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly service availability and check it against the SLO."""
    return access_log.monthly_availability(read_table(spark, data_dir, "http_calls"))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, error count and exact latency percentiles per endpoint."""
    return access_log.latency_summary(read_table(spark, data_dir, "http_calls"))
