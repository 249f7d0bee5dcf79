"""Prediction log processing: parsing, date-partitioned storage, retention, auditing and drift monitoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.jsons import json_number, json_string, parse_object
from crashlake.functions.times import month_label, parse_iso_utc, time_literal
from crashlake.operators.reshape import pushdown_barrier, explode_records
from crashlake.operators.stability import compute_numeric_psi
from crashlake.plans.evaluation.reports import SEVERE
from crashlake.sources.erasable import PartitionEraser
from crashlake.sources.partitioned import PartitionedTable

RETENTION_MONTHS = 12
UNKNOWN = "Inconnu"

# Prediction event fields mapped to their typed JSON extractors.
PREDICTION_FIELDS = {
    "departement": json_string,
    "gravite_predite": json_string,
    "probabilite": json_number,
    "seuil_decision": json_number,
    "modele_version": json_string,
}
COLUMNS = ("line_no", "logged_at", *PREDICTION_FIELDS)

_SCHEMA = (
    "line_no bigint, logged_at timestamp_ntz, departement string, gravite_predite string, probabilite double, "
    "seuil_decision double, modele_version string, line_digest binary, erased_rows bigint, log_day date"
)


def parse_predictions(lines_df: DataFrame) -> DataFrame:
    """Parse typed prediction events from mixed log lines, returning one row per distinct line.

    Deduplicates on ``line_digest``, the line's SHA-256 hash, to avoid shuffling the raw lines.
    """
    field_types = {"event": "string", "timestamp": "string"} | dict.fromkeys(
        PREDICTION_FIELDS, "variant"
    )
    parsed_df = lines_df.select(
        "line_no",
        "raw_line",
        pushdown_barrier({"entry": parse_object("raw_line", field_types)}),
    )
    typed_cols = {
        name: extract(F.col(f"entry.{name}"))
        for name, extract in PREDICTION_FIELDS.items()
    }
    typed_cols |= {
        "logged_at": parse_iso_utc("entry.timestamp"),
        "line_digest": F.unhex(F.sha2("raw_line", 256)),
    }
    events_df = parsed_df.filter(F.col("entry.event") == "prediction").select(
        "line_no", pushdown_barrier(typed_cols)
    )
    grouped_events = events_df.filter(F.isnotnull("logged_at")).groupBy(
        "line_digest", "logged_at", *PREDICTION_FIELDS
    )
    return grouped_events.agg(F.min("line_no").alias("line_no")).select(
        *COLUMNS, "line_digest"
    )


class PredictionTable:
    """Parquet table of predictions, partitioned by UTC date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = PartitionedTable(spark, path, "log_day", _SCHEMA)
        self.eraser = PartitionEraser(self.table, personal=F.isnull("erased_rows"))

    def read(self) -> DataFrame:
        """Return the stored predictions with their ``log_day``."""
        return (
            self.table.read()
            .filter(F.isnull("erased_rows"))
            .select(*COLUMNS, "log_day")
        )

    def load(self, lines_df: DataFrame) -> None:
        """Append new predictions from the log lines, skipping any logged before the last purge cutoff."""
        predictions_df = parse_predictions(lines_df).withColumn(
            "log_day", F.col("logged_at").cast("date")
        )
        if erased_before := self.eraser.finish().get("erased_before"):
            predictions_df = predictions_df.filter(
                F.col("logged_at")
                >= time_literal(datetime.fromisoformat(erased_before))
            )
        new_df = self.table.not_yet_stored(predictions_df, "line_digest")
        # Range partition by time so each task writes few date partitions and skewed days are split across tasks.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.table.append(
            new_df.repartitionByRange(n_partitions, "logged_at", "line_digest")
        )

    def apply_retention(self, as_of: datetime) -> None:
        """Purge predictions older than twelve months from storage.

        Each affected partition is rewritten with any unexpired rows and a tombstone row holding the number of
        deleted rows. An interrupted purge is completed by the next load or retention run.
        """
        self.eraser.finish()
        retention_period = F.make_ym_interval(months=F.lit(RETENTION_MONTHS))
        (cutoff,) = (
            self.spark.range(1).select(time_literal(as_of) - retention_period).first()
        )
        is_expired = F.col("logged_at") < time_literal(cutoff)
        expired_df = self.table.read(
            day for day in self.table.partitions() if day <= str(cutoff.date())
        ).filter(is_expired)
        affected_days = [
            day for (day,) in expired_df.select("log_day").distinct().collect()
        ]
        if not affected_days:
            return
        existing_df = self.table.read(affected_days)
        expired_counts_df = (
            existing_df.filter(is_expired)
            .groupBy("log_day")
            .agg(F.count("*").alias("erased_rows"))
        )
        tombstones_df = expired_counts_df.repartition(
            min(len(affected_days), self.spark.sparkContext.defaultParallelism),
            "log_day",
        )
        replacement_df = existing_df.filter(~is_expired.eqNullSafe(True)).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        self.eraser.rewrite(replacement_df, {"erased_before": cutoff.isoformat()})

    def retention_account(self) -> DataFrame:
        """Return daily counts of all rows ever loaded and of rows still retained."""
        retained_count = F.count_if(F.isnull("erased_rows"))
        total_count = retained_count + F.coalesce(F.sum("erased_rows"), F.lit(0))
        return (
            self.table.read()
            .groupBy("log_day")
            .agg(total_count.alias("rows_before"), retained_count.alias("rows_after"))
        )


def monthly_audit(predictions_df: DataFrame) -> DataFrame:
    """Summarise total and severe predictions by month, model version and department."""
    group_cols = (
        F.coalesce(name, F.lit(UNKNOWN)).alias(name)
        for name in ("modele_version", "departement")
    )
    severe_count = F.count_if(F.col("gravite_predite") == SEVERE)
    return predictions_df.groupBy(
        month_label("logged_at").alias("log_month"), *group_cols
    ).agg(
        F.count("*").alias("predictions"),
        severe_count.alias("predicted_severe"),
        (severe_count / F.count("*")).alias("severe_share"),
        F.avg("probabilite").alias("mean_probability"),
    )


def monthly_drift(predictions_df: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of the logged probabilities."""
    day = F.col("logged_at").cast("date")
    periods = (
        {"log_month": month_label(day), "is_current": True},
        {"log_month": month_label(F.add_months(day, 1)), "is_current": False},
    )
    exploded_df = predictions_df.filter(F.col("probabilite").between(0, 1)).select(
        "probabilite", explode_records(periods)
    )
    return compute_numeric_psi(
        exploded_df, ["log_month"], "probabilite", F.col("is_current")
    ).filter(F.isnotnull("psi"))
