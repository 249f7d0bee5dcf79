"""Archive scoring requests and anonymise those older than 30 days."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.text import null_unless_full_match
from crashlake.functions.times import month_label, time_literal
from crashlake.plans.service.requests import (
    BOOLEAN_FIELDS,
    INTEGER_FIELDS,
    parse_requests,
)
from crashlake.sources.erasable import PartitionEraser
from crashlake.sources.partitioned import PartitionedTable

RAW_RETENTION_PERIOD = timedelta(days=30)

COLUMNS = ("request_id", "expired", "received_at", "body", "residue")
_SCHEMA = "request_id bigint, expired boolean, received_at timestamp_ntz, body string, residue string, month string"


class RequestArchive:
    """Requests partitioned by month received. Daily partitions would leak the date that anonymisation removes."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, "month", _SCHEMA)
        self.eraser = PartitionEraser(self.table, personal=~F.col("expired"))

    def read(self) -> DataFrame:
        """Return one row per archived request."""
        return self.table.read().select(*COLUMNS)

    def add(self, requests_df: DataFrame) -> None:
        """Append new requests, deduplicated by ``request_id``. A redelivery never restores an anonymised request."""
        self.eraser.finish()
        archive_cols = {
            "expired": F.lit(False),
            "residue": F.lit(None).cast("string"),
            "month": month_label("received_at"),
        }
        deduped_df = (
            requests_df.dropDuplicates(["request_id"])
            .withColumns(archive_cols)
            .select(*COLUMNS, "month")
        )
        self.table.append(self.table.not_yet_stored(deduped_df, "request_id"))

    def anonymise(self, as_of: datetime) -> None:
        """Purge the body and timestamp of expired requests from storage by rewriting the affected partitions."""
        self.eraser.finish()
        is_expired = F.col("received_at") < time_literal(as_of - RAW_RETENTION_PERIOD)
        affected_months = [
            month
            for (month,) in self.table.read()
            .filter(is_expired)
            .select("month")
            .distinct()
            .collect()
        ]
        if not affected_months:
            return
        existing_df = self.table.read(affected_months)
        anonymised_cols = {
            "expired": F.lit(True),
            "received_at": F.lit(None).cast("timestamp_ntz"),
            "body": F.lit(None).cast("string"),
            "residue": _anonymised_payload(),
        }
        anonymised_df = (
            parse_requests(existing_df.filter(is_expired))
            .withColumns(anonymised_cols)
            .select(*existing_df.columns)
        )
        self.eraser.rewrite(
            existing_df.filter(~is_expired.eqNullSafe(True)).unionByName(anonymised_df)
        )


def _anonymised_payload() -> Column:
    """Serialise the valid codes and flags as JSON for statistics, excluding timestamps and free text."""
    department = null_unless_full_match("departement", "[0-9]{1,3}|2[AB]").alias(
        "departement"
    )
    return F.nullif(
        F.to_json(F.struct(department, *INTEGER_FIELDS, *BOOLEAN_FIELDS)), F.lit("{}")
    )
