"""Write a job's auxiliary reports in full as Parquet tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from crashlake.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)


def write_report(
    report_df: DataFrame, name: str, report_dir: str | None = None
) -> None:
    """Write all rows to a new Parquet table at ``<report_dir>/<name>``, defaulting to a scratch directory."""
    path = f"{report_dir or create_scratch_folder(report_df.sparkSession, 'reports')}/{name}"
    report_df.write.parquet(path)
    logger.info("stored the report %s", path)
