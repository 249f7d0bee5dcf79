"""The national traffic feed: XML snapshots with one ``siteMeasurements`` element per site."""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager
from dataclasses import dataclass
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.concurrency import run_concurrently
from crashlake.functions.stats import sum_if
from crashlake.functions.text import to_decimal
from crashlake.functions.times import parse_iso_utc
from crashlake.plans.traffic.sites import parse_site_lines, build_site_reference
from crashlake.session import configured
from crashlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# The feed uses an implausibly high speed as a sentinel for a missing measurement.
SENTINEL_SPEED_THRESHOLD_KMH = 200
UNKNOWN_OPERATOR = "Inconnu"
XML_BYTES_PER_BATCH = 2 << 20


def snapshot_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit batch sizes for actions and streams that scan snapshots.

    Spark's default batch of 4,096 rows would hold gigabytes of XML. A Python worker keeps several copies of the batch
    it parses, so Arrow batches are capped in bytes. A document larger than the cap is still passed intact.
    """
    settings = {
        "spark.sql.parquet.columnarReaderBatchSize": "128",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(XML_BYTES_PER_BATCH),
    }
    return configured(spark, settings)


def _measurement_texts(payload: str) -> Column:
    """Extract each measurement's raw site, time, flow and speed in document order, or null for malformed XML.

    This is the only step that needs a Python UDF. ``from_xml`` requires fixed nesting and returns partial results
    for truncated documents, and ``xpath`` fails the whole job on them.
    """
    field_names = ("site", "time", "flow", "speed")

    def parse_element(element: ElementTree.Element) -> tuple:
        site = element.find("{*}measurementSiteReference")
        return (
            None if site is None else site.get("id"),
            element.findtext("{*}measurementTimeDefault"),
            element.findtext(".//{*}vehicleFlowRate"),
            element.findtext(".//{*}speed"),
        )

    def parse_document(document: str | bytes | None) -> list[tuple] | None:
        wrapper = ElementTree.Element("document")
        try:
            wrapper.append(ElementTree.fromstring(document or ""))
        except (ElementTree.ParseError, LookupError, ValueError):
            return None
        return [
            parse_element(element)
            for element in wrapper.iterfind(".//{*}siteMeasurements")
        ]

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: string' for name in field_names)}>>"
    )
    def parse_measurements_udf(documents: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in field_names]))
        return pa.array(
            [parse_document(document.as_py()) for document in documents], arrow_type
        )

    return parse_measurements_udf(payload)


def _parse_snapshot_elements(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into measurements. An empty or ``unreadable`` snapshot yields one row with a null ``seq``."""
    parsed_df = snapshots.select(
        "snapshot_id", _measurement_texts("payload").alias("texts")
    )
    flagged_df = parsed_df.withColumn("unreadable", F.isnull("texts"))
    return flagged_df.select(
        "*", F.posexplode_outer("texts").alias("index", "text")
    ).select(
        "snapshot_id",
        (F.col("index") + 1).alias("seq"),
        F.col("text.site").alias("site_id"),
        parse_iso_utc("text.time").alias("measured_at"),
        to_decimal("text.flow").alias("flow_veh_per_h"),
        to_decimal("text.speed").alias("avg_speed_kmh"),
        "unreadable",
    )


def measurements(snapshots: DataFrame) -> DataFrame:
    """Return one row per measurement in each well-formed snapshot, numbered by ``seq`` in document order."""
    return (
        _parse_snapshot_elements(snapshots)
        .filter(F.isnotnull("seq"))
        .drop("unreadable")
    )


def has_plausible_speed() -> Column:
    """Return a predicate that is false for sentinel speeds and null for missing speeds."""
    return F.col("avg_speed_kmh") < SENTINEL_SPEED_THRESHOLD_KMH


def snapshot_summary(measurements_df: DataFrame) -> DataFrame:
    """Compute min, exact median and max flow and speed per snapshot, over measurements with a plausible speed.

    The built-in median is safe here: each group comes from one document, which already fit in a single row.
    """
    is_plausible = has_plausible_speed()
    stat_exprs = (
        agg_func(F.when(is_plausible, F.col(column))).alias(f"{prefix}_{name}")
        for prefix, column in {
            "flow": "flow_veh_per_h",
            "speed": "avg_speed_kmh",
        }.items()
        for name, agg_func in {"min": F.min, "median": F.median, "max": F.max}.items()
    )
    count_exprs = F.count("*").alias("measurements"), (
        F.count("*") - F.count_if(is_plausible)
    ).alias("removed")
    return measurements_df.groupBy("snapshot_id").agg(*count_exprs, *stat_exprs)


@dataclass(frozen=True)
class Coverage:
    """Coverage metrics per operator, with counts of malformed snapshots and site lines."""

    by_operator: DataFrame
    unreadable_documents: int
    unreadable_site_lines: int


def site_coverage(snapshots: DataFrame, site_lines: DataFrame) -> Coverage:
    """Compute the share of each operator's measurements that have coordinates, a flow and a speed, respectively.

    Measurements are pre-aggregated per site before joining the site list, so high-volume sites cannot skew the join.
    """
    counts_df = (
        _parse_snapshot_elements(snapshots)
        .groupBy("site_id")
        .agg(
            F.count("seq").alias("n"),
            F.count("flow_veh_per_h").alias("flows"),
            F.count("avg_speed_kmh").alias("speeds"),
            F.count_if("unreadable").alias("unreadable"),
        )
    )
    with snapshot_scan_settings(snapshots.sparkSession):
        per_site_df, bad_line_count = run_concurrently(
            snapshots.sparkSession,
            lambda: materialize(counts_df, "site-counts"),
            parse_site_lines(site_lines).filter("NOT usable").count,
        )
    bad_doc_count = per_site_df.agg(F.sum("unreadable")).first()[0] or 0
    if bad_doc_count or bad_line_count:
        logger.warning(
            "skipped %d unreadable snapshots and %d unreadable site lines",
            bad_doc_count,
            bad_line_count,
        )

    total_count = F.sum("n")
    located_count = sum_if(F.isnotnull("x_l93") & F.isnotnull("y_l93"), F.col("n"))
    by_operator_df = (
        per_site_df.filter("n > 0")
        .join(build_site_reference(site_lines), "site_id", "left")
        .groupBy(
            F.coalesce("gestionnaire", F.lit(UNKNOWN_OPERATOR)).alias("gestionnaire")
        )
        .agg(
            total_count.alias("measurements"),
            F.count("site_id").alias("sites"),
            located_count.alias("located"),
            (located_count / total_count).alias("located_share"),
            (F.sum("flows") / total_count).alias("flow_share"),
            (F.sum("speeds") / total_count).alias("speed_share"),
        )
    )
    return Coverage(by_operator_df, bad_doc_count, bad_line_count)
