"""Command-line interface. Each subcommand is a function whose parameters after ``spark`` define its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from crashlake.plans.lake import bronze, medallion, quality, silver, star
from crashlake.plans.lake.features import FEATURE_SETS, build_feature_matrix
from crashlake.plans.models import oversight
from crashlake.plans.models.benchmark import run_benchmark
from crashlake.plans.models.encoding import MAX_FIT_ROWS
from crashlake.plans.models.registry import Registry
from crashlake.plans.models.retraining import retrain_if_due
from crashlake.plans.models.search import DRAWS
from crashlake.plans.service.anonymisation import RequestArchive
from crashlake.plans.service.prediction_log import PredictionTable
from crashlake.plans.traffic import city, feed, roads
from crashlake.plans.traffic.sites import build_site_reference
from crashlake.session import build_session
from crashlake.sources import traffic_files
from crashlake.sources.delimited import read_lines
from crashlake.sources.reports import write_report
from crashlake.sources.scratch import materialize
from crashlake.sources.tables import read_table, stream_table
from crashlake.streaming.monitor import ServiceMonitor
from crashlake.streaming.scoring import ExplainingStream, ScoringStream
from crashlake.streaming.silence import SilenceMonitor
from crashlake.streaming.traffic import AccidentTraffic, LatestMeasurements

OPTIONS = {
    "source": {"required": True, "help": "folder of the yearly CSV files"},
    "lake": {
        "required": True,
        "help": "root of the lake: a path or a URI such as s3a://bucket/lake",
    },
    "years": {"required": True, "type": int, "nargs": "+"},
    "registry": {"required": True, "help": "root of the model registry"},
    "feature_set": {"choices": list(FEATURE_SETS), "default": "enriched"},
    "test_year": {
        "type": int,
        "help": "default: the latest year in the star; the year before it validates",
    },
    "draws": {
        "type": int,
        "default": DRAWS,
        "help": "random settings to try per family",
    },
    "max_fit_rows": {
        "type": int,
        "default": MAX_FIT_ROWS,
        "help": "trees are fitted on a sample beyond this",
    },
    "version": {
        "required": True,
        "type": int,
        "help": "a model version of the registry",
    },
    "explain": {
        "action": "store_true",
        "help": "log the five largest contributions with each prediction",
    },
    "first": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the first minute to evaluate, ISO 8601",
    },
    "last": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the last minute to evaluate, ISO 8601",
    },
    "reports": {
        "help": "store the results as new Parquet tables in this folder instead of printing them"
    },
    "compare_only": {
        "action": "store_true",
        "help": "leave the staging alias where it is",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601 time, UTC unless it has an offset; default: now",
    },
    "sensors": {"required": True, "help": "the sensor list"},
    "readings": {"required": True, "help": "folder of the weekly sensor files"},
    "sections": {
        "required": True,
        "nargs": "+",
        "help": "one section file for each of the years, in their order",
    },
    "snapshots": {"required": True, "help": "folder of XML snapshots"},
    "sites": {"required": True, "help": "the national site list"},
    "tables": {"required": True, "help": "folder of raw Parquet tables"},
    "out": {"required": True, "help": "folder of the job's own tables"},
    "interval": {
        "help": "for example '1 minute'; default: stop when the input is used up"
    },
}


def run(spark: SparkSession, source: str, lake: str, years: list[int]) -> int:
    """Run the given years through Bronze, Silver, the quality gate and Gold."""
    outcomes_df = medallion.run_pipeline(spark, source, lake, years)
    _show_report(outcomes_df)
    return int(any(outcome.cause for outcome in outcomes_df.collect()))


def ingest(spark: SparkSession, source: str, lake: str, years: list[int]) -> None:
    """Ingest the yearly files into Bronze."""
    bronze.ingest(spark, source, lake, years)


def clean(spark: SparkSession, lake: str, years: list[int]) -> None:
    """Clean the Bronze data for the given years and write it to Silver."""
    _show_report(silver.bronze_to_silver(spark, lake, years))


def check(spark: SparkSession, lake: str, years: list[int]) -> None:
    """Validate the Silver data for the given years, failing on any quality rule violation."""
    quality.enforce_quality_rules(spark, lake, years)


def load(spark: SparkSession, lake: str, years: list[int]) -> int:
    """Load the Silver data for the given years into the star schema."""
    return int(bool(star.load(spark, lake, years).refused))


def benchmark(
    spark: SparkSession,
    lake: str,
    registry: str,
    feature_set: str,
    test_year: int | None,
    draws: int,
    max_fit_rows: int,
    compare_only: bool,
) -> None:
    """Tune and compare the model families, and promote the best model to staging if it passes the gates."""
    features_df = _build_feature_matrix(spark, lake, test_year)
    _show_report(
        run_benchmark(
            features_df,
            Registry(spark, registry),
            feature_set,
            draws,
            not compare_only,
            max_fit_rows,
        )
    )


def retrain(
    spark: SparkSession,
    lake: str,
    registry: str,
    feature_set: str,
    as_of: datetime | None,
) -> None:
    """Rerun the benchmark if a new year of data is available, drift is detected or a quarter has passed."""
    _show_report(
        retrain_if_due(
            _build_feature_matrix(spark, lake),
            Registry(spark, registry),
            as_of or datetime.now(UTC),
            feature_set,
        )
    )


def stage(spark: SparkSession, registry: str, version: int) -> None:
    """Point the staging alias at a registered model version, for example to roll back a promotion."""
    Registry(spark, registry).move_alias(version)


def backtest(
    spark: SparkSession, lake: str, registry: str, years: list[int], reports: str | None
) -> None:
    """Check whether the staged model still passes the gates for each given year in the star schema."""
    features_df = build_feature_matrix(star.Star(spark, lake).flatten(years))
    _output_report(
        oversight.backtest(features_df, Registry(spark, registry)), "backtest", reports
    )


def drift(
    spark: SparkSession,
    lake: str,
    registry: str,
    test_year: int | None,
    reports: str | None,
) -> None:
    """Report feature and prediction drift for the staged model."""
    _output_report(
        oversight.drift_report(
            _build_feature_matrix(spark, lake, test_year), Registry(spark, registry)
        ),
        "drift",
        reports,
    )


def fairness(
    spark: SparkSession,
    lake: str,
    registry: str,
    test_year: int | None,
    reports: str | None,
) -> None:
    """Audit the staged model's predictions by sex and age band."""
    year = test_year or _get_latest_year(spark, lake)
    persons_df = silver.read_silver(spark, lake, [year])["usagers"]
    audit_df = oversight.fairness_audit(
        _build_feature_matrix(spark, lake, year), persons_df, Registry(spark, registry)
    )
    _output_report(audit_df, "fairness", reports)


def match_traffic(
    spark: SparkSession,
    lake: str,
    years: list[int],
    sensors: str,
    readings: str,
    out: str,
) -> None:
    """Enrich Bronze city accidents with traffic readings by location and hour, and write the result."""
    bronze_tables = bronze.read_bronze(spark, lake, years)
    sensor_dfs = traffic_files.read_sensors(
        spark, sensors
    ), traffic_files.read_sensor_hours(spark, readings)
    matches_df = city.with_labels(
        city.match_traffic(bronze_tables["caracteristiques"], *sensor_dfs),
        bronze_tables["usagers"],
    )
    _show_report(city.traffic_by_severity(city.store_enriched(matches_df, out)))


def match_sections(
    spark: SparkSession,
    lake: str,
    years: list[int],
    sections: list[str],
    reports: str | None,
) -> None:
    """Report how many Bronze road records for the given years match a traffic section."""
    bronze_tables = bronze.read_bronze(spark, lake, years)
    sections_df = traffic_files.read_road_sections(
        spark, dict(zip(years, sections, strict=True))
    )
    matches_df = roads.match_sections(
        bronze_tables["caracteristiques"], bronze_tables["lieux"], sections_df
    )
    _output_report(
        roads.count_by_road_category(bronze_tables["lieux"]), "road_categories", reports
    )
    _output_report(
        roads.match_funnel(bronze_tables["lieux"], matches_df),
        "section_funnel",
        reports,
    )


def feed_coverage(
    spark: SparkSession, snapshots: str, sites: str, reports: str | None
) -> None:
    """Report the completeness and geolocation coverage of the national feed."""
    coverage = feed.site_coverage(
        traffic_files.read_site_snapshots(spark, snapshots), read_lines(spark, sites)
    )
    _output_report(coverage.by_operator, "feed_coverage", reports)


def score(
    spark: SparkSession,
    tables: str,
    registry: str,
    out: str,
    explain: bool,
    interval: str | None,
) -> None:
    """Score the request stream with the staged model."""
    stream = (ExplainingStream if explain else ScoringStream)(
        spark, out, Registry(spark, registry)
    )
    stream.start(
        stream_table(spark, tables, "score_requests"), interval
    ).awaitTermination()


def monitor(spark: SparkSession, tables: str, out: str, interval: str | None) -> None:
    """Update the service's rates, latencies and alerts from the HTTP call stream."""
    ServiceMonitor(spark, out).start(
        stream_table(spark, tables, "http_calls"), interval
    ).awaitTermination()


def watch_silence(
    spark: SparkSession,
    tables: str,
    out: str,
    first: datetime,
    last: datetime,
    interval: str | None,
) -> None:
    """Update the service-down alert for each minute in a time range from the HTTP call stream."""
    SilenceMonitor(spark, out, first, last).start(
        stream_table(spark, tables, "http_calls"), interval
    ).awaitTermination()


def follow_feed(
    spark: SparkSession, tables: str, out: str, interval: str | None
) -> None:
    """Update each national site's latest measurement from the snapshot stream."""
    stream = LatestMeasurements(
        spark, out, build_site_reference(read_table(spark, tables, "site_lines"))
    )
    stream.start(
        stream_table(spark, tables, "site_snapshots"), interval
    ).awaitTermination()


def follow_readings(
    spark: SparkSession, tables: str, out: str, interval: str | None
) -> None:
    """Enrich existing city accidents with streaming sensor readings."""
    static_dfs = (
        read_table(spark, tables, name) for name in ("caracteristiques", "sensors")
    )
    stream = AccidentTraffic(spark, out, *static_dfs)
    stream.start(
        stream_table(spark, tables, "sensor_hours"), interval
    ).awaitTermination()


def archive_predictions(
    spark: SparkSession, tables: str, out: str, as_of: datetime | None
) -> None:
    """Archive newly logged predictions and delete those past the 12-month retention period."""
    table = PredictionTable(spark, out)
    table.load(read_table(spark, tables, "prediction_log"))
    table.apply_retention(as_of or datetime.now(UTC))


def archive_requests(
    spark: SparkSession, tables: str, out: str, as_of: datetime | None
) -> None:
    """Archive new scoring requests and anonymise those older than 30 days."""
    archive = RequestArchive(spark, out)
    archive.add(read_table(spark, tables, "score_requests"))
    archive.anonymise(as_of or datetime.now(UTC))


COMMANDS = (
    *(run, ingest, clean, check, load),
    *(benchmark, retrain, stage, backtest, drift, fairness),
    *(match_traffic, match_sections, feed_coverage),
    *(score, monitor, watch_silence, follow_feed, follow_readings),
    *(archive_predictions, archive_requests),
)


def _get_latest_year(spark: SparkSession, lake: str) -> int:
    years = star.Star(spark, lake).years()
    if not years:
        raise FileNotFoundError(
            f"the star in {lake} has no facts; load some years first"
        )
    return years[-1]


def _build_feature_matrix(
    spark: SparkSession, lake: str, test_year: int | None = None
) -> DataFrame:
    features_df = build_feature_matrix(
        star.Star(spark, lake).flatten(), test_year or _get_latest_year(spark, lake)
    )
    return materialize(features_df, "matrix")


def _show_report(report_df: DataFrame) -> None:
    cached_df = report_df.persist()
    cached_df.show(cached_df.count(), truncate=False)
    cached_df.unpersist()


def _output_report(report_df: DataFrame, name: str, output_dir: str | None) -> None:
    if output_dir:
        write_report(report_df, name, output_dir)
    else:
        _show_report(report_df)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parser = argparse.ArgumentParser(
        "crashlake", description="Road-accident lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])

    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("crashlake").setLevel(logging.INFO)
    command = options.pop("command")
    return command(build_session(), **options) or 0
