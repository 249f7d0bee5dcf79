"""Service monitor tables: incremental aggregates of HTTP calls and the metrics derived from them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.stats import sum_if
from crashlake.functions.text import finite_or_null
from crashlake.functions.times import minutes, seconds_between, start_of_minute
from crashlake.operators.reshape import explode_records
from crashlake.plans.service.access_log import (
    LATENCY_TARGET_MS,
    SCORING_ENDPOINT,
    endpoint_label,
)

WINDOW_MINUTES = 5
ALERT_PENDING_MINUTES = 5
SILENCE_THRESHOLD_MINUTES = 1
# A threshold is breached when more than 1 in N calls is bad. Over 1 in 20 slow calls means p95 exceeds the target.
ALERT_THRESHOLD_DENOMINATORS = {"error_rate": 100, "latency_p95": 20}
# Size (k) of the KLL latency sketches. Ranks are exact up to this many calls, with about 0.15% error beyond that.
SKETCH_SIZE = 2048


@dataclass(frozen=True)
class IncrementalAggregate:
    """A mergeable aggregate: ``merge`` combines stored rows and ``summarise`` output into one row per key."""

    name: str
    schema: str
    time_column: str | None
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DerivedMetric:
    """A table that ``derive`` computes from an aggregate. A day's rows may depend on the previous day with data."""

    name: str
    schema: str
    time_column: str
    tally: IncrementalAggregate
    derive: Callable[[DataFrame], DataFrame]


def _minute_start() -> Column:
    return start_of_minute("called_at").alias("minute_start")


def _scoring_duration() -> Column:
    return F.when(F.col("endpoint") == SCORING_ENDPOINT, finite_or_null("duration_ms"))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _count_totals(calls: DataFrame) -> DataFrame:
    agg_exprs = F.count("*").alias("calls"), F.max("called_at").alias("last_called_at")
    return calls.groupBy(endpoint_label(), "status").agg(*agg_exprs)


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("endpoint", "status").agg(
        *_sum_columns("calls"), F.max("last_called_at").alias("last_called_at")
    )


def _count_by_minute(calls: DataFrame) -> DataFrame:
    return calls.groupBy(_minute_start(), endpoint_label()).agg(
        F.count("*").alias("calls"),
        F.count_if(~F.col("status").between(200, 299)).alias("errors"),
        F.count(_scoring_duration()).alias("timed"),
        F.count_if(_scoring_duration() > LATENCY_TARGET_MS).alias("slow"),
        F.min("called_at").alias("first_at"),
        F.max("called_at").alias("last_at"),
    )


def _time_range_aggs() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def _merge_minute_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("minute_start", "endpoint").agg(
        *_sum_columns("calls", "errors", "timed", "slow"), *_time_range_aggs()
    )


def _sketch_latency(calls: DataFrame) -> DataFrame:
    calls_by_minute = calls.filter(_scoring_duration().isNotNull()).groupBy(
        _minute_start()
    )
    return calls_by_minute.agg(
        F.count("*").alias("calls"),
        F.kll_sketch_agg_double("duration_ms", SKETCH_SIZE).alias("sketch"),
    )


def _merge_sketches(sketches: DataFrame, key: str = "minute_start") -> DataFrame:
    return sketches.groupBy(key).agg(
        *_sum_columns("calls"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )


def _explode_sliding_windows(per_minute_df: DataFrame) -> DataFrame:
    """Repeat each row for every sliding window containing it. Only per-minute aggregates are exploded, not raw calls."""
    window_ends = (
        F.col("minute_start") + minutes(offset)
        for offset in range(1, WINDOW_MINUTES + 1)
    )
    return per_minute_df.withColumn("window_end", F.explode(F.array(*window_ends)))


def _request_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("per_second", F.col("calls") / 60)


def _error_ratio(counts: DataFrame) -> DataFrame:
    windows_df = (
        _explode_sliding_windows(counts)
        .groupBy("window_end")
        .agg(*_sum_columns("calls", "errors"))
    )
    return windows_df.withColumn("error_ratio", F.col("errors") / F.col("calls"))


def _latency_percentiles(sketches: DataFrame) -> DataFrame:
    quantiles = {
        f"p{percentile}_ms": F.kll_sketch_get_quantile_double(
            "sketch", F.lit(percentile / 100)
        )
        for percentile in (50, 95)
    }
    return _merge_sketches(
        _explode_sliding_windows(sketches), "window_end"
    ).withColumns(quantiles)


def _alert_states(counts: DataFrame) -> DataFrame:
    windows_df = (
        _explode_sliding_windows(counts)
        .groupBy("window_end")
        .agg(*_sum_columns("calls", "errors", "timed", "slow"))
    )
    counts_by_alert = {
        "error_rate": (F.col("calls"), F.col("errors")),
        "latency_p95": (F.col("timed"), F.col("slow")),
    }
    checks = (
        {
            "alert": alert,
            "calls": calls,
            "bad_calls": bad_calls,
            "breached": bad_calls * ALERT_THRESHOLD_DENOMINATORS[alert] > calls,
        }
        for alert, (calls, bad_calls) in counts_by_alert.items()
    )
    # Count each breach in its own window and the following ones. A full count means it lasted the whole pending period.
    offsets = F.sequence(
        F.lit(0), F.when(F.col("breached"), ALERT_PENDING_MINUTES).otherwise(0)
    )
    exploded_df = windows_df.select("window_end", explode_records(checks)).withColumn(
        "ahead", F.explode(offsets)
    )
    is_current_window = F.col("ahead") == 0
    state = (
        F.when(F.count_if("breached") > ALERT_PENDING_MINUTES, "Firing")
        .when(F.bool_or(is_current_window & F.col("breached")), "Pending")
        .otherwise("Normal")
    )
    states_df = exploded_df.groupBy(
        "alert", (F.col("window_end") + minutes(F.col("ahead"))).alias("window_end")
    ).agg(
        *(
            sum_if(is_current_window, F.col(name)).alias(name)
            for name in ("calls", "bad_calls")
        ),
        state.alias("state"),
    )
    return states_df.filter("calls > 0")


def _detect_silences(counts: DataFrame) -> DataFrame:
    """Find gaps of over a minute. They always cross a minute boundary, so each minute's first and last call suffice."""
    per_minute_df = (
        counts.groupBy("minute_start")
        .agg(*_time_range_aggs())
        .withColumn("day", F.col("minute_start").cast("date"))
    )
    per_day_df = per_minute_df.groupBy("day").agg(F.max("last_at").alias("last_at"))
    previous_day_df = per_day_df.select(
        "day", F.lag("last_at").over(Window.orderBy("day")).alias("before_day")
    )
    previous_call_at = F.coalesce(
        F.lag("last_at").over(Window.partitionBy("day").orderBy("minute_start")),
        "before_day",
    )
    gaps_df = per_minute_df.join(previous_day_df, "day").select(
        previous_call_at.alias("silent_from"), F.col("first_at").alias("resumed_at")
    )
    timing_columns = {
        "fired_at": F.col("silent_from") + minutes(SILENCE_THRESHOLD_MINUTES),
        "silent_seconds": seconds_between("silent_from", "resumed_at"),
    }
    return gaps_df.withColumns(timing_columns).filter("resumed_at > fired_at")


REQUEST_TOTALS = IncrementalAggregate(
    "request_totals",
    "endpoint string, status int, calls bigint, last_called_at timestamp_ntz",
    None,
    _count_totals,
    _merge_totals,
)
MINUTE_COUNTS = IncrementalAggregate(
    "minute_counts",
    "minute_start timestamp_ntz, endpoint string, calls bigint, errors bigint, timed bigint, slow bigint, "
    "first_at timestamp_ntz, last_at timestamp_ntz",
    "minute_start",
    _count_by_minute,
    _merge_minute_counts,
)
LATENCY_SKETCHES = IncrementalAggregate(
    "latency_sketches",
    "minute_start timestamp_ntz, calls bigint, sketch binary",
    "minute_start",
    _sketch_latency,
    _merge_sketches,
)

REQUEST_RATE = DerivedMetric(
    "request_rate",
    "minute_start timestamp_ntz, endpoint string, calls bigint, per_second double",
    "minute_start",
    MINUTE_COUNTS,
    _request_rate,
)
ERROR_RATIO = DerivedMetric(
    "error_ratio",
    "window_end timestamp_ntz, calls bigint, errors bigint, error_ratio double",
    "window_end",
    MINUTE_COUNTS,
    _error_ratio,
)
LATENCY_PERCENTILES = DerivedMetric(
    "latency_percentiles",
    "window_end timestamp_ntz, calls bigint, p50_ms double, p95_ms double",
    "window_end",
    LATENCY_SKETCHES,
    _latency_percentiles,
)
ALERT_STATES = DerivedMetric(
    "alert_states",
    "alert string, window_end timestamp_ntz, calls bigint, bad_calls bigint, state string",
    "window_end",
    MINUTE_COUNTS,
    _alert_states,
)
SILENCES = DerivedMetric(
    "silences",
    "silent_from timestamp_ntz, fired_at timestamp_ntz, resumed_at timestamp_ntz, silent_seconds double",
    "resumed_at",
    MINUTE_COUNTS,
    _detect_silences,
)

ALL_METRICS = (
    REQUEST_TOTALS,
    REQUEST_RATE,
    ERROR_RATIO,
    LATENCY_PERCENTILES,
    ALERT_STATES,
    SILENCES,
)
