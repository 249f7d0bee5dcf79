"""Availability and latency metrics computed from the scoring service's access log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.text import finite_or_null
from crashlake.functions.times import (
    minutes,
    month_label,
    seconds_between,
    start_of_minute,
)
from crashlake.operators.ordered import exact_percentile, ranked_values

# Service level objectives (SLOs).
LATENCY_TARGET_MS = 300
AVAILABILITY_TARGET_PER_MILLE = 995

SCORING_ENDPOINT = "/v1/predict-severity"


def endpoint_label() -> Column:
    """Return the endpoint, or ``none`` for a call that matched no route."""
    return F.coalesce("endpoint", F.lit("none")).alias("endpoint")


def monthly_availability(calls_df: DataFrame) -> DataFrame:
    """Compute monthly availability as the share of observed minutes with at least one answered call."""
    up_minutes_df = calls_df.select(
        start_of_minute("called_at").alias("minute")
    ).distinct()
    monthly_df = up_minutes_df.groupBy(
        F.trunc(F.col("minute").cast("date"), "month").alias("month")
    ).agg(
        F.count("*").alias("up_minutes"),
        F.min("minute").alias("first"),
        F.max("minute").alias("last"),
    )

    global_window = Window.partitionBy()
    start = F.greatest(
        F.col("month").cast("timestamp_ntz"), F.min("first").over(global_window)
    )
    end = F.least(
        F.add_months("month", 1).cast("timestamp_ntz"),
        F.max("last").over(global_window) + minutes(1),
    )
    observed_df = monthly_df.withColumn(
        "observed_minutes", (seconds_between(start, end) / 60).cast("long")
    )

    observed_minutes = F.col("observed_minutes")
    up_minutes = F.col("up_minutes")
    return observed_df.select(
        month_label("month").alias("call_month"),
        observed_minutes,
        up_minutes,
        (up_minutes / observed_minutes).alias("availability"),
        (up_minutes * 1000 >= observed_minutes * AVAILABILITY_TARGET_PER_MILLE).alias(
            "meets_target"
        ),
    )


def latency_summary(calls_df: DataFrame) -> DataFrame:
    """Compute throughput, error count and exact latency percentiles (successful calls only) per endpoint."""
    is_success = F.col("status") == 200
    extra_aggs = (
        F.count("*").alias("requests"),
        F.count_if(~is_success).alias("errors"),
        F.min("called_at").alias("first"),
        F.max("called_at").alias("last"),
    )
    deduped_df = calls_df.distinct().withColumn("endpoint", endpoint_label())
    durations_df = ranked_values(
        deduped_df,
        ["endpoint"],
        F.when(is_success, finite_or_null("duration_ms")),
        carried=extra_aggs,
    )
    summary_df = durations_df.groupBy("endpoint").agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.try_divide(
            F.sum("requests"), seconds_between(F.min("first"), F.max("last"))
        ).alias("throughput_rps"),
        *(
            exact_percentile(percent).alias(f"p{percent}_ms")
            for percent in (50, 95, 99)
        ),
        F.max("value").alias("max_ms"),
        F.try_divide(F.sum(F.col("value") * F.col("rows")), F.sum("rows")).alias(
            "mean_ms"
        ),
    )
    return summary_df.withColumn("meets_target", F.col("p95_ms") < LATENCY_TARGET_MS)
