"""Breakdowns of the severe accident rate that guided feature selection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.operators.rates import condition_rates
from crashlake.operators.reshape import explode_records
from crashlake.plans.lake.accidents import (
    CITY_DEPARTMENT,
    CODED_COLUMNS,
    UNKNOWN_COLLISION,
)
from crashlake.plans.lake.features import BASELINE, LABEL
from crashlake.plans.lake.silver import NOT_SPECIFIED_CODE

MIN_GROUP_SIZE = 500
TOP_DEPARTMENTS = 20


def severity_by(accidents: DataFrame, *group_cols: str) -> DataFrame:
    """Return the accident count ``n``, severe count ``severe`` and severity rate ``taux_grave`` per group."""
    counts = accidents.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.count_if(LABEL).alias("severe")
    )
    return counts.withColumn("taux_grave", F.try_divide("severe", "n"))


def severity_by_groupings(
    accidents: DataFrame, groupings: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Compute ``severity_by`` for several groupings in one pass, excluding null values from each grouping."""
    unpivoted = accidents.select(
        LABEL,
        explode_records(
            {name_col: key, value_col: column} for key, column in groupings.items()
        ),
    )
    return severity_by(
        unpivoted.filter(F.col(value_col).isNotNull()), name_col, value_col
    )


def by_year_and_zone(accidents: DataFrame) -> DataFrame:
    """Return severity rates by year, inside and outside built-up areas, and for ``CITY_DEPARTMENT``."""
    groupings = {
        name: F.col(name).cast("string") for name in ("millesime", "agglomeration")
    }
    groupings["departement"] = F.when(
        F.col("departement") == CITY_DEPARTMENT, CITY_DEPARTMENT
    )
    return severity_by_groupings(accidents, groupings, "breakdown", "groupe")


def by_feature_value(
    accidents: DataFrame, features: tuple[str, ...], min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return severity rates per feature value, excluding "not specified" and groups too small for a stable rate."""
    groupings = {name: F.col(name).cast("string") for name in features}
    rates = severity_by_groupings(accidents, groupings, "feature", "feature_value")
    return rates.filter(
        (F.col("n") >= min_size)
        & ~F.col("feature_value").isin(str(NOT_SPECIFIED_CODE), UNKNOWN_COLLISION)
    )


def by_flag(accidents: DataFrame, flags: tuple[str, ...]) -> DataFrame:
    """Return severity rates for accidents with and without each type of road user."""
    return severity_by_groupings(
        accidents, {flag: F.col(flag) for flag in flags}, "flag", "present"
    )


def rank_top_departments(
    accidents: DataFrame, top_n: int = TOP_DEPARTMENTS
) -> DataFrame:
    """Rank the ``top_n`` departments with the most accidents by ascending severity rate."""
    top_departments = (
        severity_by(accidents, "departement")
        .orderBy(F.desc("n"), "departement")
        .limit(top_n)
    )
    return top_departments.withColumn(
        "rate_rank", F.row_number().over(Window.orderBy("taux_grave", "departement"))
    )


def by_split(feature_matrix: DataFrame) -> DataFrame:
    """Return the severity rate and balanced class weights for each temporal split."""
    n, severe = F.col("n"), F.col("severe")
    class_weights = {
        "weight_severe": F.try_divide(n, 2 * severe),
        "weight_other": F.try_divide(n, 2 * (n - severe)),
        "positive_ratio": F.try_divide(n - severe, severe),
    }
    return severity_by(feature_matrix, "split").withColumns(class_weights)


def feature_sentinel_rates(accidents: DataFrame) -> DataFrame:
    """Return the rate of the "not specified" sentinel in each coded categorical feature after cleaning."""
    sentinel_conditions = {
        name: F.col(name) == NOT_SPECIFIED_CODE
        for name in BASELINE.categorical
        if name in CODED_COLUMNS
    }
    return condition_rates(accidents, sentinel_conditions, "feature", "sentinel")
