"""Read-only quality gate between Silver and Gold. Silver data for a blocked year is retained for inspection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.operators.joins import union_all
from crashlake.operators.rules import (
    Rule,
    between,
    evaluate_rules,
    not_null,
    one_of,
    unique,
)
from crashlake.plans.lake.layout import Tables, validate_table_name
from crashlake.plans.lake.silver import AGE_BANDS, UNKNOWN_AGE, read_silver

# Allowed codes and ranges from the published data dictionary; -1 means "not specified".
RULES: dict[str, tuple[Rule, ...]] = {
    "caracteristiques": (
        unique("num_acc"),
        not_null("dep"),
        between("jour", 1, 31),
        between("mois", 1, 12),
        between("an", 2005, 2030),
        one_of("lum", (-1, 1, 2, 3, 4, 5)),
        one_of("agg", (1, 2)),
        between("inter", -1, 9),
        between("atm", -1, 9),
        between("col", -1, 7),
    ),
    "lieux": (
        unique("num_acc"),
        one_of("catr", (1, 2, 3, 4, 5, 6, 7, 9)),
        one_of("circ", (-1, 1, 2, 3, 4)),
        one_of("prof", (-1, 1, 2, 3, 4)),
        one_of("plan", (-1, 1, 2, 3, 4)),
        between("vosp", -1, 3),
        between("surf", -1, 9),
        between("infra", -1, 9),
        one_of("situ", (-1, 1, 2, 3, 4, 5, 6, 8)),
        # Lane counts and speed limits are entered manually, so every source file has a few data entry errors.
        between("nbv", -1, 20, per_thousand=1),
        between("vma", -1, 200, per_thousand=1),
    ),
    "vehicules": (
        not_null("num_acc"),
        not_null("id_vehicule"),
        between("senc", -1, 3),
        between("catv", -1, 99),
        between("obs", -1, 17),
        one_of("obsm", (-1, 0, 1, 2, 4, 5, 6, 9)),
        between("choc", -1, 9),
        between("manv", -1, 26),
        between("motor", -1, 6),
    ),
    "usagers": (
        not_null("num_acc"),
        not_null("id_usager", since=2021),
        between("place", -1, 10),
        one_of("catu", (1, 2, 3)),
        one_of("grav", (-1, 1, 2, 3, 4)),
        one_of("sexe", (-1, 1, 2)),
        one_of("trajet", (-1, 0, 1, 2, 3, 4, 5, 9)),
        one_of("etatp", (-1, 1, 2, 3)),
        one_of("tranche_age", (*AGE_BANDS, UNKNOWN_AGE)),
    ),
}


class QualityError(ValueError):
    """Raised when any quality rule fails. The message lists every failed table, year and rule."""


def get_rules(table: str) -> tuple[Rule, ...]:
    """Return the quality rules for a Silver table."""
    validate_table_name(table)
    return RULES[table]


def build_rule_report(silver: Tables) -> DataFrame:
    """Evaluate each table's rules per year, reporting the number of values checked and violations found."""
    return union_all(
        evaluate_rules(df, get_rules(table), "millesime").select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, df in silver.items()
    )


def summarize_rule_report(report: DataFrame) -> DataFrame:
    """Aggregate a rule report by table and year. A failure in any table blocks the whole year."""
    failed = ~F.col("success")
    per_table = report.groupBy("table_name", "millesime").agg(
        F.count("*").cast("int").alias("rules"),
        F.count_if(failed).cast("int").alias("failed_rules"),
        F.array_join(
            F.array_sort(F.collect_list(F.when(failed, F.col("column_name")))), ","
        ).alias("failed_columns"),
        F.bool_and("success").alias("success"),
    )
    return per_table.withColumn(
        "year_blocked", F.bool_or(failed).over(Window.partitionBy("millesime"))
    )


def get_failures_by_year(silver: Tables) -> dict[int, list[str]]:
    """Return a message for each failed rule, grouped by year. Years without failures are omitted."""
    failures: dict[int, list[str]] = {}
    for row in sorted(build_rule_report(silver).filter("NOT success").collect()):
        failures.setdefault(row.millesime, []).append(
            f"{row.table_name} {row.millesime}: {row.column_name} must be {row.rule}, "
            f"but {row.unexpected} of {row.checked} are not"
        )
    return failures


def enforce_quality_rules(
    spark: SparkSession, lake_root: str, years: Iterable[int]
) -> None:
    """Validate the given Silver years and raise a single ``QualityError`` listing any failures."""
    failures = get_failures_by_year(read_silver(spark, lake_root, years))
    if failures:
        raise QualityError(
            "\n".join(
                message for year in sorted(failures) for message in failures[year]
            )
        )
