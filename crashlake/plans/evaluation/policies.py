"""Threshold policies. Thresholds are calibrated on the validation year and never use the test labels.

A single national threshold meets the recall target overall but misses most severe accidents where they are rare,
as in the city. Per-zone or per-department thresholds correct this at the cost of more false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.stats import sum_if
from crashlake.operators.joins import lookup_join
from crashlake.operators.thresholds import STEPS, calibrate
from crashlake.plans.evaluation.scores import SCORE_COLUMNS
from crashlake.plans.lake.features import in_split

TARGET_RECALL = 0.80
# With fewer severe validation accidents, a department-level threshold would be mostly noise.
MIN_SEVERE_TO_CALIBRATE = 30

POLICIES = ("global", "zone", "department_zone", "department_global")


def national_threshold(scored_df: DataFrame) -> float:
    """Return the highest threshold that meets the target recall on the validation split."""
    return (
        calibrate(scored_df.filter(in_split("valid")), SCORE_COLUMNS, TARGET_RECALL)
        .first()
        .threshold
    )


@dataclass(frozen=True)
class Thresholds:
    """National, per-zone and per-department thresholds. Only zones with validation rows are included."""

    national: float
    zones: dict[bool, float]
    departments: DataFrame

    @classmethod
    def calibrate(cls, scored_df: DataFrame) -> Thresholds:
        """Calibrate all thresholds. ``departments`` has a row per test-year department, with its threshold's ``basis``.

        A department with too few severe accidents falls back to the threshold of the zone where most of its
        accidents occur, or to the national threshold if that zone has no validation rows.
        """
        validation_df = scored_df.filter(in_split("valid"))
        # A null zone represents the whole country, so at most three rows are collected.
        zoned_df = validation_df.withColumn(
            "zone", F.explode(F.array(F.lit(None), "agglomeration"))
        )
        zone_thresholds = {
            row.zone: row.threshold
            for row in calibrate(
                zoned_df, SCORE_COLUMNS, TARGET_RECALL, ["zone"]
            ).collect()
        }
        national = zone_thresholds.pop(None, 1 / STEPS)

        is_mostly_urban = 2 * sum_if(
            F.col("agglomeration"), SCORE_COLUMNS.cases
        ) > F.sum(SCORE_COLUMNS.cases)
        main_zone_df = (
            scored_df.filter(in_split("test"))
            .groupBy("departement")
            .agg(is_mostly_urban.alias("main_agglomeration"))
        )
        dept_threshold = F.when(
            F.col("positives") >= MIN_SEVERE_TO_CALIBRATE, F.col("threshold")
        )
        zone_fallback = _lookup_zone_value(zone_thresholds, "main_agglomeration")
        basis = (
            F.when(dept_threshold.isNotNull(), "department")
            .when(zone_fallback.isNotNull(), "zone")
            .otherwise("global")
        )
        departments_df = main_zone_df.join(
            calibrate(validation_df, SCORE_COLUMNS, TARGET_RECALL, ["departement"]),
            "departement",
            "left",
        )
        return cls(
            national,
            zone_thresholds,
            departments_df.select(
                "departement",
                F.coalesce("positives", F.lit(0)).alias("valid_severe"),
                "main_agglomeration",
                basis.alias("basis"),
                F.coalesce(dept_threshold, zone_fallback, F.lit(national)).alias(
                    "threshold"
                ),
            ),
        )

    def attach(self, scored_df: DataFrame) -> DataFrame:
        """Add a ``<policy>_threshold`` column for each of the four policies."""
        national = F.lit(self.national)
        dept_threshold = F.when(F.col("basis") == "department", F.col("threshold"))
        threshold_cols = {
            "global_threshold": national,
            "zone_threshold": F.coalesce(
                _lookup_zone_value(self.zones, "agglomeration"), national
            ),
            "department_zone_threshold": F.col("threshold"),
            "department_global_threshold": F.coalesce(dept_threshold, national),
        }
        departments_df = self.departments.select("departement", "basis", "threshold")
        return (
            lookup_join(scored_df, departments_df, ["departement"])
            .withColumns(threshold_cols)
            .drop("basis", "threshold")
        )

    def departments_by_basis(self) -> dict[str, int]:
        """Count the departments that use a department, zone or national threshold."""
        counts = dict(self.departments.groupBy("basis").count().collect())
        return {
            basis: counts.get(basis, 0) for basis in ("department", "zone", "global")
        }


def _lookup_zone_value(zone_values: dict[bool, float], urban_col: str) -> Column:
    return (
        F.when(F.col(urban_col), zone_values.get(True))
        .otherwise(zone_values.get(False))
        .cast("double")
    )
