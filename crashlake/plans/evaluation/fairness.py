"""Demographic parity and equalised odds by the driver's sex and age, which are never model inputs.

Only single-driver accidents are audited, since multi-driver accidents cannot be assigned one sex or age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.text import decode
from crashlake.operators.reshape import explode_records
from crashlake.plans.evaluation.scores import SCORE_COLUMNS
from crashlake.plans.lake.accidents import DRIVING
from crashlake.plans.lake.features import in_split
from crashlake.plans.lake.silver import AGE_BANDS, UNKNOWN_AGE

ATTRIBUTES = ("sexe", "tranche_age")

# Labels for the sex codes, from the data dictionary.
SEX_LABELS = {1: "Homme", 2: "Femme"}


def single_driver_accidents(usagers_df: DataFrame) -> DataFrame:
    """Return the accidents with exactly one driver record in Silver, with that driver's sex and age band."""
    age_bands = F.lit([*AGE_BANDS, UNKNOWN_AGE])
    drivers = usagers_df.filter(F.col("catu") == DRIVING).groupBy(
        "millesime", F.col("num_acc").alias("accident_id")
    )
    # Encode the age band as its array index: only fixed-width types allow hash aggregation, which avoids a sort.
    summary_df = drivers.agg(
        F.count("*").alias("drivers"),
        F.max("sexe").alias("sexe"),
        F.max(F.array_position(age_bands, F.col("tranche_age")).cast("int")).alias(
            "band"
        ),
    )
    age_band = F.element_at(age_bands, F.col("band")).alias("tranche_age")
    return summary_df.filter("drivers = 1").select(
        "millesime", "accident_id", "sexe", age_band
    )


def with_driver_attributes(accidents_df: DataFrame, usagers_df: DataFrame) -> DataFrame:
    """Add the driver's sex and age band. Both are null unless the accident has exactly one driver."""
    return accidents_df.join(
        single_driver_accidents(usagers_df), ["millesime", "accident_id"], "left"
    )


def audit_fairness(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Compute actual and predicted severe rates, recall, false-positive rate and gaps per attribute and group.

    ``scored_df`` must have the columns added by ``with_driver_attributes``. No pass/fail threshold is applied:
    the gaps are left for human review.
    """
    groups = {
        "sexe": decode("sexe", SEX_LABELS),
        "tranche_age": F.nullif("tranche_age", F.lit(UNKNOWN_AGE)),
    }
    memberships = explode_records(
        {"attribute": attribute, "groupe": group} for attribute, group in groups.items()
    )
    exploded_df = (
        scored_df.filter(in_split("test"))
        .select("*", memberships)
        .filter(F.col("groupe").isNotNull())
    )
    confusion_df = exploded_df.groupBy("attribute", "groupe").agg(
        *SCORE_COLUMNS.outcome_counts(SCORE_COLUMNS.reaches(threshold))
    )

    tp, fp = F.col("tp"), F.col("fp")
    positives = tp + F.col("fn")
    negatives = fp + F.col("tn")
    n = positives + negatives
    rates_df = confusion_df.select(
        "attribute",
        "groupe",
        n.alias("n"),
        positives.alias("severe"),
        (positives / n).alias("taux_grave_reel"),
        tp,
        fp,
        ((tp + fp) / n).alias("taux_predit_grave"),
        F.try_divide(tp, positives).alias("recall"),
        F.try_divide(fp, negatives).alias("fpr"),
    )
    return rates_df.withColumns(
        {f"{rate_col}_gap": _max_group_gap(rate_col) for rate_col in ("recall", "fpr")}
    )


def _max_group_gap(rate_col: str) -> Column:
    window = Window.partitionBy("attribute")
    return F.when(
        F.count(rate_col).over(window) > 1,
        F.max(rate_col).over(window) - F.min(rate_col).over(window),
    )
