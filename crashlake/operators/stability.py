"""The population stability index (PSI) between a reference and a current population."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from crashlake.operators.joins import lookup_join
from crashlake.operators.reshape import explode_records
from crashlake.sources.literal import create_local_df

PSI_DRIFT_THRESHOLD = 0.2
MAX_UNBINNED_NUMBERS = 20
EMPTY_BIN_SHARE = 0.0001


def compute_numeric_psi(
    df: DataFrame, group_cols: Sequence[str], value_col: str, is_current: Column
) -> DataFrame:
    """Compute the PSI of one numeric column per group, with the same metric columns as ``compute_psi_per_column``."""
    observation_cols = (
        F.lit(None).cast("string").alias("level"),
        F.col(value_col).alias("number"),
        is_current.alias("is_current"),
    )
    return _compute_psi(df.select(*group_cols, *observation_cols), group_cols)


def compute_psi_per_column(
    df: DataFrame, columns: Sequence[str], is_current: Column
) -> DataFrame:
    """Compute ``n_reference``, ``n_current``, ``bins``, ``psi`` and ``drifted`` per column (``feature``) in one pass.

    Strings, booleans and numeric columns with few distinct reference values get one bin per value. Other numeric
    columns get equal-width bins over both populations, with the bin count set by Sturges' rule. ``bins``, ``psi``
    and ``drifted`` are null if either population is empty.
    """

    def build_observation(name: str) -> dict[str, object]:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        category, number = (
            (F.lit(None), F.col(name)) if is_numeric else (F.col(name), F.lit(None))
        )
        return {
            "feature": name,
            "level": category.cast("string"),
            "number": number.cast("double"),
        }

    observations = df.select(
        is_current.alias("is_current"), explode_records(map(build_observation, columns))
    )
    features_df = create_local_df(
        df.sparkSession, ([name] for name in columns), "feature string"
    )
    return features_df.join(_compute_psi(observations, ["feature"]), "feature", "left")


def _compute_psi(observations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    number = F.col("number")
    value_counts = observations.groupBy(*group_cols, "level", "number").agg(
        F.count_if(~F.col("is_current")).alias("in_reference"),
        F.count_if("is_current").alias("in_current"),
    )

    # The bit length of N - 1 equals ceil(log2(N)) and avoids floating-point error.
    sturges_bins = F.length(F.bin(F.sum("in_reference") + F.sum("in_current") - 1)) + 1
    is_high_cardinality = (
        F.count_if(number.isNotNull() & (F.col("in_reference") > 0))
        > MAX_UNBINNED_NUMBERS
    )
    bin_specs = value_counts.groupBy(*group_cols).agg(
        F.sum("in_reference").alias("n_reference"),
        F.sum("in_current").alias("n_current"),
        F.when(is_high_cardinality, sturges_bins).alias("equal_bins"),
        F.min(number).alias("low"),
        F.max(number).alias("high"),
    )

    n_bins, low = F.col("equal_bins"), F.col("low")
    bin_index = F.least(
        F.floor((number - low) * n_bins / (F.col("high") - low)), n_bins - 1
    )
    agg_keys = [*group_cols, "n_reference", "n_current", "equal_bins"]
    bin_counts = (
        lookup_join(value_counts, bin_specs, group_cols, "inner")
        .groupBy(
            *agg_keys,
            "level",
            F.when(n_bins.isNotNull() & number.isNotNull(), bin_index).otherwise(
                number
            ),
        )
        .agg(
            F.sum("in_reference").alias("in_reference"),
            F.sum("in_current").alias("in_current"),
        )
    )

    reference_share = _bin_share("in_reference", "n_reference")
    current_share = _bin_share("in_current", "n_current")
    both_non_empty = F.least("n_reference", "n_current") > 0
    psi_df = bin_counts.groupBy(*agg_keys).agg(
        F.when(both_non_empty, F.coalesce(n_bins, F.count("*")).cast("int")).alias(
            "bins"
        ),
        F.when(
            both_non_empty,
            F.sum(
                (current_share - reference_share)
                * F.ln(current_share / reference_share)
            ),
        ).alias("psi"),
    )
    return psi_df.drop("equal_bins").withColumn(
        "drifted", F.col("psi") >= PSI_DRIFT_THRESHOLD
    )


def _bin_share(count_col: str, total_col: str) -> Column:
    return F.when(F.col(count_col) > 0, F.col(count_col) / F.col(total_col)).otherwise(
        EMPTY_BIN_SHARE
    )
