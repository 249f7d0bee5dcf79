"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling rates capped at 1.

A cell is a combination of one level from each marginal, and its rate is the product of their factors. Each sweep
updates the marginals in turn, scaling their factors by the ratio of target tokens to expected tokens.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.joins import lookup_join
from crashlake.sources.scratch import settle

# Cell tables up to this size are fitted in driver memory. Larger ones run the same algorithm as Spark jobs.
MEMORY_BYTES = 32 << 20
_LEVEL_BYTES = 16
_SWEEPS, _TOLERANCE, _MAX_FACTOR = 500, 1e-9, 1e12


def fit_factors(
    cells_df: DataFrame, targets: Mapping[str, DataFrame], memory_bytes: int
) -> list[DataFrame]:
    """Fit marginals of any cardinality, returning one ``level, target, factor`` DataFrame for each.

    ``targets`` maps level column names to ``level, target`` DataFrames. ``cells_df`` has those columns and ``tokens``.
    """
    row_bytes = sum(F.octet_length(name) + _LEVEL_BYTES for name in targets)
    total_bytes, total_tokens = (
        cells_df.agg(F.sum(row_bytes), F.sum("tokens")).fillna(0).first()
    )
    return (
        _fit_in_memory(cells_df, targets)
        if total_bytes <= memory_bytes
        else _fit_on_cluster(cells_df, targets, total_tokens)
    )


def rake(
    cell_levels: Sequence[np.ndarray], tokens: np.ndarray, targets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Fit one factor per marginal and level.

    Cell ``i`` has ``tokens[i]`` tokens and level index ``cell_levels[m][i]`` in marginal ``m``.
    """
    factors = [np.ones(len(target)) for target in targets]
    for _ in range(_SWEEPS):
        max_error = 0.0
        for levels, factor, target in zip(cell_levels, factors, targets, strict=True):
            rates = np.minimum(
                math.prod(
                    values[idx]
                    for values, idx in zip(factors, cell_levels, strict=True)
                ),
                1,
            )
            expected = np.bincount(levels, tokens * rates, len(target))
            max_error = np.abs(expected - target).max(initial=max_error)
            ratio = np.divide(
                target, expected, out=np.zeros_like(target), where=expected > 0
            )
            np.minimum(factor * ratio, _MAX_FACTOR, out=factor)
        if max_error <= _TOLERANCE * tokens.sum():
            break
    return factors


def _fit_in_memory(
    cells_df: DataFrame, targets: Mapping[str, DataFrame]
) -> list[DataFrame]:
    cells = cells_df.toArrow().sort_by([(name, "ascending") for name in targets])
    target_tables = [target_df.toArrow() for target_df in targets.values()]
    codes = [
        pc.index_in(cells[name], table["level"]).to_numpy()
        for name, table in zip(targets, target_tables, strict=True)
    ]
    factors = rake(
        codes,
        cells["tokens"].to_numpy(),
        [table["target"].to_numpy() for table in target_tables],
    )
    fitted = (
        table.append_column("factor", pa.array(factor))
        for table, factor in zip(target_tables, factors, strict=True)
    )
    return [cells_df.sparkSession.createDataFrame(table) for table in fitted]


def _fit_on_cluster(
    cells_df: DataFrame, targets: Mapping[str, DataFrame], total_tokens: int
) -> list[DataFrame]:
    """Fit the factors in Spark. Each cell holds its levels' targets and factors and is materialized once per sweep."""
    for name, target_df in targets.items():
        initial_fit = F.struct(
            "level", "target", F.lit(1.0).alias("factor"), F.lit(0.0).alias("gap")
        )
        cells_df = lookup_join(
            cells_df,
            target_df.select(
                F.col("level").alias(name), initial_fit.alias(f"fit_{name}")
            ),
            [name],
        )
    fits = {name: F.col(f"fit_{name}") for name in targets}
    expected = F.col("tokens") * F.least(
        math.prod(fit["factor"] for fit in fits.values()), F.lit(1.0)
    )
    for _ in range(_SWEEPS):
        for name, fit in fits.items():
            ratio = F.coalesce(F.try_divide(fit["target"], "reached"), F.lit(0.0))
            updated_fit = fit.withField(
                "factor", F.least(fit["factor"] * ratio, F.lit(_MAX_FACTOR))
            )
            updated_fit = updated_fit.withField(
                "gap", F.abs(F.col("reached") - fit["target"])
            )
            cells_df = lookup_join(
                cells_df,
                cells_df.groupBy(name).agg(F.sum(expected).alias("reached")),
                [name],
            )
            cells_df = cells_df.withColumn(f"fit_{name}", updated_fit).drop("reached")
        cells_df = settle(cells_df, "raked-cells")
        if (
            max(cells_df.agg(*(F.max(fit["gap"]) for fit in fits.values())).first())
            <= _TOLERANCE * total_tokens
        ):
            break
    # Sums recomputed on task retry may differ in the last digit, so take the maximum to get one factor per level.
    per_level = (
        cells_df.select(f"fit_{name}.*").groupBy("level", "target") for name in targets
    )
    return [
        settle(grouped.agg(F.max("factor").alias("factor")), "factors")
        for grouped in per_level
    ]
