"""Compare classifier families, select the best model and promote it only if it meets the promotion thresholds."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.concurrency import map_concurrently
from crashlake.plans.evaluation.policies import TARGET_RECALL
from crashlake.plans.lake.features import feature_set
from crashlake.plans.models.encoding import MAX_FIT_ROWS
from crashlake.plans.models.families import FAMILIES, Boosting, ModelConfig
from crashlake.plans.models.registry import Registry
from crashlake.plans.models.search import (
    DRAWS,
    draw_recipes,
    search_families,
    time_ordered_folds,
)
from crashlake.plans.models.training import train
from crashlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Scoring produces an explanation for every prediction, which only these model families support.
SERVABLE_FAMILIES = (Boosting.family,)


def run_benchmark(
    features_df: DataFrame,
    registry: Registry,
    feature_set_name: str = "enriched",
    draws: int = DRAWS,
    promote: bool = True,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Tune each model family on the training years, then pass the best config of each to ``compare_models``."""
    features = feature_set(feature_set_name)
    folds_df = materialize(time_ordered_folds(features_df), "folds")
    configs = [
        config for family in FAMILIES.values() for config in draw_recipes(family, draws)
    ]
    best_configs = [
        result.best
        for result in search_families(
            folds_df, features, configs, max_fit_rows
        ).values()
    ]
    return compare_models(
        features_df, registry, best_configs, feature_set_name, promote, max_fit_rows
    )


def compare_models(
    features_df: DataFrame,
    registry: Registry,
    configs: Sequence[ModelConfig],
    feature_set_name: str,
    promote: bool = True,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train and log a run for each config, and return the run records with ``selected`` and ``promotion`` columns.

    With ``promote=False`` the result is the same, but the staging alias is not updated.
    """
    features = feature_set(feature_set_name)
    run_ids = map_concurrently(
        registry.spark,
        lambda config: registry.record(
            train(features_df, features, config, max_fit_rows)
        ),
        configs,
    )
    results_df = select_best_run(registry.runs().filter(F.col("run_id").isin(run_ids)))
    best_run = results_df.filter("selected").first()
    summary = f"{best_run.family} (recall {best_run.recall:.3f}, macro F1 {best_run.f1_macro:.3f})"
    if best_run.promotion != "promoted":
        logger.warning("%s is not promoted: %s", summary, best_run.promotion)
    elif promote:
        logger.info(
            "%s is staged as version %d", summary, registry.promote(best_run.run_id)
        )
    return results_df


def select_best_run(runs_df: DataFrame) -> DataFrame:
    """Flag the run with the best macro F1 among those meeting the recall target, or else the one with the best recall.

    Recall takes priority because missing a severe accident is the most costly error.
    """
    meets_recall_target = F.col("recall") >= TARGET_RECALL
    ranking_metric = F.when(meets_recall_target, F.col("f1_macro")).otherwise(
        F.col("recall")
    )
    family_order = F.array_position(F.lit(list(FAMILIES)), F.col("family"))
    window = Window.orderBy(
        meets_recall_target.desc(), ranking_metric.desc(), family_order
    )
    promotion = (
        F.when(~F.col("selected"), "not_selected")
        .when(~F.col("meets_gates"), "below_gates")
        .when(~F.col("family").isin(*SERVABLE_FAMILIES), "not_servable")
        .otherwise("promoted")
    )
    return runs_df.withColumn("selected", F.row_number().over(window) == 1).withColumn(
        "promotion", promotion
    )
