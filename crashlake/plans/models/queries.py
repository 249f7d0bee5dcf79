"""Model jobs over a directory of raw tables. Every call retrains, using a temporary registry by default."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.concurrency import map_concurrently, run_concurrently
from crashlake.operators.joins import lookup_join, union_all
from crashlake.plans.evaluation.scores import SCORE_COLUMNS
from crashlake.plans.lake.features import (
    BASELINE,
    ENRICHED,
    LABEL,
    TEST_YEAR,
    build_feature_matrix,
)
from crashlake.plans.lake.layout import ACCIDENT_KEY
from crashlake.plans.lake.queries import (
    accident_frame,
    silver_caracteristiques,
    silver_usagers,
)
from crashlake.plans.lake.star import Star
from crashlake.plans.models import benchmark
from crashlake.plans.models.families import (
    FAMILIES,
    Boosting,
    Forest,
    Logistic,
    ModelConfig,
)
from crashlake.plans.models.registry import Registry
from crashlake.plans.models.training import (
    POLICY_COLUMNS,
    TEST_METRICS,
    TrainingResult,
    train,
)
from crashlake.sources.reports import write_report
from crashlake.sources.scratch import materialize, create_scratch_folder
from crashlake.sources.tables import read_table

DEPLOYED_CONFIG = Boosting()

_COMPARISON_COLUMNS = (
    "family",
    "train_rows",
    *TEST_METRICS,
    "meets_gates",
    "selected",
    "promotion",
)


def _materialize_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(build_feature_matrix(accident_frame(spark, data_dir)), "matrix")


def _create_temp_registry(spark: SparkSession) -> Registry:
    return Registry(spark, create_scratch_folder(spark, "registry"))


def _train_boosted_model(spark: SparkSession, data_dir: str) -> TrainingResult:
    return train(
        _materialize_feature_matrix(spark, data_dir), ENRICHED, DEPLOYED_CONFIG
    )


def _train_and_stage(features_df: DataFrame) -> Registry:
    registry = _create_temp_registry(features_df.sparkSession)
    registry.promote(
        registry.record(
            train(features_df, ENRICHED, DEPLOYED_CONFIG, kept=POLICY_COLUMNS)
        )
    )
    return registry


def staged_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Create a registry with the boosted model staged as version 1."""
    return _train_and_stage(_materialize_feature_matrix(spark, data_dir))


def _train_and_predict(
    spark: SparkSession, data_dir: str, config: ModelConfig
) -> DataFrame:
    result = train(_materialize_feature_matrix(spark, data_dir), ENRICHED, config)
    _create_temp_registry(spark).record(result)
    return result.model.with_decision(
        result.scored.select("millesime", "accident_id", LABEL, SCORE_COLUMNS.score)
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a class-balanced logistic regression, then score the validation and test years."""
    return _train_and_predict(spark, data_dir, Logistic()).drop(
        "threshold", "predicted"
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, calibrate and save a class-balanced random forest, then predict on the validation and test years."""
    return _train_and_predict(spark, data_dir, Forest())


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, calibrate and save class-balanced boosted trees, then predict on the validation and test years."""
    return _train_and_predict(spark, data_dir, DEPLOYED_CONFIG)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted model's features by their share of the total gain."""
    return _train_boosted_model(spark, data_dir).model.importances(spark)


def model_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and compare the three model families, and promote the best if it meets the promotion thresholds."""
    return benchmark.run_benchmark(
        _materialize_feature_matrix(spark, data_dir), _create_temp_registry(spark)
    ).select(*_COMPARISON_COLUMNS)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three model families without tuning, using the same promotion thresholds as the benchmark."""
    configs = [config_cls() for config_cls in FAMILIES.values()]
    return benchmark.compare_models(
        _materialize_feature_matrix(spark, data_dir),
        _create_temp_registry(spark),
        configs,
        ENRICHED.name,
    ).select(*_COMPARISON_COLUMNS)
