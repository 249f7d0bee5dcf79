"""A fitted severity model bundling the features, category levels, classifier and threshold needed for scoring."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.operators.reshape import pushdown_barrier
from crashlake.plans.evaluation.reports import DEFAULT_THRESHOLD
from crashlake.plans.evaluation.scores import SCORE_COLUMNS
from crashlake.plans.lake.features import FeatureSet
from crashlake.plans.models import ensembles, regression
from crashlake.plans.models.encoding import (
    CategoricalEncoder,
    TrainingSet,
    get_slot_feature_names,
)
from crashlake.plans.models.families import FAMILIES, Logistic, ModelConfig
from crashlake.sources import files
from crashlake.sources.literal import create_local_df


@dataclass(frozen=True)
class SeverityModel:
    """A fitted classifier. ``parameters`` has one numbered row per tree or regression coefficient."""

    encoder: CategoricalEncoder
    recipe: ModelConfig
    parameters: pa.Table
    threshold: float = DEFAULT_THRESHOLD

    @classmethod
    def fit(cls, train_set: TrainingSet, config: ModelConfig) -> SeverityModel:
        """Fit on all rows of the training set. The threshold is not calibrated yet."""
        if isinstance(config, Logistic):
            (coefficients,) = regression.fit_regressions(train_set, [config])
            parameters = pa.table(
                {"number": range(len(coefficients)), "coefficient": coefficients}
            )
        else:
            parameters = (
                ensembles.fit_ensembles(train_set, [config])
                .drop("recipe")
                .toArrow()
                .sort_by("number")
            )
        return cls(train_set.encoder, config, parameters)

    @property
    def features(self) -> FeatureSet:
        return self.encoder.features

    def score(self, df: DataFrame, with_vector: bool = False) -> DataFrame:
        """Add ``probabilite``, the probability of a severe accident. Handles levels unseen in training."""
        vector = F.col("vector")
        if isinstance(self.recipe, Logistic):
            coefficients = self.parameters["coefficient"].to_numpy()[None]
            score = regression.predict_probabilities(
                coefficients, self.encoder.level_counts, vector
            )[0]
        else:
            score = ensembles.probability(self.parameters, self.recipe, vector)
        scored_df = self.encoder.encode(df).select(
            "*", pushdown_barrier({SCORE_COLUMNS.score: score})
        )
        return scored_df if with_vector else scored_df.drop("vector")

    def with_decision(self, scored_df: DataFrame) -> DataFrame:
        """Add the model's ``threshold`` and a ``predicted`` flag for probabilities at or above it."""
        return scored_df.withColumns(
            {
                "threshold": F.lit(self.threshold),
                "predicted": SCORE_COLUMNS.reaches(self.threshold),
            }
        )

    def decide(self, df: DataFrame) -> DataFrame:
        """Score the rows and apply the decision threshold."""
        return self.with_decision(self.score(df))

    def feature_use(self, spark: SparkSession) -> DataFrame:
        """Return each feature's split count (``splits``) and ``gain_share`` across all trees. Tree models only."""
        slots, gains = (
            self.parameters[name].combine_chunks().flatten().to_numpy()
            for name in ("slot", "gain")
        )
        split_features, gains = (
            np.array(get_slot_feature_names(self.features))[slots[slots >= 0]],
            gains[slots >= 0],
        )
        feature_gains = (
            (name, gains[split_features == name]) for name in self.features.columns
        )
        rows = (
            (name, len(split_gains), split_gains.sum() / (gains.sum() or 1))
            for name, split_gains in feature_gains
        )
        return create_local_df(
            spark, rows, "feature string, splits bigint, gain_share double"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance (share of total split gain) and rank."""
        importance_df = self.feature_use(spark).select(
            "feature", F.col("gain_share").alias("importance")
        )
        rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
        return importance_df.withColumn("importance_rank", rank)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The metadata file is written last and acts as the commit marker."""
        self.encoder.indexer.write().session(spark).save(f"{path}/levels")
        spark.createDataFrame(self.parameters).coalesce(1).write.parquet(
            f"{path}/parameters"
        )
        metadata = {
            "features": asdict(self.features),
            "family": self.recipe.family,
            "settings": asdict(self.recipe),
            "threshold": self.threshold,
        }
        files.publish_text(spark, path, "model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SeverityModel:
        """Load a saved model. It produces the same probabilities as the original."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        name = metadata["features"].pop("name")
        features = FeatureSet(
            name, **{kind: tuple(names) for kind, names in metadata["features"].items()}
        )
        config = FAMILIES[metadata["family"]](**metadata["settings"])
        encoder = CategoricalEncoder(
            features, StringIndexerModel.read().session(spark).load(f"{path}/levels")
        )
        parameters = (
            spark.read.parquet(f"{path}/parameters").toArrow().sort_by("number")
        )
        return cls(encoder, config, parameters, metadata["threshold"])
