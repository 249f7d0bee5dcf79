"""Encode typed features as vectors with class weights for model training."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.plans.lake.features import LABEL, FeatureSet
from crashlake.sources.scratch import checkpoint, materialize

# Each tree-fitting task holds the whole training set in memory, so larger sets are downsampled to about this size.
MAX_FIT_ROWS = 500_000

# Fitting a regression takes several passes over the data, so tasks should be neither trivially short nor very long.
MIN_ROWS_PER_TASK = 8_000
MAX_ROWS_PER_TASK = 1_000_000


def get_slot_feature_names(features: FeatureSet) -> list[str]:
    """Return the feature name for each vector slot. Sparse features have an extra missing-value indicator slot."""
    return [*features.columns, *features.sparse]


def vectors_to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a batch of vectors to a 2D NumPy array with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _index_categoricals(df: DataFrame, features: FeatureSet) -> DataFrame:
    # The prefix keeps null and the empty string as distinct levels; Spark ML accepts neither.
    levels = {
        f"_level_{name}": F.coalesce(F.concat(F.lit("="), name), F.lit("null"))
        for name in features.categorical
    }
    return df.withColumns(levels)


@dataclass(frozen=True)
class CategoricalEncoder:
    """Indexes the categorical levels seen in training. All unseen levels of a feature share one extra index."""

    features: FeatureSet
    indexer: StringIndexerModel

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet) -> CategoricalEncoder:
        """Fit the encoder on the categorical levels in ``df``."""
        names = {
            prefix: [f"_{prefix}_{name}" for name in features.categorical]
            for prefix in ("level", "index")
        }
        indexer = StringIndexer(
            inputCols=names["level"], outputCols=names["index"], handleInvalid="keep"
        )
        return cls(features, indexer.fit(_index_categoricals(df, features)))

    @cached_property
    def level_counts(self) -> list[int]:
        """The cardinality of each categorical feature, including the index for unseen levels."""
        return [len(levels) + 1 for levels in self.indexer.labelsArray]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``vector`` column, an array of doubles in the order given by ``get_slot_feature_names``."""
        slots = (
            *(F.col(f"_index_{name}") for name in self.features.categorical),
            *map(F.col, (*self.features.numeric, *self.features.boolean)),
            *(F.coalesce(name, F.lit(0.0)) for name in self.features.sparse),
            *map(F.isnull, self.features.sparse),
        )
        vector = F.array(*(slot.cast("double") for slot in slots)).alias("vector")
        return self.indexer.transform(_index_categoricals(df, self.features)).select(
            *df.columns, vector
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data and its fitted encoder.

    ``rows`` has ``vector``, ``label``, the sort key ``order`` and a ``weight`` that balances the two classes.
    ``size`` is the input row count before sampling.
    """

    encoder: CategoricalEncoder
    rows: DataFrame
    size: int


def prepare_training_set(
    train_df: DataFrame, features: FeatureSet, max_rows: float = math.inf
) -> TrainingSet:
    """Fit the encoder and class weights on ``train_df`` only, and checkpoint the encoded rows.

    Inputs larger than ``max_rows`` are downsampled, majority class first. Sampling, partitioning and sorting use a
    hash of each row's content, so a seeded fit is reproducible regardless of input layout or core count.
    """
    df = train_df.withColumn("order", F.xxhash64(*train_df.columns))
    counts = _count_classes(df)
    size = sum(counts)
    if size > max_rows:
        pos_fraction, neg_fraction = (
            max(max_rows / 2, max_rows - (size - count)) / count for count in counts
        )
        uniform_hash = F.shiftrightunsigned("order", 11) / float(1 << 53)
        df = materialize(
            df.filter(
                uniform_hash
                < F.when(F.col(LABEL), pos_fraction).otherwise(neg_fraction)
            ),
            "sample",
        )
        counts = _count_classes(df)

    encoder = CategoricalEncoder.fit(df, features)
    num_tasks = math.ceil(
        max(math.sqrt(sum(counts) / MIN_ROWS_PER_TASK), sum(counts) / MAX_ROWS_PER_TASK)
    )
    weight = sum(counts) / 2 / F.when(F.col(LABEL), counts[0]).otherwise(counts[1])
    label = F.col(LABEL).cast("double")
    rows = encoder.encode(df).select(
        "vector", label.alias("label"), weight.alias("weight"), "order"
    )
    return TrainingSet(
        encoder,
        checkpoint(rows.repartition(num_tasks, "order").sortWithinPartitions("order")),
        size,
    )


def _count_classes(df: DataFrame) -> tuple[int, int]:
    total_count, severe_count = df.agg(F.count("*"), F.count_if(LABEL)).first()
    if severe_count in (0, total_count):
        raise ValueError(
            f"training needs both classes, but {severe_count} of {total_count} accidents are severe"
        )
    return severe_count, total_count - severe_count
