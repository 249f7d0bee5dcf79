"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Raking fits one factor per level of each marginal. A document's sampling probability is the product of its levels'
factors, capped at 1 because sampling is without replacement. Fitting only needs the token total of each combination
of levels. Small factor tables are inlined as literals, which avoids shuffling documents and any skew from a dominant
source. Factors of a high-cardinality marginal, such as web host, are applied with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.arrays import hash_strings
from crashlake.llm.corpus import select_sanitized_texts
from crashlake.llm.raking import MEMORY_BYTES, fit_factors
from crashlake.llm.words import apply_text_udf, chunk_batches, split_words
from crashlake.operators.joins import lookup_join, union_all
from crashlake.sources.scratch import materialize

TOPICS = 8
_CONTENT_WORD_BYTES = 8
_ROUNDING_TOLERANCE = 1e-9
_LEVEL_KEY = ["marginal", "level"]


@dataclass(frozen=True)
class Marginal:
    """Target token shares for the levels of one column. Null is treated as the empty string.

    ``shares`` sets explicit shares for some levels. The other levels split the remainder in proportion to their token
    counts raised to ``exponent``: 1 preserves their proportions, 0 makes them uniform. Factors are inlined as literals
    for up to ``max_levels`` levels and joined otherwise, with identical results.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0
    max_levels: int = 100

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + _ROUNDING_TOLERANCE
        ):
            raise ValueError(
                f"the shares of {self.column} must not be negative or add up to more than 1"
            )

    @property
    def level(self) -> Column:
        """The column cast to string, with null replaced by the empty string."""
        return F.coalesce(F.col(self.column).cast("string"), F.lit(""))

    def targets(self, totals_df: DataFrame, fraction: float) -> DataFrame:
        """Compute token targets (``level, target``) from ``totals_df`` (``level, tokens``).

        Each target is capped at the level's available tokens, and any shortfall is redistributed to the other levels.
        """
        tokens = F.col("tokens")
        fixed_share = _lookup_level_value(F.col("level"), self.shares)
        total = totals_df.agg(F.sum(tokens)).first()[0] or 1
        raw_weight = F.when(
            fixed_share.isNull() & (tokens > 0), (tokens / total) ** self.exponent
        ).otherwise(0.0)
        normalizer = max(1 - sum(self.shares.values()), 0) / (
            totals_df.agg(_exact_sum(raw_weight)).first()[0] or 1
        )
        weight = F.coalesce(fixed_share, raw_weight * normalizer)
        scale = 0.0
        while True:
            is_capped = weight * scale > tokens
            capped_tokens, uncapped_weight = totals_df.agg(
                F.sum(F.when(is_capped, tokens)), _exact_sum(F.when(~is_capped, weight))
            ).first()
            next_scale = (
                (fraction * total - (capped_tokens or 0)) / uncapped_weight
                if uncapped_weight
                else scale
            )
            if next_scale <= scale:
                return totals_df.select(
                    "level", F.least(weight * scale, tokens).alias("target")
                )
            scale = next_scale

    def with_factor(self, df: DataFrame, factors_df: DataFrame) -> DataFrame:
        """Multiply the ``probability`` of every row by the factor of its level."""
        if (
            len(
                factor_rows := factors_df.select("level", "factor").take(
                    self.max_levels + 1
                )
            )
            <= self.max_levels
        ):
            df = df.withColumn(
                "_factor", _lookup_level_value(self.level, dict(factor_rows))
            )
        else:
            lookup_df = factors_df.select(
                F.col("level").alias("_level"), F.col("factor").alias("_factor")
            )
            df = lookup_join(df.withColumn("_level", self.level), lookup_df, ["_level"])
        scaled = F.col("probability") * F.coalesce("_factor", F.lit(0.0))
        return df.withColumn("probability", scaled).drop("_level", "_factor")


def _lookup_level_value(level: Column, values: Mapping[str, float]) -> Column:
    """Look up ``level`` in ``values``, returning null if it is missing."""
    position = F.array_position(F.lit(list(values)).cast("array<string>"), level).cast(
        "int"
    )
    return F.get(
        F.lit([float(value) for value in values.values()]).cast("array<double>"),
        position - 1,
    )


def _exact_sum(shares: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(shares.cast("decimal(38, 26)")).cast("double")


def _topics_and_tokens(texts: pa.Array, num_topics: int) -> tuple[pa.Array, np.ndarray]:
    words, offsets = split_words(texts)
    is_content_word = pc.binary_length(words).to_numpy() >= _CONTENT_WORD_BYTES
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))[is_content_word]
    buckets = (hash_strings(words.filter(is_content_word)) % num_topics).astype(
        np.int64
    )
    counts = np.bincount(
        text_idx * num_topics + buckets, minlength=len(texts) * num_topics
    ).reshape(-1, num_topics)
    return pa.array(
        counts.argmax(axis=1), pa.int32(), mask=~counts.any(axis=1)
    ), np.diff(offsets)


def profile_documents(documents_df: DataFrame, num_topics: int = TOPICS) -> DataFrame:
    """Derive each document's topic and token count, returning ``doc_id, source, lang, topic, n_tokens``.

    ``n_tokens`` is the word count of the full text, or 0 for null. Long words are hashed into ``num_topics`` buckets,
    and the topic is the most frequent bucket, with ties going to the lowest. Texts with no long words get a null topic.
    """

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            topics, token_counts = _topics_and_tokens(chunk["text"], num_topics)
            yield chunk.drop_columns("text").append_column(
                "topic", topics
            ).append_column("n_tokens", token_counts)

    texts_df = select_sanitized_texts(
        documents_df, *(F.col(name).cast("string") for name in ("source", "lang"))
    )
    profiles_df = texts_df.mapInArrow(
        profile_batches,
        "doc_id long, source string, lang string, topic int, n_tokens long",
    )
    return materialize(profiles_df, "profiles")


class Mixture:
    """Sampling probabilities fitted to select ``fraction`` of the tokens while matching all ``marginals``.

    ``profiles_df`` must have ``doc_id``, ``n_tokens`` (null counts as 0) and the marginals' columns. If the targets
    conflict, the last marginal is matched most closely and ``report`` shows the deviations. Every level gets its own
    target and factor, regardless of cardinality. ``memory_bytes`` selects in-memory or distributed fitting and does
    not affect the result.
    """

    def __init__(
        self,
        profiles_df: DataFrame,
        marginals: Sequence[Marginal],
        fraction: float,
        memory_bytes: int = MEMORY_BYTES,
    ):
        if not 0 <= fraction <= 1:
            raise ValueError("fraction must lie between 0 and 1")
        marginals_by_name = {
            f"level_{index}": marginal for index, marginal in enumerate(marginals)
        }
        cells_df = profiles_df.groupBy(
            *(
                marginal.level.alias(name)
                for name, marginal in marginals_by_name.items()
            )
        )
        cells_df = materialize(
            cells_df.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens")),
            "mixture-cells",
        )
        targets = {
            name: marginal.targets(
                cells_df.groupBy(name).sum("tokens").toDF("level", "tokens"), fraction
            )
            for name, marginal in marginals_by_name.items()
        }
        self._profiles = profiles_df
        self._fitted = list(
            zip(marginals, fit_factors(cells_df, targets, memory_bytes), strict=True)
        )

    def sample(self, seed: int = 42) -> DataFrame:
        """Return every profile with its sampling ``probability`` and a ``sampled`` flag.

        Sampling hashes ``doc_id`` and ``seed``, so it is deterministic across task retries and duplicate rows.
        Rows with a null id share the same hash. Levels with no tokens are never sampled.
        """
        return self._with_draws(self._profiles, seed)

    def keep_sampled(
        self, documents_df: DataFrame, num_topics: int = TOPICS, seed: int = 42
    ) -> DataFrame:
        """Filter the documents to the sampled rows, preserving all columns.

        The selection matches ``sample`` provided that the profiles came from ``profile_documents``. Topics are
        recomputed map-side, which is cheaper than shuffling the texts to join them with their profiles.
        """
        topic = apply_text_udf(
            lambda texts: _topics_and_tokens(texts, num_topics)[0], "int"
        )
        df = documents_df.select(
            F.struct("*").alias("row"), "doc_id", "source", "lang", topic.alias("topic")
        )
        return self._with_draws(df, seed).filter("sampled").select("row.*")

    def _with_draws(self, df: DataFrame, seed: int) -> DataFrame:
        df = df.withColumn("probability", F.lit(1.0))
        for marginal, factors_df in self._fitted:
            df = marginal.with_factor(df, factors_df)
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed)), 11
        ) / float(1 << 53)
        probability = F.least("probability", F.lit(1.0))
        return df.withColumns(
            {"probability": probability, "sampled": uniform_draw < probability}
        )

    def report(self, seed: int = 42) -> DataFrame:
        """Return target, available, expected and sampled token counts per marginal and level."""
        targets_df = union_all(
            factors_df.select(
                F.lit(marginal.column).alias("marginal"),
                "level",
                F.col("target").alias("target_tokens"),
            )
            for marginal, factors_df in self._fitted
        )
        levels = F.map_concat(
            *(
                F.create_map(F.lit(marginal.column), marginal.level)
                for marginal, _ in self._fitted
            )
        )
        df = self.sample(seed).select(
            "n_tokens", "probability", "sampled", F.explode(levels).alias(*_LEVEL_KEY)
        )
        totals_df = df.groupBy(*_LEVEL_KEY).agg(
            F.sum("n_tokens").alias("available_tokens"),
            F.sum(F.col("n_tokens") * F.col("probability")).alias("expected_tokens"),
            F.sum(F.col("n_tokens") * F.col("sampled").cast("int")).alias(
                "sampled_tokens"
            ),
        )
        return targets_df.join(totals_df, _LEVEL_KEY)
