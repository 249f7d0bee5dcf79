"""Toxicity scores from a recurrent network that reads every overlapping window of a text.

A word enters the network as three vectors: one for the word itself, one for its first few characters and one for all
its character n-grams; the last two carry over to unseen forms of it. All are looked up by hash, so the model has a
fixed size. Labels belong to documents, and a document is as toxic as its worst window, in training as in scoring.
"""

from __future__ import annotations

import io
import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    iter_chunk_bounds,
    string_bytes,
)
from crashlake.llm.corpus import select_sanitized_texts
from crashlake.llm.recurrent import ForwardPass, Weights, sigmoid
from crashlake.llm.words import IndexedWords, index_words, chunk_batches

WINDOW, STRIDE = 32, 24
_STEM_BYTES, _GRAM_BYTES = (4, 5, 6, 7, 8), 4
_PARTS = 3
_HASH_BITS = 19
_DIMENSIONS = 4
_UNITS = 12
_WINDOWS_AT_ONCE, _SPELLING_BYTES = 512, 1 << 17
_NETWORK_RATE, _VECTOR_RATE = 0.02, 0.5
# A feature's toxic share is pulled towards the overall one by so many texts, and smaller log-odds ratios are noise.
_PRIOR_TEXTS, _NOISE = 8, 1.2


@dataclass(frozen=True)
class TrainingConfig:
    """The network is fitted in one task, on a sample that these bounds keep small at any size of the corpus."""

    max_toxic: int = 2_000
    max_clean: int = 8_000
    max_bytes: int = 32 << 20
    steps: int = 300
    texts_per_class: int = 12
    seed: int = 42


class _EmbeddingIndices(NamedTuple):
    """The rows of the vector table that words use: one for each word, some for its stems and a run for its n-grams."""

    word_rows: np.ndarray
    stem_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> _EmbeddingIndices:
        def rows(keys: np.ndarray, part: int) -> np.ndarray:
            return ((keys * GOLDEN_RATIO_64) >> (64 - _HASH_BITS)).astype(np.int32) + (
                part << _HASH_BITS
            )

        bare = pc.utf8_trim(pc.utf8_lower(words), string.punctuation)
        data, offsets = string_bytes(pc.binary_join_element_wise("", bare, " ", " "))
        following = sliding_uint64_view(data)
        lengths = np.diff(offsets) - 3
        stems = (
            following[offsets[:-1] + 1, None]
            & LOW_BYTE_MASKS[np.minimum(_STEM_BYTES, lengths[:, None] + 1)]
        )
        counts = np.maximum(lengths + 3 - _GRAM_BYTES, 1)
        grams = following[concat_ranges(offsets[:-1], counts)] & np.repeat(
            LOW_BYTE_MASKS[_GRAM_BYTES * (lengths > 0)], counts
        )
        return cls(
            rows(hash_strings(bare), 0),
            rows(stems, 1),
            rows(grams, 2),
            lengths_to_offsets(counts),
        )

    def take(self, words: np.ndarray) -> _EmbeddingIndices:
        starts = self.gram_offsets[words]
        counts = self.gram_offsets[words + 1] - starts
        gram_rows = self.gram_rows[concat_ranges(starts, counts)]
        return self._make(
            (
                self.word_rows[words],
                self.stem_rows[words],
                gram_rows,
                lengths_to_offsets(counts),
            )
        )

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        stems = vectors.take(self.stem_rows.T, axis=0).sum(axis=0) / math.sqrt(
            len(_STEM_BYTES)
        )
        grams = (
            np.add.reduceat(
                vectors.take(self.gram_rows, axis=0), self.gram_offsets[:-1]
            )
            / self._gram_norms()
        )
        return np.concatenate(
            [vectors.take(self.word_rows, axis=0), stems, grams], axis=1
        )

    def adjust(self, vectors: np.ndarray, by_input: np.ndarray) -> None:
        by_word, by_stems, by_grams = np.split(by_input, _PARTS, axis=1)
        np.add.at(vectors, self.word_rows, by_word)
        np.add.at(
            vectors, self.stem_rows, by_stems[:, None] / math.sqrt(len(_STEM_BYTES))
        )
        np.add.at(
            vectors,
            self.gram_rows,
            np.repeat(
                by_grams / self._gram_norms(), np.diff(self.gram_offsets), axis=0
            ),
        )

    def _gram_norms(self) -> np.ndarray:
        return np.sqrt(np.diff(self.gram_offsets).astype(np.float32))[:, None]


class _Windows(NamedTuple):
    """Windows that cover all words of some texts: (step, window) word positions, and each text's run of windows."""

    positions: np.ndarray
    real: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, starts: np.ndarray, ends: np.ndarray) -> _Windows:
        counts = 1 + np.maximum(ends - starts - WINDOW + STRIDE - 1, 0) // STRIDE
        positions = concat_ranges(starts, counts, STRIDE) + np.arange(WINDOW)[:, None]
        limits = np.repeat(ends, counts)
        return cls(
            np.minimum(positions, limits - 1),
            positions < limits,
            lengths_to_offsets(counts),
        )


def _run_forward_pass(
    weights: Weights,
    inputs: np.ndarray,
    words: np.ndarray,
    real: np.ndarray,
    for_training: bool = False,
) -> ForwardPass:
    return ForwardPass(
        weights,
        np.ascontiguousarray(inputs.take(words, axis=0).mT) * real[:, None],
        real,
        for_training,
    )


def _window_logits(
    weights: Weights, inputs: np.ndarray, words: np.ndarray, real: np.ndarray
) -> np.ndarray:
    parts = (
        slice(first, first + _WINDOWS_AT_ONCE)
        for first in range(0, words.shape[1], _WINDOWS_AT_ONCE)
    )
    return np.concatenate(
        [
            _run_forward_pass(weights, inputs, words[:, part], real[:, part]).logits
            for part in parts
        ]
    )


class ToxicityModel(NamedTuple):
    """The table of vectors (25 MB) and the network."""

    vectors: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; 0 for one without words."""
        words = index_words(texts)
        scores = np.zeros(len(texts))
        if len(words.index):
            parts = iter_chunk_bounds(string_bytes(words.distinct)[1], _SPELLING_BYTES)
            inputs = np.concatenate(
                [
                    _EmbeddingIndices.of(words.distinct[a:b]).inputs(self.vectors)
                    for a, b in parts
                ]
            )
            filled = np.flatnonzero(np.diff(words.offsets))
            windows = _Windows.over(words.offsets[filled], words.offsets[filled + 1])
            logits = _window_logits(
                self.weights, inputs, words.index[windows.positions], windows.real
            )
            scores[filled] = sigmoid(
                np.maximum.reduceat(logits, windows.offsets[:-1]).astype(float)
            )
        return scores

    def to_bytes(self) -> bytes:
        """The model in NumPy's archive format."""
        archive = io.BytesIO()
        np.savez(archive, self.vectors, *self.weights)
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> ToxicityModel:
        """Read what ``to_bytes`` wrote."""
        vectors, *weights = np.load(io.BytesIO(archive)).values()
        return cls(vectors, Weights(*weights))


def _compute_log_odds_weights(
    words: IndexedWords, spellings: _EmbeddingIndices, classes: list[np.ndarray]
) -> np.ndarray:
    """Per row of the vector table, how much its presence raises a text's log-odds of being toxic, beyond noise."""
    texts = np.zeros((2, _PARTS << _HASH_BITS))
    for label, members in enumerate(classes):
        for text in members:
            used = spellings.take(
                words.index[words.offsets[text] : words.offsets[text + 1]]
            )
            texts[
                label,
                np.concatenate(
                    [used.word_rows, used.stem_rows.ravel(), used.gram_rows]
                ),
            ] += 1
    sizes = np.array([[len(members)] for members in classes])
    clean, toxic = (texts + _PRIOR_TEXTS * sizes / sizes.sum()) / sizes
    return np.maximum(np.log(toxic / clean) - _NOISE, 0)


def train(
    texts: pa.Array,
    toxic: np.ndarray,
    toxic_share: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to texts in memory, for a corpus of which ``toxic_share`` is toxic.

    Each step takes equally many texts of both classes, finds their worst windows and descends on those: Adam for
    the network, plain steps for the vectors. One dimension of the vectors starts at the evidence in the counts,
    without which a few hundred labels would be learned by heart.
    """
    generator = np.random.default_rng(training.seed)
    vectors = np.zeros((_PARTS << _HASH_BITS, _DIMENSIONS), np.float32)
    weights = Weights.random(_PARTS * _DIMENSIONS, _UNITS, generator)
    words = index_words(texts)
    classes = [
        np.flatnonzero((toxic == label) & (np.diff(words.offsets) > 0))
        for label in (False, True)
    ]
    prior = math.log(toxic_share / (1 - toxic_share))
    if not all(map(len, classes)):
        return ToxicityModel(
            vectors,
            weights._replace(output=0 * weights.output, bias=weights.bias + prior),
        )

    spellings = _EmbeddingIndices.of(words.distinct)
    vectors[:, 0] = _compute_log_odds_weights(words, spellings, classes)
    labels = np.repeat(np.float32([0, 1]), training.texts_per_class)
    moments = [np.zeros((2, *array.shape), np.float32) for array in weights]
    for step in range(1, training.steps + 1):
        chosen = np.concatenate(
            [generator.choice(members, training.texts_per_class) for members in classes]
        )
        windows = _Windows.over(words.offsets[chosen], words.offsets[chosen + 1])
        used, numbers = np.unique(words.index[windows.positions], return_inverse=True)
        logits = _window_logits(
            weights, spellings.take(used).inputs(vectors), numbers, windows.real
        )
        worst = windows.offsets[:-1] + [
            own.argmax() for own in np.split(logits, windows.offsets[1:-1])
        ]

        used, numbers = np.unique(used[numbers[:, worst]], return_inverse=True)
        spelled = spellings.take(used)
        reading = _run_forward_pass(
            weights,
            spelled.inputs(vectors),
            numbers,
            windows.real[:, worst],
            for_training=True,
        )
        by_weight, by_step = reading.gradients(
            (sigmoid(reading.logits) - labels) / len(labels)
        )
        by_input = np.zeros((len(used), _PARTS * _DIMENSIONS), np.float32)
        np.add.at(by_input, numbers, by_step.mT * windows.real[:, worst, None])

        pace = min(1, 2 * (1 - (step - 1) / training.steps))
        spelled.adjust(vectors, -pace * _VECTOR_RATE * by_input)
        for array, gradient, (mean, square) in zip(
            weights, by_weight, moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            array -= (
                pace
                * _NETWORK_RATE
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            )
    return ToxicityModel(vectors, weights._replace(bias=weights.bias + prior))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` (``doc_id, toxic``) marks with 1 or 0.

    Labels with a null are ignored, of contradicting ones toxic wins, and equal texts count once. The sample is drawn
    by hash, so it does not depend on the order of rows. If a class has no example, the model gives every text with
    words the same score: the toxic share of the labels, after adding one toxic and three clean ones.
    """
    known = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, total = known.agg(F.count_if("toxic"), F.count("*")).first()
    drawn = known.withColumn("draw", F.xxhash64("doc_id", F.lit(training.seed)))
    chosen = drawn.filter("toxic").orderBy("draw").limit(training.max_toxic)
    chosen = chosen.union(
        drawn.filter(~F.col("toxic")).orderBy("draw").limit(training.max_clean)
    )
    sample = select_sanitized_texts(documents).join(F.broadcast(chosen), "doc_id")
    sample = sample.groupBy("text").agg(F.max("toxic").alias("toxic"))

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = _take_examples(batches, training.max_bytes)
        yield pa.record_batch(
            {
                "model": [
                    train(texts, marks, (toxic + 1) / (total + 4), training).to_bytes()
                ]
            }
        )

    # A blank example teaches nothing, but makes sure that the task runs.
    sample = sample.union(
        documents.sparkSession.sql("SELECT '' AS text, false AS toxic")
    )
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"))
    return ToxicityModel.from_bytes(
        ordered.mapInArrow(fit, "model binary").collect()[0].model
    )


def _take_examples(
    batches: Iterable[pa.RecordBatch], room: int
) -> tuple[pa.Array, np.ndarray]:
    """The whole texts, in order, that fit into ``room`` bytes, and their labels."""
    taken = []
    for batch in batches:
        fitting = []
        for size in pc.binary_length(batch["text"]).to_pylist():
            fitting.append(size <= room)
            room -= size * fitting[-1]
        taken.append(batch.filter(fitting))
    examples = pa.concat_batches(taken)
    return examples["text"], examples["toxic"].to_numpy(zero_copy_only=False)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row, from all windows of its whole text and without a shuffle.

    A null or blank text scores 0. Equal texts score the same up to rounding. Repeated rows and null ids pass through.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in chunk_batches(batches):
            yield pa.record_batch(
                {"doc_id": portion["doc_id"], "score": model.scores(portion["text"])}
            )

    return select_sanitized_texts(documents).mapInArrow(
        score, "doc_id long, score double"
    )
