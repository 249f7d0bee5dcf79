"""A hashed maximum-entropy language model with a class-factored softmax, trained and applied on Spark.

Words are predicted hierarchically: a class, then a subclass, and so on down to the word (Goodman, "Classes for fast
maximum entropy training", 2001). Classes are built by frequency, so a token takes about three 16-way softmaxes.
Each logit is the sum of a unigram weight and the hashed weights of the context's n-gram and skip-gram features.

The most frequent words each have a leaf in the class tree and are broadcast with the model. All other words share
one leaf, whose probability is divided among them by count. Those counts grow with the corpus, so they stay in a
DataFrame and are joined at scoring time.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix_bits,
    lengths_to_offsets,
    segment_sums,
)
from crashlake.llm.corpus import select_sanitized_texts
from crashlake.llm.words import END_TOKEN, count_words, chunk_batches, split_words
from crashlake.operators.array_sum import sum_over_tasks
from crashlake.sources.scratch import settle

BRANCHING_FACTOR = 16
# Context word offsets for each feature: bigram, trigram, and bigrams that skip one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))
_STEP_TOKENS, _ROWS_IN_CACHE = 8192, 4000
_ROW_DTYPE = f"V{4 * BRANCHING_FACTOR}"
_LEARNING_RATE, _CURVATURE = 0.5, 0.25


class ClassTree(NamedTuple):
    """A hierarchical softmax tree with nodes ordered as words, then classes, then the root.

    ``choice`` is each node's child index within its ``parent``.
    """

    parent: np.ndarray
    choice: np.ndarray
    unigram_logs: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> ClassTree:
        """Build a Huffman tree from word counts, initialising unigram weights to their maximum-likelihood values."""
        heap = [(count, node) for node, count in enumerate(counts.tolist())]
        heapq.heapify(heap)
        n_classes = math.ceil((len(counts) - 1) / (BRANCHING_FACTOR - 1))
        parent, choice = np.zeros((2, len(counts) + n_classes), np.int32)
        log_probs = np.full((n_classes, BRANCHING_FACTOR), -np.inf, np.float32)
        for class_id in range(n_classes):
            node_counts, nodes = np.array(
                [
                    heapq.heappop(heap)
                    for _ in range((len(heap) - 2) % (BRANCHING_FACTOR - 1) + 2)
                ]
            ).T
            parent[nodes], choice[nodes] = class_id, np.arange(len(nodes))
            log_probs[class_id, : len(nodes)] = np.log(node_counts / node_counts.sum())
            heapq.heappush(heap, (int(node_counts.sum()), len(counts) + class_id))
        return cls(parent, choice, log_probs)

    def decisions(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token index, class id and target child of every softmax on the paths to the given words."""
        n_classes = len(self.unigram_logs)
        token_idx = np.arange(len(word_ids))
        nodes = word_ids
        levels = []
        while len(nodes):
            class_ids = self.parent.take(nodes)
            levels.append((token_idx, class_ids, self.choice.take(nodes)))
            non_root = np.flatnonzero(class_ids < n_classes - 1)
            token_idx = token_idx[non_root]
            nodes = class_ids[non_root] + (len(self.parent) - n_classes)
        return tuple(map(np.concatenate, zip(*levels, strict=True)))


class _Tokens(NamedTuple):
    """Texts encoded as word ids, each with an end token. ``earlier[d]`` holds the ids lagged by ``d`` positions."""

    words: np.ndarray
    earlier: dict[int, np.ndarray]
    offsets: np.ndarray
    rare: pa.Array

    def contexts(self, batch: slice) -> np.ndarray:
        """Return a context hash for each feature and each token in ``batch``."""
        hashes = np.empty((len(FEATURES), len(self.words[batch])), np.int32)
        for feature_idx, lags in enumerate(FEATURES):
            key = np.array([feature_idx + 1], np.uint64)
            for lag in lags:
                key = key * GOLDEN_RATIO_64 + self.earlier[lag][batch].astype(np.uint64)
            hashes[feature_idx] = mix_bits(key)
        return hashes


class _Softmaxes(NamedTuple):
    token: np.ndarray
    within: np.ndarray
    choice: np.ndarray
    slots: np.ndarray


class Network(NamedTuple):
    """The part of the model that is sent to tasks. All rare words share the id ``len(frequent)``."""

    frequent: pa.Array
    counts: np.ndarray
    tree: ClassTree
    weights: np.ndarray

    def tokens(self, texts: pa.Array) -> _Tokens:
        """Encode the tokens and their context words as ids. Contexts never cross text boundaries."""
        words, word_offsets = split_words(texts)
        word_ids = (
            pc.index_in(words, self.frequent).fill_null(len(self.frequent)).to_numpy()
        )
        rare_words = words.take(np.flatnonzero(word_ids == len(self.frequent)))
        end_id = self.frequent.index(END_TOKEN).as_py()
        word_ids = np.insert(word_ids, word_offsets[1:], end_id)
        offsets = lengths_to_offsets(np.diff(word_offsets) + 1)
        lagged_ids = {0: word_ids}
        for lag in range(1, max(map(max, FEATURES)) + 1):
            lagged_ids[lag] = np.roll(lagged_ids[lag - 1], 1)
            lagged_ids[lag][offsets[:-1]] = end_id
        return _Tokens(word_ids, lagged_ids, offsets, rare_words)

    def for_task(self) -> Network:
        """Return a writable task-local copy, aligned so that each row of weights occupies one cache line."""
        tree = self.tree._replace(unigram_logs=_aligned_copy(self.tree.unigram_logs))
        return self._replace(tree=tree, weights=_aligned_copy(self.weights))

    def _steps(self, tokens: _Tokens) -> Iterator[_Softmaxes]:
        for batch in _iter_slices(len(tokens.words), _STEP_TOKENS):
            token_idx, class_ids, choice = self.tree.decisions(tokens.words[batch])
            slots = (tokens.contexts(batch).take(token_idx, axis=1) + class_ids) & (
                len(self.weights) - 1
            )
            yield _Softmaxes(token_idx + batch.start, class_ids, choice, slots)

    def _odds(self, step: _Softmaxes) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's slice, unnormalised probabilities shaped (choice, softmax), and flat target indices."""
        for chunk in _iter_slices(len(step.token), _ROWS_IN_CACHE):
            logits = self.tree.unigram_logs.take(step.within[chunk], axis=0)
            for slots in step.slots:
                logits += self.weights.take(slots[chunk], axis=0)
            scores = logits.T.copy()
            scores -= scores.max(axis=0)
            yield chunk, np.exp(scores, out=scores), step.choice[chunk] * len(
                logits
            ) + np.arange(len(logits))

    def log10_probabilities(self, tokens: _Tokens) -> np.ndarray:
        """Return the log10 probability of each token's leaf given its context. Reads only active feature slots."""
        log_probs = np.zeros(len(tokens.words))
        for step in self._steps(tokens):
            probs = np.concatenate(
                [
                    scores.take(targets) / scores.sum(axis=0)
                    for _, scores, targets in self._odds(step)
                ]
            )
            np.add.at(
                log_probs, step.token, np.log10(np.maximum(probs, 1e-30)).astype(float)
            )
        return log_probs

    def learn(self, tokens: _Tokens, slot_counts: np.ndarray) -> None:
        """Run mini-batch gradient descent in place.

        A slot's learning rate decays with its cumulative count in ``slot_counts`` and its count in the current step.
        """
        for step in self._steps(tokens):
            logit_grads = _empty_rows(len(step.token))
            for chunk, probs, targets in self._odds(step):
                probs /= probs.sum(axis=0)
                probs.ravel()[targets] -= 1
                logit_grads[chunk] = probs.T
            self._descend(step.slots, logit_grads, slot_counts)

    def _descend(
        self, active_slots: np.ndarray, logit_grads: np.ndarray, slot_counts: np.ndarray
    ) -> None:
        """Apply one gradient update, aggregating gradients by sorting on slot and differencing their prefix sums."""
        packed_keys = (
            active_slots.astype(np.int64) << 32 | np.arange(len(logit_grads))
        ).ravel()
        packed_keys.sort()
        softmax_idx = packed_keys & 0xFFFFFFFF
        slots = packed_keys >> 32
        offsets = np.flatnonzero(
            np.concatenate([[True], slots[1:] != slots[:-1], [True]])
        )
        slots = slots.take(offsets[:-1])
        step_counts = np.diff(offsets).astype(np.float32)
        slot_counts[slots] = total_counts = slot_counts.take(slots) + step_counts
        rates = -1 / (np.sqrt(total_counts) / _LEARNING_RATE + _CURVATURE * step_counts)
        chunk_starts = offsets.searchsorted(
            range(0, len(packed_keys), _ROWS_IN_CACHE)
        ).tolist()
        for start, stop in pairwise(sorted({*chunk_starts, len(slots)})):
            bounds = offsets[start : stop + 1]
            chunk_slots = slots[start:stop]
            # View the floats as complex numbers to sum two columns at a time.
            prefix_sums = (
                logit_grads.take(softmax_idx[bounds[0] : bounds[-1]], axis=0)
                .view(np.complex64)
                .cumsum(axis=0)
            )
            updates = prefix_sums.take(bounds[1:] - (bounds[0] + 1), axis=0).view(
                np.float32
            )
            updates[1:] = updates[1:] - updates[:-1]
            updates = np.einsum("sc,s->sc", updates, rates[start:stop])
            updates += self.weights.take(chunk_slots, axis=0)
            self.weights.view(_ROW_DTYPE).put(chunk_slots, updates.view(_ROW_DTYPE))


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _empty_rows(n_rows: int) -> np.ndarray:
    buffer = np.empty((n_rows + 1) * BRANCHING_FACTOR, np.float32)
    start = -buffer.ctypes.data // buffer.itemsize % BRANCHING_FACTOR
    return buffer[start : start + n_rows * BRANCHING_FACTOR].reshape(
        n_rows, BRANCHING_FACTOR
    )


def _aligned_copy(rows: np.ndarray) -> np.ndarray:
    return np.positive(rows, out=_empty_rows(len(rows)))


class LanguageModel(NamedTuple):
    """A trained network with its training word counts (``word, n``) and the total and distinct token counts."""

    network: Network
    word_counts: DataFrame
    tokens: int
    distinct: int


def fit_language_model(
    documents: DataFrame,
    frequent_words: int = 1 << 18,
    hash_bits: int = 17,
    n_rounds: int = 3,
) -> LanguageModel:
    """Train a language model for one epoch. Null text is treated as empty, and duplicate rows count each time.

    The documents are split by hash across ``n_rounds`` rounds. In each round, tasks run gradient descent on their
    own shard, and the mean of their weight deltas updates the model (McDonald et al., "Distributed training
    strategies for the structured perceptron", 2010). Sharding and ordering depend only on the data, not on the
    cluster. ``frequent_words`` and ``hash_bits`` bound the broadcast size, to about 20 MB by default.
    """
    word_counts = settle(count_words(documents, F.lit("")).drop("group"), "word-counts")
    n_docs, n_tokens, n_distinct = (
        word_counts.agg(
            F.sum(F.when(F.col("word") == END_TOKEN, F.col("n"))),
            F.sum("n"),
            F.count("*"),
        )
        .fillna(0)
        .first()
    )
    # Exclude words seen only once from the tree, so that the model learns the probability of a rare word.
    eligible_words = word_counts.filter(
        (F.col("n") > 1) & F.octet_length("word").between(1, 64)
    )
    top_words = (
        eligible_words.orderBy(F.desc("n"), "word").limit(frequent_words).toArrow()
    )
    vocab = pa.concat_arrays([pa.array([END_TOKEN]), *top_words["word"].chunks])
    vocab_counts = np.append(n_docs, top_words["n"].to_numpy())
    tree = ClassTree.of(
        np.maximum(np.append(vocab_counts, n_tokens - vocab_counts.sum()), 1)
    )
    network = Network(
        vocab,
        vocab_counts,
        tree,
        np.zeros((1 << hash_bits, BRANCHING_FACTOR), np.float32),
    )

    # Scale both shard count and shard size with the corpus, so neither task time nor weight transfer dominates.
    n_shards = math.ceil(math.sqrt(n_tokens / n_rounds / 250_000))
    hashed_texts = select_sanitized_texts(documents).select(
        "text", F.xxhash64("doc_id", "text").alias("draw")
    )
    for round_idx in range(n_rounds if n_tokens else 0):
        round_texts = hashed_texts.filter(F.pmod("draw", F.lit(n_rounds)) == round_idx)
        shards = round_texts.repartitionById(
            n_shards, F.pmod(F.hash("draw"), F.lit(n_shards))
        ).sortWithinPartitions("draw")
        network = network._replace(
            weights=network.weights + _sum_weight_updates(shards, network) / n_shards
        )
    return LanguageModel(network, word_counts, n_tokens, n_distinct)


def _sum_weight_updates(shards: DataFrame, network: Network) -> np.ndarray:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        local_network = network.for_task()
        slot_counts = np.zeros(len(network.weights), np.float32)
        for chunk in chunk_batches(batches):
            local_network.learn(local_network.tokens(chunk["text"]), slot_counts)
        return local_network.weights - network.weights

    return sum_over_tasks(shards, train_partition, network.weights.shape, np.float32)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, unigram_score, score, perplexity`` for each row.

    Each full text is tokenised into its words plus an end token, so a null or empty text has one token. ``score``
    is their log10 probability under the model, and ``unigram_score`` under a unigram model with add-one smoothing.
    Both treat all unseen words as a single unknown word. ``n_known`` counts the tokens seen in training. Duplicate
    rows and null ids pass through.
    """
    network = model.network

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = network.for_task()
        counts = np.append(network.counts, 0)
        log_counts = np.log10(counts + 1)
        for chunk in chunk_batches(batches):
            tokens = network.tokens(chunk["text"])
            rare_offsets = lengths_to_offsets(
                segment_sums(tokens.words == len(network.frequent), tokens.offsets)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(tokens.offsets),
                    "known": segment_sums((counts > 0)[tokens.words], tokens.offsets),
                    "count_logs": segment_sums(
                        log_counts[tokens.words], tokens.offsets
                    ),
                    "tree_logs": segment_sums(
                        local_network.log10_probabilities(tokens), tokens.offsets
                    ),
                    "rare": pa.ListArray.from_arrays(rare_offsets, tokens.rare),
                }
            )

    schema = "doc_id long, n_tokens long, known long, count_logs double, tree_logs double, rare array<string>"
    scored = select_sanitized_texts(documents).mapInArrow(score_partition, schema)
    scored = settle(
        scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        ),
        "scores",
    )
    rare_stats = scored.select("row", F.explode("rare").alias("word")).join(
        model.word_counts.hint("shuffle_hash"), "word"
    )
    rare_stats = rare_stats.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
    )

    total_mass = model.tokens + model.distinct + 1
    rare_mass = total_mass - int(
        network.counts.sum() + np.count_nonzero(network.counts)
    )
    log_prob = (
        F.col("tree_logs")
        + F.col("rare_logs")
        - F.col("n_rare") * math.log10(rare_mass)
    )
    joined = scored.join(rare_stats, "row", "left").fillna(
        0, ["rare_known", "rare_logs"]
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.col("rare_known")).alias("n_known"),
        (
            F.col("count_logs")
            + F.col("rare_logs")
            - F.col("n_tokens") * math.log10(total_mass)
        ).alias("unigram_score"),
        log_prob.alias("score"),
        F.pow(10.0, -log_prob / F.col("n_tokens")).alias("perplexity"),
    )
