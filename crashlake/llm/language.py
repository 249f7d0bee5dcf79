"""Language identification with unigram models over a fixed, public subword vocabulary.

Each language assigns a probability to every subword piece. The likelihood of a text is the sum, over all
segmentations, of the product of the piece probabilities, computed with the forward algorithm. Pieces never span
whitespace, so the likelihood factorises over words and each distinct word in a batch is scored once. For the same
reason, training needs only per-language word counts (Kudo, "Subword regularization", 2018).
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    iter_chunk_bounds,
    string_bytes,
)
from crashlake.llm.corpus import select_sanitized_texts
from crashlake.llm.words import (
    END_TOKEN,
    count_words,
    index_words,
    apply_text_udf,
    chunk_batches,
)
from crashlake.sources.scratch import settle

UNDETERMINED = "und"
# The model is sent to every task, so its size is capped. With 50,000 pieces this allows over 300 languages.
MAX_MODEL_BYTES = 128 << 20
# Longer words are split into runs of at most this many bytes to bound the steps of the forward algorithm.
RUN_BYTES = 4096
_UNIFORM_SHARE = 1e-3
_LATTICE_CELLS = 1 << 19


class Vocabulary(NamedTuple):
    """A trie of the reversed pieces. Link ``i``, encoded as 256 * parent + byte, leads to node ``i + 1``."""

    size: int
    links: pd.Index
    piece_of_link: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> Vocabulary:
        """Build a vocabulary with piece ids in input order. ``pieces`` must include all 256 single bytes."""
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError(
                "the vocabulary needs every single byte as a piece, or some texts cannot be cut"
            )
        links: dict[int, int] = {}
        terminal_links = []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = links.setdefault(256 * node + byte, len(links) + 1)
            terminal_links.append(node - 1)
        piece_of_link = np.full(len(links), -1, np.int32)
        piece_of_link[terminal_links] = np.arange(len(pieces))
        return cls(len(pieces), pd.Index(list(links), dtype=np.int64), piece_of_link)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a ``tiktoken`` rank file with one base64-encoded piece per line."""
        pieces = (
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
        )
        return cls.of([piece for piece in pieces if piece])


class _Lattice:
    """A segmentation lattice over a batch of byte runs. Nodes are positions and edges are matching pieces.

    Node 0 is the start of every run. The other nodes are sorted by offset within their run, so each step of the
    forward algorithm fills one contiguous range of nodes for all runs at once.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        depth = concat_ranges(np.ones_like(lengths), lengths).astype(np.int16)
        last_byte = np.argsort(depth, kind="stable")
        depth = depth[last_byte]
        node_after = np.empty(len(data), np.int32)
        node_after[last_byte] = np.arange(1, len(data) + 1)

        edges = []
        active = np.arange(len(data), dtype=np.int32)
        state = np.zeros(len(data), np.int64)
        position, remaining = last_byte, depth
        while len(active):
            link = vocabulary.links.get_indexer(256 * state + data[position])
            piece = vocabulary.piece_of_link[link]
            matched = np.flatnonzero((link >= 0) & (piece >= 0))
            edges.append(
                (
                    active[matched] + 1,
                    node_after[position[matched] - 1] * (remaining[matched] > 1),
                    piece[matched],
                )
            )
            keep = np.flatnonzero((link >= 0) & (remaining > 1))
            active = active[keep]
            state = link[keep] + 1
            position = position[keep] - 1
            remaining = remaining[keep] - 1

        target, source, piece = map(np.concatenate, zip(*edges, strict=True))
        order = np.argsort(target, kind="stable")
        self.target = target[order]
        self.source = source[order]
        self.piece = piece[order]
        self.first_edge = lengths_to_offsets(np.bincount(self.target))
        self.steps = list(pairwise((np.cumsum(np.bincount(depth)) + 1).tolist()))
        self.final = node_after[offsets[1:] - 1]
        self.run_of_node = np.concatenate(
            [[0], np.repeat(np.arange(len(lengths)), lengths)[last_byte]]
        )

    def forward(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability, marginalised over all paths that reach it."""
        log_alpha = np.zeros((len(self.run_of_node), *edge_log_probs.shape[1:]))
        for start, stop in self.steps:
            edges = slice(self.first_edge[start], self.first_edge[stop])
            path_log_probs = (
                log_alpha.take(self.source[edges], axis=0) + edge_log_probs[edges]
            )
            log_alpha[start:stop] = np.logaddexp.reduceat(
                path_log_probs, self.first_edge[start:stop] - edges.start
            )
        return log_alpha

    def expected_uses(
        self, edge_log_probs: np.ndarray, run_counts: np.ndarray
    ) -> np.ndarray:
        """Return each edge's expected count under the posterior over segmentations, weighted by ``run_counts``."""
        log_alpha = self.forward(edge_log_probs)
        edge_counts = np.exp(
            log_alpha[self.source] + edge_log_probs - log_alpha[self.target]
        )
        node_counts = np.zeros(len(log_alpha))
        node_counts[self.final] = run_counts
        for start, stop in reversed(self.steps):
            edges = slice(self.first_edge[start], self.first_edge[stop])
            edge_counts[edges] *= node_counts[self.target[edges]]
            np.add.at(node_counts, self.source[edges], edge_counts[edges])
        return edge_counts


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array, chunk_bytes: int
) -> Iterator[tuple[_Lattice, np.ndarray]]:
    """Yield lattices over about ``chunk_bytes`` of lowercased, space-prefixed words, with each run's word index."""
    data, offsets = string_bytes(
        pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " ")
    )
    runs_per_word = -(-np.diff(offsets) // RUN_BYTES)
    run_to_word = np.repeat(np.arange(len(words)), runs_per_word)
    offsets = np.append(
        concat_ranges(offsets[:-1], runs_per_word, RUN_BYTES), len(data)
    )
    for start, stop in iter_chunk_bounds(offsets, chunk_bytes):
        bounds = offsets[start : stop + 1]
        yield _Lattice(
            vocabulary, data[bounds[0] : bounds[-1]], bounds - bounds[0]
        ), run_to_word[start:stop]


class LanguageIdentifier(NamedTuple):
    """A language classifier. ``piece_logs[piece, language]`` and ``prior_logs[language]`` are natural log probabilities."""

    vocabulary: Vocabulary
    languages: list[str]
    prior_logs: np.ndarray
    piece_logs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text under each language, marginalised over all segmentations."""
        words = index_words(texts)
        word_log_probs = np.zeros((len(words.distinct), len(self.languages)))
        for lattice, run_to_word in _build_lattices(
            self.vocabulary, words.distinct, _LATTICE_CELLS // len(self.languages)
        ):
            log_alpha = lattice.forward(self.piece_logs.take(lattice.piece, axis=0))
            np.add.at(word_log_probs, run_to_word, log_alpha[lattice.final])
        return np.stack(
            [
                segment_sums(column[words.index], words.offsets)
                for column in word_log_probs.T
            ],
            axis=1,
        )

    def best(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most probable language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        log_joint = self.log_likelihoods(texts) + self.prior_logs
        relative_probs = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return np.array(self.languages)[
            log_joint.argmax(axis=1)
        ], 1 / relative_probs.sum(axis=1)


def fit_language_identifier(
    documents: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang`` of all rows with a non-null ``lang``. Duplicate rows count each time.

    The texts are scanned once. Expectation-maximisation then runs over the word count table, starting from a
    uniform distribution over segmentations. If no row is labelled, the model has no languages.
    """
    word_counts = settle(count_words(documents, F.col("lang")), "language-words")
    doc_counts = word_counts.where(F.col("word") == END_TOKEN).select("group", "n")
    if 8 * vocabulary.size * doc_counts.count() > MAX_MODEL_BYTES:
        raise ValueError(
            "lang has too many distinct values to be a column of languages"
        )
    docs_per_lang = dict(sorted(doc_counts.collect()))
    priors = np.array(list(docs_per_lang.values()), float)
    model = LanguageIdentifier(
        vocabulary,
        list(docs_per_lang),
        np.log(priors / priors.sum()),
        np.zeros((vocabulary.size, len(docs_per_lang))),
    )
    for _ in range(iterations if docs_per_lang else 0):
        piece_counts = _expected_piece_counts(
            word_counts.where(F.col("word") != END_TOKEN), model
        )
        probs = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
        model = model._replace(
            piece_logs=np.log(
                (1 - _UNIFORM_SHARE) * probs + _UNIFORM_SHARE / vocabulary.size
            )
        )
    return model


def _expected_piece_counts(
    word_counts: DataFrame, model: LanguageIdentifier
) -> np.ndarray:
    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(model.piece_logs.size)
        for batch in batches:
            language_ids = pc.index_in(
                batch["group"], pa.array(model.languages)
            ).to_numpy()
            for lattice, run_to_word in _build_lattices(
                model.vocabulary, batch["word"], _LATTICE_CELLS
            ):
                node_to_language = language_ids[run_to_word][lattice.run_of_node]
                flat_idx = (
                    lattice.piece * len(model.languages)
                    + node_to_language[lattice.target]
                )
                run_counts = batch["n"].to_numpy()[run_to_word]
                np.add.at(
                    piece_counts,
                    flat_idx,
                    lattice.expected_uses(model.piece_logs.take(flat_idx), run_counts),
                )
        nonzero_idx = np.flatnonzero(piece_counts)
        yield pa.record_batch({"cell": nonzero_idx, "uses": piece_counts[nonzero_idx]})

    partial_counts = word_counts.mapInArrow(run_e_step, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros_like(model.piece_logs)
    piece_counts.put(totals["cell"].to_numpy(), totals["uses"].to_numpy())
    return piece_counts


def identify_languages(
    documents: DataFrame, model: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, accepted`` for each row, using only its full text and no shuffle.

    ``score`` is the posterior probability of ``lang_pred``, and a text is accepted if it scores at least
    ``min_score``. Ties go to the language that sorts first. A text that is null or has no letters is labelled
    ``und``, scores 0 and is rejected. A model with no languages labels every text ``und`` and rejects only null
    texts and those without letters. Duplicate rows and null ids pass through.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _chunk_bytes(model)):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **_predict_languages(chunk["text"], model, min_score),
                }
            )

    return select_sanitized_texts(documents).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def filter_by_language(
    documents: DataFrame, model: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts, with all their columns and without a shuffle."""

    def is_accepted(texts: pa.Array) -> pa.Array:
        return pa.array(_predict_languages(texts, model, min_score)["accepted"])

    return documents.where(apply_text_udf(is_accepted, "boolean", _chunk_bytes(model)))


def _chunk_bytes(model: LanguageIdentifier) -> int:
    return (32 << 20) // max(len(model.languages), 4)


def _predict_languages(
    texts: pa.Array, model: LanguageIdentifier, min_score: float
) -> dict[str, np.ndarray]:
    language, score = model.best(texts)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return {
        "lang_pred": np.where(has_letter, language, UNDETERMINED),
        "score": score * has_letter,
        "accepted": has_letter & (score >= (min_score if model.languages else 0)),
    }
