"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Documents with the same word sequence are deduplicated to one representative. Representatives are shuffled on their
MinHash LSH band hashes (Broder, 1997; Leskovec et al., "Mining of massive datasets", chapter 3), and those that
share a bucket are verified on their full n-gram sets, so there are no false positives.

Candidate pairs are never materialized as rows. A large bucket is split into blocks, and a task compares a pair of
blocks (a tile) with a matrix product. Each pair is assigned to the first band in which it collides, so it is
verified once, and a text is shuffled only to the tiles in which it has such a pair.

Tiling alone is quadratic for a large cluster of near-duplicates, so each text in an oversized bucket is first
verified against one central text, its pivot. Texts close to a pivot form a core, whose internal pairs need no tile:
by the triangle inequality, two texts within half the maximum Jaccard distance of the pivot match each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.arrays import (
    hash_strings,
    mix_bits,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from crashlake.llm.components import find_connected_components
from crashlake.llm.corpus import select_sanitized_texts
from crashlake.llm.words import index_words, chunk_batches, split_words
from crashlake.operators.joins import lookup_join
from crashlake.sources.scratch import settle

_TILE_KEY = ("band", "bucket", "low", "high")
_DOCUMENT_KEY = ["doc_id", "version"]
_ROUNDING_TOLERANCE = 1e-12
_SIGNATURE_CHUNK_BYTES = 1 << 19
_MATRIX_CELLS = 1 << 22
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts with a Jaccard similarity of at least ``threshold`` on n-grams of ``words`` words.

    ``recall`` is the target probability of finding a pair exactly at the threshold. A block holds about
    ``block_texts`` texts or ``block_bytes`` bytes; these two settings affect performance, not recall.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = 42
    block_texts: int = 512
    block_bytes: int = 4 << 20

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that reaches the target recall within ``max_hashes``."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


class _VerifiedPairs(NamedTuple):
    """The verified pairs of a tile, as indices into its members, which are sorted by id."""

    ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


class JaccardJoin:
    """A similarity self-join of ``documents`` on their full text.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than n words forms a single n-gram.
    A null or blank text has no n-grams and matches nothing. The threshold is inclusive. Rows are deduplicated on
    ``doc_id``, keeping the text with the smallest hash, and rows with a null id are dropped.
    """

    def __init__(
        self, documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
    ):
        self._similarity = config
        texts = (
            select_sanitized_texts(documents)
            .dropna(subset="doc_id")
            .withColumn("version", F.xxhash64("text"))
        )
        signatures = _compute_signatures(texts, config).groupBy("doc_id")
        signatures = signatures.agg(
            F.min(F.struct("version", "digest", "bytes", "bands")).alias("text")
        )
        self._documents = settle(signatures.select("doc_id", "text.*"), "signatures")
        distinct_texts = self._documents.dropna(subset="digest").groupBy("digest")
        distinct_texts = distinct_texts.agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "version", "bytes", "bands")).alias("first"),
        )
        self._representatives = settle(
            distinct_texts.select("digest", "copies", "first.*"), "representatives"
        )
        self._entries = _find_band_collisions(self._representatives)
        self._crowded = self._entries.filter(
            self._blocks(F.col("size"), F.col("volume")) > 1
        )
        candidates = self._entries.select(_DOCUMENT_KEY).distinct().hint("shuffle_hash")
        self._texts = settle(
            texts.join(candidates, _DOCUMENT_KEY, "left_semi"), "candidate-texts"
        )

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the smallest id with the same word sequence."""
        representatives = self._representatives.select(
            "digest", F.col("doc_id").alias("representative")
        )
        members = lookup_join(
            self._documents.select("doc_id", "digest"), representatives, ["digest"]
        )
        return members.select(
            "doc_id", F.coalesce("representative", "doc_id").alias("representative")
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id, right_id, jaccard`` once per matching pair of representatives, smaller id on the left."""

        def to_columns(links: _VerifiedPairs) -> dict[str, np.ndarray]:
            return {
                "left_id": links.ids[links.left],
                "right_id": links.ids[links.right],
                "jaccard": links.jaccard,
            }

        singleton_cores = self._representatives.withColumn("core", F.col("doc_id"))
        return self._verified(
            singleton_cores, to_columns, "left_id long, right_id long, jaccard double"
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id, class_id, n_links, kept`` for every document.

        A class is a connected component of the similarity graph, identified by its smallest id, the kept document.
        ``n_links`` counts the other documents that match this one, including exact duplicates.
        """
        texts = self.cores((1 + self._similarity.threshold) / 2 + _ROUNDING_TOLERANCE)
        matches = self._linked(texts)
        inter_core_counts = matches.groupBy("doc_id").agg(
            F.sum("links").alias("outside")
        )
        intra_core_counts = texts.groupBy("core").agg(
            (F.sum("copies") - 1).alias("inside")
        )
        with_counts = lookup_join(
            _with_roots(texts, matches).join(inter_core_counts, "doc_id", "left"),
            intra_core_counts,
            ["core"],
        )
        link_count = F.col("inside") + F.coalesce("outside", F.lit(0))
        return self._of_documents(
            with_counts.withColumn("n_links", link_count), "n_links"
        ).fillna({"n_links": 0})

    def groups(self) -> DataFrame:
        """Return ``classes`` without ``n_links``. This is cheaper, as a core can include every match of its pivot."""
        texts = self.cores(self._similarity.threshold)
        return self._of_documents(_with_roots(texts, self._linked(texts)))

    def cores(self, min_similarity: float) -> DataFrame:
        """Assign each representative a ``core``: its pivot's id if the pair reaches ``min_similarity``, else its own."""
        ngram_size = self._similarity.words

        def filter_by_similarity(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = [
                    _jaccard(_count_shared_ngrams(pair.values, ngram_size), 0, 1)
                    for pair in batch["pair"]
                ]
                yield batch.drop_columns("pair").filter(
                    np.array(scores) >= min_similarity
                )

        assignments = settle(_select_pivots(self._crowded), "pivots").hint(
            "shuffle_hash"
        )
        pivots = assignments.select("pivot.*").distinct().hint("shuffle_hash")
        pivots = (
            self._texts.join(pivots, _DOCUMENT_KEY)
            .groupBy(F.col("doc_id").alias("core"))
            .agg(F.min("text").alias("hub"))
        )
        members = self._texts.join(assignments, _DOCUMENT_KEY).select(
            "doc_id", F.col("pivot.doc_id").alias("core"), "text"
        )
        pairs = lookup_join(members, pivots.hint("merge"), ["core"], "inner")
        pairs = pairs.select("doc_id", "core", F.array("text", "hub").alias("pair"))
        cores = settle(
            pairs.mapInArrow(filter_by_similarity, "doc_id long, core long").distinct(),
            "cores",
        )
        texts = self._representatives.join(cores.hint("shuffle_hash"), "doc_id", "left")
        return texts.withColumn("core", F.coalesce("core", "doc_id"))

    def seats(self, texts: DataFrame) -> DataFrame:
        """Assign ``texts``, the output of ``cores``, to tiles, returning one row per text and tile.

        A bucket's last blocks are reserved for its largest core and are never paired with each other. ``earlier``
        holds a text's core and preceding band hashes: a pair that matches on any of them is already covered.
        """
        core_sizes = (
            self._crowded.join(texts.select("doc_id", "core"), "doc_id")
            .groupBy("bucket", "core")
            .agg(*_bucket_size_aggregates())
        )
        largest_cores = core_sizes.groupBy("bucket").agg(
            F.max(F.struct("size", "volume", "core")).alias("main")
        )
        entries = lookup_join(self._entries, largest_cores, ["bucket"]).join(
            texts.drop("bytes", "version"), "doc_id"
        )

        core_size, core_bytes = (
            F.coalesce(F.col("main")[name], F.lit(0)) for name in ("size", "volume")
        )
        core_blocks = self._blocks(core_size, core_bytes)
        non_core_blocks = self._blocks(
            F.col("size") - core_size, F.col("volume") - core_bytes
        )
        in_largest_core = F.col("core") == F.col("main.core")
        salt = F.hash("doc_id")
        block = F.when(
            in_largest_core, non_core_blocks + F.pmod(salt, core_blocks)
        ).otherwise(F.pmod(salt, non_core_blocks))
        entries = entries.withColumns(
            {
                "block": block,
                "partners": F.when(in_largest_core, non_core_blocks).otherwise(
                    non_core_blocks + core_blocks
                ),
            }
        )
        other_block = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
        entries = entries.filter(F.col("partners") > 0).withColumn("other", other_block)
        return entries.select(
            "band",
            "bucket",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            *_DOCUMENT_KEY,
            "copies",
            "block",
            F.concat(F.array("core"), F.slice("bands", 1, F.col("band"))).alias(
                "earlier"
            ),
        )

    def _blocks(self, num_texts: Column, num_bytes: Column) -> Column:
        required_blocks = F.greatest(
            num_texts / self._similarity.block_texts,
            num_bytes / self._similarity.block_bytes,
        )
        return F.ceil(required_blocks).cast("int")

    def _of_documents(self, texts: DataFrame, *extra_columns: str) -> DataFrame:
        """Propagate each representative's ``root`` (as ``class_id``) and extra columns to all of its documents."""
        joined = lookup_join(
            self._documents.select("doc_id", "digest"),
            texts.select("digest", "root", *extra_columns),
            ["digest"],
        )
        class_id = F.coalesce("root", "doc_id")
        return joined.select(
            "doc_id",
            class_id.alias("class_id"),
            *extra_columns,
            (class_id == F.col("doc_id")).alias("kept"),
        )

    def _linked(self, texts: DataFrame) -> DataFrame:
        return settle(
            self._verified(
                texts, _summarize_pairs, "doc_id long, root long, links long"
            ),
            "verified",
        )

    def _verified(
        self,
        texts: DataFrame,
        to_columns: Callable[[_VerifiedPairs], dict[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Verify each tile's candidate pairs and convert the matches to output columns with ``to_columns``."""
        config = self._similarity
        assignments = self.seats(texts)
        assignment_columns = assignments.columns

        def prune_assignments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                members, tiles = _unpack_tiles(batch)
                has_candidate = np.concatenate(
                    [
                        pair_mask.any(axis=0) | pair_mask.any(axis=1)
                        for _, pair_mask in tiles
                    ]
                )
                yield members.select(assignment_columns).filter(has_candidate)

        def verify_batch(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
            members, tiles = _unpack_tiles(batch)
            ids = members["doc_id"].to_numpy()
            copies = members["copies"].to_numpy()
            for tile_slice, pair_mask in tiles:
                left, right = np.nonzero(pair_mask)
                jaccard = _jaccard(
                    _count_shared_ngrams(members["text"][tile_slice], config.words),
                    left,
                    right,
                )
                is_match = jaccard >= config.threshold
                yield to_columns(
                    _VerifiedPairs(
                        ids[tile_slice],
                        copies[tile_slice],
                        left[is_match],
                        right[is_match],
                        jaccard[is_match],
                    )
                )

        def verify_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _coalesce_batches(
                result for batch in batches for result in verify_batch(batch)
            )

        pruned_assignments = settle(
            _build_tiles(assignments).mapInArrow(
                prune_assignments, assignments.schema.toNullable()
            ),
            "seats",
        )
        with_texts = self._texts.join(
            pruned_assignments.hint("shuffle_hash"), _DOCUMENT_KEY
        )
        return _build_tiles(with_texts).mapInArrow(verify_partition, schema)


def _bucket_size_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("size"), F.sum("bytes").alias("volume")


def _find_band_collisions(representatives: DataFrame) -> DataFrame:
    """Return one row per text and shared bucket, with the bucket's text count (``size``) and bytes (``volume``)."""
    entries = representatives.select(
        *_DOCUMENT_KEY, "bytes", F.posexplode("bands").alias("band", "bucket")
    )
    shared_buckets = settle(
        entries.groupBy("bucket")
        .agg(*_bucket_size_aggregates())
        .filter(F.col("size") > 1),
        "shared-bands",
    )
    return settle(
        entries.join(shared_buckets.hint("shuffle_hash"), "bucket"), "band-entries"
    )


def _select_pivots(entries: DataFrame) -> DataFrame:
    """Select each text's ``pivot``, the text in its buckets with the most collisions, omitting self-assignments."""
    weights = entries.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    bucket_pivots = (
        entries.join(weights, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", *_DOCUMENT_KEY)).alias("pivot"))
    )
    assignments = (
        lookup_join(entries, bucket_pivots, ["bucket"])
        .groupBy(_DOCUMENT_KEY)
        .agg(F.max("pivot").dropFields("weight").alias("pivot"))
    )
    return assignments.filter(F.col("doc_id") != F.col("pivot.doc_id"))


def _with_roots(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``root``, the smallest id connected to each text through core membership and verified matches."""
    roots = find_connected_components(
        matches.select("doc_id", "root").union(texts.select("doc_id", "core"))
    )
    joined = texts.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _build_ngrams(
    values: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of ``values``, one per row, and the n-gram count per text. Short texts are zero-padded."""
    lengths = np.diff(offsets)
    padding = np.maximum(ngram_size - lengths, 0)
    padded = np.insert(values, np.repeat(offsets[1:], padding), 0)
    counts = np.where(lengths > 0, lengths + padding - ngram_size + 1, 0)
    return (
        sliding_window_view(padded, ngram_size)[
            concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
        ],
        counts,
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's MinHash band hashes and a digest of its words (null if it has none)."""
    bands, rows = config.banding()
    odd_multipliers = (
        np.random.default_rng(config.seed).integers(
            1 << 64, size=(3, bands * rows), dtype=np.uint64
        )
        | 1
    )
    permutations = odd_multipliers[0].astype(np.uint32)
    row_weights = odd_multipliers[1].reshape(bands, rows, 1)
    word_weights = odd_multipliers[2, 0] ** np.arange(
        1, config.words + 1, dtype=np.uint64
    )

    def compute_minhash(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _SIGNATURE_CHUNK_BYTES):
            words, offsets = split_words(chunk["text"])
            ngrams, counts = _build_ngrams(hash_strings(words), offsets, config.words)
            hashes, has_ngrams = (mix_bits(ngrams @ word_weights) >> 32).astype(
                np.uint32
            ), counts > 0
            starts = lengths_to_offsets(counts)[:-1][has_ngrams]
            minhashes = np.zeros((len(permutations), len(chunk)), np.uint64)
            minhashes[:, has_ngrams] = [
                np.minimum.reduceat(hashes * permutation, starts)
                for permutation in permutations
            ]
            buckets = (
                mix_bits((minhashes.reshape(bands, rows, -1) * row_weights).sum(axis=1))
                .T.ravel()
                .view(np.int64)
            )
            normalized = pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "version": chunk["version"],
                    "digest": pa.array(
                        [
                            hashlib.sha256(text.as_buffer()).digest()
                            for text in normalized
                        ],
                        mask=~has_ngrams,
                    ),
                    "bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "bands": pa.ListArray.from_arrays(
                        np.arange(len(chunk) + 1) * bands, buckets
                    ),
                }
            )

    return texts.mapInArrow(
        compute_minhash,
        "doc_id long, version long, digest binary, bytes long, bands array<long>",
    )


def _build_tiles(assignments: DataFrame) -> DataFrame:
    """Group assignments into one row per tile, with its members (at most two blocks) sorted by id."""
    member = F.struct(
        "doc_id",
        *(name for name in assignments.columns if name not in (*_TILE_KEY, "doc_id")),
    )
    return (
        assignments.repartition(*_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .agg(F.sort_array(F.collect_set(member)).alias("members"))
    )


def _unpack_tiles(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, Iterator[tuple[slice, np.ndarray]]]:
    """Return the flattened tile members, plus each tile's row slice and upper-triangular mask of pairs to verify."""
    members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
    for name in _TILE_KEY:
        members = members.append_column(
            name, batch[name].take(batch["members"].value_parent_indices())
        )
    blocks = members["block"].to_numpy()
    earlier_hashes = members["earlier"].flatten().to_numpy()
    earlier_offsets = lengths_to_offsets(members["band"].to_numpy() + 1)
    bounds = pairwise(
        lengths_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
    )

    def build_pair_mask(start: int, end: int, is_diagonal: bool) -> np.ndarray:
        hashes = (
            earlier_hashes[earlier_offsets[start] : earlier_offsets[end]]
            .reshape(end - start, -1)
            .T.copy()
        )
        indices = np.arange(end - start)
        is_new_pair = (indices[:, None] < indices) & (
            hashes[:, :, None] != hashes[:, None, :]
        ).all(axis=0)
        return (
            is_new_pair
            if is_diagonal
            else is_new_pair & (blocks[start:end, None] != blocks[start:end])
        )

    tiles = zip(bounds, pc.equal(batch["low"], batch["high"]).to_pylist(), strict=True)
    return members, (
        (slice(start, end), build_pair_mask(start, end, is_diagonal))
        for (start, end), is_diagonal in tiles
    )


def _count_shared_ngrams(texts: pa.Array, ngram_size: int) -> np.ndarray:
    """Return the matrix of exact pairwise n-gram set intersection sizes, with each text's set size on the diagonal."""
    words = index_words(texts)
    ngrams, counts = _build_ngrams(words.index + 1, words.offsets, ngram_size)
    ngram_bytes = pa.Array.from_buffers(
        pa.binary(ngrams.itemsize * ngram_size),
        len(ngrams),
        [None, pa.py_buffer(ngrams)],
    )
    codes = ngram_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    ngram_ids, text_indices = np.divmod(
        sorted_distinct(codes * len(texts) + np.repeat(np.arange(len(texts)), counts)),
        len(texts),
    )
    set_sizes = np.bincount(text_indices)
    is_shared = np.bincount(ngram_ids) > 1
    column_indices = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_indices = text_indices[is_shared[ngram_ids]]

    intersections = np.zeros((len(texts), len(texts)))
    num_columns = is_shared.sum()
    chunk_width = math.ceil(_MATRIX_CELLS / len(texts))
    for start in range(0, num_columns, chunk_width):
        chunk_slice = slice(
            *np.searchsorted(column_indices, [start, start + chunk_width])
        )
        incidence = np.zeros(
            (len(texts), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[text_indices[chunk_slice], column_indices[chunk_slice] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections


def _jaccard(
    intersections: np.ndarray, left: np.ndarray | int, right: np.ndarray | int
) -> np.ndarray:
    return intersections[left, right] / (
        intersections[left, left]
        + intersections[right, right]
        - intersections[left, right]
    )


def _summarize_pairs(links: _VerifiedPairs) -> dict[str, np.ndarray]:
    """Return the smallest connected id and the number of matching documents for each matched member of a tile."""
    source = np.append(links.left, links.right)
    target = np.append(links.right, links.left)
    root = np.arange(len(links.ids))
    while (root[source] != root[target]).any():
        np.minimum.at(root, source, root[target])
        root = root[root]
    counts = np.bincount(source, links.copies[target], len(root)).astype(np.int64)
    has_match = counts > 0
    return {
        "doc_id": links.ids[has_match],
        "root": links.ids[root[has_match]],
        "links": counts[has_match],
    }


def _coalesce_batches(
    chunks: Iterable[dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Combine small column chunks into larger record batches to reduce transfer overhead."""
    buffer: list[dict[str, np.ndarray]] = []
    buffered_rows = 0

    def flush() -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: np.concatenate([chunk[name] for chunk in buffer])
                for name in buffer[0]
            }
        )

    for chunk in chunks:
        buffer.append(chunk)
        buffered_rows += max(map(len, chunk.values())) + 1
        if buffered_rows >= _ROWS_PER_BATCH:
            yield flush()
            buffer, buffered_rows = [], 0
    if buffer:
        yield flush()
