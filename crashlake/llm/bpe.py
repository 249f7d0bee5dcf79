"""Byte-level BPE encoding and decoding, compatible with the ``tokenizers`` library.

Text is pre-tokenized into chunks with the byte-level pattern. Each chunk has a segment tree of (rank, position) over
its adjacent pairs, whose root is the leftmost merge with the lowest rank. A merge updates three leaves, so a chunk of
n bytes takes O(n log n) time at any length. Merges are vectorised across the distinct chunks of a batch.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property, partial
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from crashlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    iter_chunk_bounds,
    string_bytes,
)
from crashlake.llm.corpus import select_sanitized_texts
from crashlake.llm.words import chunk_batches

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
# Contraction suffixes that the byte-level pattern groups with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_GONE = -1
_NO_RANK = (1 << 31) - 1
_POSITION = (1 << 32) - 1
_PORTION_BYTES = 8 << 20
_PORTION_IDS = 1 << 20
_FOREST_LEAVES = 1 << 16
# Below this number of trees, NumPy's per-call overhead outweighs the gain from vectorisation.
_SMALL_FOREST_THRESHOLD = 32


class _SegmentForest:
    """Segment trees over rows of token IDs, each row padded to a power-of-two width with at least one ``_GONE``.

    The active tokens in a row form a circular doubly linked list through ``after`` and ``before``. For the row
    starting at position ``p``, tree node ``i`` is stored at ``tree[2 * p + i]``.
    """

    def __init__(self, tokenizer: Tokenizer, rows: np.ndarray):
        self.tokenizer = tokenizer
        self.width = rows.shape[1]
        positions = np.arange(rows.size).reshape(rows.shape)
        self.ids = rows.ravel()
        self.after = np.roll(positions, -1, axis=1).ravel()
        self.before = np.roll(positions, 1, axis=1).ravel()
        tree = np.empty((len(rows), 2 * self.width), np.int64)
        ranks = tokenizer.ranks(self.ids << 32 | self.ids[self.after])
        tree[:, self.width :] = ranks.reshape(rows.shape) << 32 | positions
        for size in (
            self.width >> level for level in range(1, self.width.bit_length())
        ):
            children = tree[:, 2 * size : 4 * size]
            tree[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
        self.tree = tree.ravel()

    def merge_all(self) -> np.ndarray:
        """Apply merges until none remain, and return the rows with removed tokens marked as ``_GONE``."""
        row_starts = np.arange(0, len(self.ids), self.width)
        merged_ids = self.tokenizer.merged
        if len(row_starts) >= _SMALL_FOREST_THRESHOLD:
            while len(
                row_starts := row_starts[
                    self.tree[2 * row_starts + 1] >> 32 != _NO_RANK
                ]
            ):
                self._merge_best(
                    row_starts, merged_ids, self.tokenizer.ranks, np.minimum
                )
        else:
            arrays = self.ids, self.after, self.before, self.tree, merged_ids
            self.ids, self.after, self.before, self.tree, merged_ids = map(
                memoryview, arrays
            )
            for row_start in row_starts.tolist():
                while self.tree[2 * row_start + 1] >> 32 != _NO_RANK:
                    self._merge_best(row_start, merged_ids, self.tokenizer.rank, min)
        return np.asarray(self.ids).reshape(-1, self.width)

    def _merge_best(
        self,
        row_start: int | np.ndarray,
        merged_ids: np.ndarray,
        rank_fn: Callable,
        min_fn: Callable,
    ) -> None:
        """Apply the merge at the root of one tree, or of many trees at once."""
        ids = self.ids
        after = self.after
        before = self.before
        tree = self.tree
        base = 2 * row_start
        best = tree[base + 1]
        left = best & _POSITION
        right = after[left]
        ids[left], ids[right] = merged_ids[best >> 32], _GONE
        after[left] = after[right]
        before[after[right]] = left
        for position in (before[left], left, right):
            new_rank = (
                _NO_RANK
                if position is right
                else rank_fn(ids[position] << 32 | ids[after[position]])
            )
            value = new_rank << 32 | position
            node = position - row_start + self.width
            for _ in range(self.width.bit_length() - 1):
                slot = base + node
                tree[slot] = value
                value = min_fn(value, tree[slot ^ 1])
                node = node >> 1
            tree[base + 1] = value


class Tokenizer:
    """A byte-level BPE tokenizer. Its memory footprint depends on the tokenizer file, not on the corpus."""

    def __init__(self, config: dict, character_classes: np.ndarray):
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.classes = character_classes
        self.byte_ids = np.array([vocabulary[symbol] for symbol in alphabet])
        self.pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self.merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: content for content, token_id in self.specials.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def ranks(self, pairs: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token ID pair, packed as ``left << 32 | right``."""
        return self.pairs.get_indexer(pairs) & _NO_RANK

    def rank(self, pair: int) -> int:
        """Return the merge rank of a single packed pair."""
        return self._rank_of_pair.get(pair, _NO_RANK)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs, without truncation."""
        data, offsets = string_bytes(texts)
        bounds = self._chunk_bounds(data, offsets)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        ids_by_chunk = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids_by_chunk.offsets.take(np.searchsorted(bounds, offsets)),
            ids_by_chunk.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = string_bytes(
            self.spellings.take(
                flat_ids.clip(-1, len(self.spellings) - 1) % len(self.spellings)
            )
        )
        bounds = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        data, offsets = string_bytes(chunks)
        ids = self.byte_ids[data]
        lengths = np.diff(offsets)
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            bucket = np.flatnonzero(depths == depth)
            group_size = max(_FOREST_LEAVES >> depth, 1)
            for group in np.split(bucket, range(group_size, len(bucket), group_size)):
                token_mask = np.arange(1 << depth) < lengths[group, None]
                positions = concat_ranges(offsets[group], lengths[group])
                rows = np.full(token_mask.shape, _GONE)
                rows[token_mask] = ids[positions]
                ids[positions] = _SegmentForest(self, rows).merge_all()[token_mask]
        for content, token_id in self.specials.items():
            if (chunk_index := chunks.index(content).as_py()) >= 0:
                ids[offsets[chunk_index] : offsets[chunk_index + 1]] = [token_id] + [
                    _GONE
                ] * (len(content) - 1)
        is_active = ids != _GONE
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_active)[offsets], ids[is_active].astype(np.int32)
        )

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
        )
        if not self.specials or not pattern.search(data):
            return []
        return [
            match.span()
            for text_span in pairwise(offsets.tolist())
            for match in pattern.finditer(data, *text_span)
        ]

    def _chunk_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that split text into same-class character runs, contractions and special tokens."""
        byte_classes = self.classes[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_classes[non_ascii] = self.classes.take(code_points, mode="clip")[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        special_spans = self._special_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(special_spans, np.int64)
        ] = True
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

        # Split off a whitespace run's last character: an ASCII space joins the next chunk, any other is its own chunk.
        last_spaces = np.flatnonzero(
            (byte_classes[:-1] == _SPACE)
            & (byte_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
        for _ in range(2):
            last_spaces -= data[last_spaces] & 0xC0 == 0x80
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, start=1):
                matches = matches[~is_hard_boundary[matches + step]]
                matches = matches[data[matches + step] == byte]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible characters map to themselves, all others to U+0100 onwards."""
    spare_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(spare_code_points)
        )
        for byte in range(256)
    ]


@cache
def _character_classes() -> np.ndarray:
    """Build a character class lookup table for the first four Unicode planes. Higher code points use the last entry.

    Regex engines support different Unicode versions, so this uses the one in ``tokenizers``, which defines the format.
    """
    characters = "".join(
        "?" if 0xD800 <= code_point < 0xE000 else chr(code_point)
        for code_point in range(0x40000)
    )
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes


def read_tokenizer(path: str) -> Tokenizer:
    """Load a plain byte-level BPE ``tokenizer.json``, ignoring its truncation and padding settings."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return Tokenizer(config, _character_classes())


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, _PORTION_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": tokenizer.encode(batch["text"])}
        )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in iter_chunk_bounds(
            batch["ids"].offsets.to_numpy(), _PORTION_IDS
        ):
            yield batch[start:end].append_column(
                "text", tokenizer.decode(batch["ids"][start:end])
            )


def encode(documents_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize every row without truncation or a shuffle, returning ``doc_id`` and the token ``ids``.

    Null and empty texts yield no IDs. Merges of equal rank are applied leftmost first. Special tokens are never added,
    but any that appear literally in the text map to their IDs. Duplicate rows and null ``doc_id`` values pass through.
    """
    return select_sanitized_texts(documents_df).mapInArrow(
        partial(_encode_batches, tokenizer=tokenizer), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode every row, including special tokens, returning ``doc_id``, ``ids`` and ``text``.

    A null list is treated as empty, null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, tokenizer=tokenizer), f"{_ENCODED_SCHEMA}, text string"
    )


def round_trip(documents_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, adding SHA-256 checksums of the IDs (as little-endian uint32) and decoded text.

    A single pass needs one Python worker per task; chaining ``encode`` and ``decode`` needs memory for several.
    """

    def encode_with_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _decode_batches(_encode_batches(batches, tokenizer), tokenizer):
            id_checksums = [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch["ids"]
            ]
            text_checksums = [
                sha256(text.as_buffer()).hexdigest() for text in batch["text"]
            ]
            encoded_batch = batch.drop_columns("text")
            yield encoded_batch.append_column("ids_sha256", id_checksums).append_column(
                "decoded_sha256", text_checksums
            )

    return select_sanitized_texts(documents_df).mapInArrow(
        encode_with_checksums,
        f"{_ENCODED_SCHEMA}, ids_sha256 string, decoded_sha256 string",
    )
