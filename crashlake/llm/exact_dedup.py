"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

A directory maps the leading bits of a text's hash key to a bucket. A bucket over capacity is split in two, doubling
the directory if its local depth equals the global depth. Each bucket, and so each key range, is processed by one
task, which resolves hash collisions by chaining and byte comparison: equal keys alone never imply equal texts.

Splitting cannot fix skew caused by duplicates of a single text. Duplicates are combined map-side, and a bucket that
is still too large is salted across overflow pages, which are deduplicated independently and then merged.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from crashlake.llm.arrays import mix_bits, lengths_to_offsets
from crashlake.llm.corpus import select_sanitized_texts
from crashlake.sources.literal import create_local_df
from crashlake.sources.scratch import (
    eager_shuffle_cleanup,
    create_scratch_folder,
    settle,
)

KEY_BITS = 63
# The directory is sent to every task. This depth caps it at 64 MB, enough for 500 TB at the default bucket size.
MAX_DEPTH = 24
BUCKET_BYTES = 32 << 20
_ENTRY_BYTES, _MEMBER_BYTES = 300, 40
_ROWS_PER_BATCH = 1000

_ENTRY_SCHEMA = (
    "key long, text binary, keep_id long, group_size long, members array<long>"
)
_PAGE_SCHEMA = f"{_ENTRY_SCHEMA}, text_sha256 string, overflow int"
_BUCKET_SCHEMA = "prefix long, depth int, pages int"


@dataclass(slots=True)
class _Entry:
    """A distinct text and its duplicate group. The member corresponding to ``keep_id`` comes first."""

    key: int
    text: bytes | None
    keep_id: int | None
    group_size: int
    members: list[int | None]

    def absorb(self, other: _Entry) -> None:
        offset = len(self.members)
        self.members += other.members
        self.group_size += other.group_size
        if other.keep_id is not None and (
            self.keep_id is None or other.keep_id > self.keep_id
        ):
            self.keep_id = other.keep_id
            self.members[0], self.members[offset] = (
                self.members[offset],
                self.members[0],
            )


def _merge_duplicates(entries: Iterable[_Entry]) -> list[_Entry]:
    """Merge entries with identical text and return them sorted by key."""
    chains: dict[int, list[_Entry]] = {}
    for entry in entries:
        chain = chains.setdefault(entry.key, [])
        for existing in chain:
            if existing.text == entry.text:
                existing.absorb(entry)
                break
        else:
            chain.append(entry)
    return [entry for key in sorted(chains) for entry in chains[key]]


def _read_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[_Entry]:
    for batch in batches:
        yield from map(_Entry, *(batch[name].to_pylist() for name in _Entry.__slots__))


def _entries_to_batch(entries: list[_Entry], **more: pa.Array) -> pa.RecordBatch:
    types = pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64())
    columns = {
        name: pa.array([getattr(entry, name) for entry in entries], dtype)
        for name, dtype in zip(_Entry.__slots__, types, strict=True)
    }
    return pa.record_batch(columns | more)


def _build_local_entries(batch: pa.RecordBatch, key_bits: int) -> list[_Entry]:
    texts = pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist()
    return _merge_duplicates(
        _Entry(
            xxh3_64_intdigest(text) >> (64 - key_bits) << (KEY_BITS - key_bits),
            text,
            doc_id,
            1,
            [doc_id],
        )
        for doc_id, text in zip(batch["doc_id"].to_pylist(), texts, strict=True)
    )


class Directory(NamedTuple):
    """Hash directory: ``slots`` maps key prefixes to buckets; ``buckets`` holds their prefix, depth and page count."""

    slots: np.ndarray
    buckets: np.ndarray

    @classmethod
    def grow(
        cls, distinct_bytes: np.ndarray, total_bytes: np.ndarray, capacity: int
    ) -> Directory:
        """Build a directory by splitting buckets over ``capacity``, given byte counts per maximum-depth key prefix."""
        max_depth = len(distinct_bytes).bit_length() - 1
        cumulative = np.stack(
            [lengths_to_offsets(distinct_bytes), lengths_to_offsets(total_bytes)],
            axis=1,
        )
        slots = np.zeros(1, np.int32)
        buckets = [(0, 0, 1)]
        pending = [0]
        while pending:
            bucket_id = pending.pop()
            prefix, depth, _ = buckets[bucket_id]
            distinct_size, total_size = (
                cumulative[(prefix + 1) << (max_depth - depth)]
                - cumulative[prefix << (max_depth - depth)]
            )
            if distinct_size <= capacity or depth == max_depth:
                buckets[bucket_id] = (
                    prefix,
                    depth,
                    1 + (total_size - distinct_size) // capacity,
                )
                continue
            if len(slots) == 1 << depth:
                slots = np.repeat(slots, 2)
            half_width = len(slots) >> (depth + 1)
            slots[(2 * prefix + 1) * half_width : (2 * prefix + 2) * half_width] = len(
                buckets
            )
            pending += [bucket_id, len(buckets)]
            buckets[bucket_id] = 2 * prefix, depth + 1, 1
            buckets.append((2 * prefix + 1, depth + 1, 1))
        return cls(slots, np.array(buckets, np.int32))

    @property
    def pages(self) -> np.ndarray:
        """The page count of each bucket. A count above one indicates overflow."""
        return self.buckets[:, 2]

    def bucket_of(self, entries: Iterable[_Entry]) -> np.ndarray:
        """Return the bucket id for each entry's key."""
        keys = np.array([entry.key for entry in entries], np.int64)
        return self.slots[keys >> (KEY_BITS + 1 - len(self.slots).bit_length())]


def _plan_directory(texts: DataFrame, bucket_bytes: int, key_bits: int) -> Directory:
    """Plan the directory from estimated key range sizes. Only a histogram with a few bins per bucket is collected."""

    def estimate_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _build_local_entries(batch, key_bits)
            columns = np.array(
                [(e.key, len(e.text) + _ENTRY_BYTES, e.group_size) for e in entries],
                np.int64,
            )
            yield pa.record_batch(
                list(columns.reshape(-1, 3).T), ["key", "bytes", "members"]
            )

    entry_sizes = texts.mapInArrow(estimate_sizes, "key long, bytes long, members long")
    total_bytes = (
        F.sum(F.col("bytes") + _MEMBER_BYTES * F.col("members")) - _MEMBER_BYTES
    )
    key_sizes = settle(
        entry_sizes.groupBy("key").agg(
            F.max("bytes").alias("once"), total_bytes.alias("total")
        ),
        "key-loads",
    )
    min_buckets = math.ceil(
        (key_sizes.agg(F.sum("once")).first()[0] or 0) / bucket_bytes
    )
    max_depth = min(min_buckets.bit_length() + 2, key_bits, MAX_DEPTH)
    bins = (
        key_sizes.groupBy(F.shiftright("key", KEY_BITS - max_depth))
        .sum("once", "total")
        .toArrow()
    )
    histogram = np.zeros((2, 1 << max_depth), np.int64)
    histogram[:, bins[0].to_numpy()] = bins[1].to_numpy(), bins[2].to_numpy()
    return Directory.grow(*histogram, bucket_bytes)


class HashIndex:
    """A hash index under ``path``: bucket metadata and one file per page with each distinct text's digest and members."""

    def __init__(self, spark: SparkSession, path: str):
        self.buckets = spark.read.schema(_BUCKET_SCHEMA).parquet(f"{path}/buckets")
        self.pages = spark.read.schema(f"{_PAGE_SCHEMA}, address long").parquet(
            f"{path}/pages"
        )

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> HashIndex:
        """Index all documents in a new folder. Each task holds about ``bucket_bytes`` of text in memory."""
        spark = documents.sparkSession
        texts = select_sanitized_texts(documents)
        directory = _plan_directory(texts, bucket_bytes, key_bits)

        def assign_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            page_offsets = lengths_to_offsets(directory.pages)
            for batch in batches:
                for entries in batched(
                    _build_local_entries(batch, key_bits), _ROWS_PER_BATCH
                ):
                    bucket_ids = directory.bucket_of(entries)
                    salt = (
                        mix_bits(
                            np.array(
                                [entry.keep_id or 0 for entry in entries], np.int64
                            ).view(np.uint64)
                        )
                        >> 1
                    )
                    page_ids = (
                        page_offsets[bucket_ids]
                        + salt.view(np.int64) % directory.pages[bucket_ids]
                    )
                    yield _entries_to_batch(
                        entries, page=pa.array(page_ids, pa.int32())
                    )

        def deduplicate_page(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            overflow_ids = np.cumsum(directory.pages > 1, dtype=np.int32) - 1
            for entries in batched(
                _merge_duplicates(_read_entries(batches)), _ROWS_PER_BATCH
            ):
                digests = pa.array(
                    [hashlib.sha256(entry.text).hexdigest() for entry in entries]
                )
                bucket_ids = directory.bucket_of(entries)
                is_single_page = directory.pages[bucket_ids] == 1
                # Only overflow pages store their texts, which are still needed to deduplicate across pages.
                for index in np.flatnonzero(is_single_page):
                    entries[index].text = None
                yield _entries_to_batch(
                    entries,
                    text_sha256=digests,
                    overflow=pa.array(overflow_ids[bucket_ids], mask=is_single_page),
                )

        partitioned = texts.mapInArrow(
            assign_pages, f"{_ENTRY_SCHEMA}, page int"
        ).repartitionById(int(directory.pages.sum()), "page")
        pages = partitioned.mapInArrow(deduplicate_page, _PAGE_SCHEMA).withColumn(
            "address", F.monotonically_increasing_id()
        )
        with eager_shuffle_cleanup(spark):
            pages.write.parquet(f"{path}/pages")
        create_local_df(spark, directory.buckets.tolist(), _BUCKET_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/buckets")
        return cls(spark, path)

    def copies(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every indexed row."""
        groups = self.pages.filter(F.col("overflow").isNull())
        groups = groups.select(
            "members",
            "text_sha256",
            "keep_id",
            "group_size",
            F.lit(0).alias("page_rank"),
        )
        if num_overflow_buckets := self.buckets.filter(F.col("pages") > 1).count():
            groups = groups.unionByName(self._merged_overflow(num_overflow_buckets))
        rows = groups.select("*", F.posexplode("members").alias("rank", "doc_id"))
        is_kept = (F.col("page_rank") == 0) & (F.col("rank") == 0)
        return rows.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def _merged_overflow(self, num_buckets: int) -> DataFrame:
        """Merge the pages of each overflowing bucket. During the merge, ``members`` holds page row addresses."""

        def merge_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                _entries_to_batch,
                batched(_merge_duplicates(_read_entries(batches)), _ROWS_PER_BATCH),
            )

        pages = self.pages.filter(F.col("overflow").isNotNull())
        partitioned = pages.withColumn("members", F.array("address")).repartitionById(
            num_buckets, "overflow"
        )
        merged = partitioned.mapInArrow(merge_pages, _ENTRY_SCHEMA)
        group_assignments = merged.select(
            "keep_id",
            "group_size",
            F.posexplode("members").alias("page_rank", "address"),
        )
        return (
            pages.select("address", "members", "text_sha256")
            .join(group_assignments, "address")
            .drop("address")
        )


def find_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row, using an index in shared storage.

    Full texts of any length are compared byte for byte after lower-casing A-Z; null is treated as empty. Exactly one
    row per group is marked as kept: the one with the largest ``doc_id``, with nulls ordered lowest. Fully identical
    rows count as ordinary duplicates.
    """
    path = create_scratch_folder(documents.sparkSession, "hash-index")
    return HashIndex.build(documents, path, bucket_bytes, key_bits).copies()
