"""Word tokenization of full texts: split on ASCII whitespace and lowercase A-Z."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.arrays import lengths_to_offsets, iter_chunk_bounds, string_bytes
from crashlake.llm.corpus import sanitized_text, select_sanitized_texts

CHUNK_BYTES = 8 << 20
# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""


class IndexedWords(NamedTuple):
    """Dictionary-encoded words. Text ``t`` consists of ``distinct[index[offsets[t]:offsets[t + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` of ``text``, to bound task memory."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            string_bytes(batch["text"])[1], chunk_bytes
        ):
            yield batch[start:end]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the full sanitized texts as an Arrow UDF, in chunks of about ``chunk_bytes``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[start:end])
                for start, end in iter_chunk_bounds(string_bytes(texts)[1], chunk_bytes)
            ]
        )

    return F.arrow_udf(apply, return_type)(sanitized_text())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return a flat array of words and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    )
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def index_words(texts: pa.Array) -> IndexedWords:
    """Tokenize texts and dictionary-encode the words, so each distinct word is processed only once."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return IndexedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def count_words(documents: DataFrame, group_col: Column) -> DataFrame:
    """Return full-text word counts (``group, word, n``) per non-null group. The ``END_TOKEN`` row counts the texts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, 2 * CHUNK_BYTES):
            for group_key in chunk["group"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["group"], group_key))
                words, counts = split_words(texts)[0].value_counts().flatten()
                yield pa.record_batch(
                    {
                        "group": pa.repeat(group_key, len(words) + 1),
                        "word": pa.concat_arrays(
                            [words, pa.array([END_TOKEN], words.type)]
                        ),
                        "n": np.append(counts.to_numpy(), len(texts)),
                    }
                )

    texts_df = (
        select_sanitized_texts(documents, group_col.cast("string").alias("group"))
        .dropna(subset="group")
        .drop("doc_id")
    )
    partial_counts = texts_df.mapInArrow(
        count_partition, "`group` string, word string, n long"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("n").alias("n"))
