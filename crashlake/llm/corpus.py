"""Corpus table schemas and helpers shared across operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.sources.scratch import settle

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a public tokenizer's file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_sanitized_texts(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select ``doc_id``, ``sanitized_text`` aliased as ``text``, and any extra columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_columns,
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping the row with the smallest text hash and breaking ties by full-row hash.

    Rows with a null id are dropped. Uniqueness is checked first to avoid shuffling text when there are no duplicates.
    """
    documents = documents.dropna(subset="doc_id")
    if documents.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return documents
    sort_key = F.struct(
        F.xxhash64(sanitized_text()), F.xxhash64(F.struct("*").cast("string"))
    )
    rows = documents.select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("order")
    )
    return settle(
        rows.groupBy("doc_id")
        .agg(F.min_by("row", "order").alias("row"))
        .select("row.*"),
        "documents",
    )


def filter_by_doc_ids(documents: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``selected_ids``, preserving the input schema."""
    return documents.join(
        selected_ids.select("doc_id").hint("merge"), "doc_id", "left_semi"
    ).to(documents.schema)
