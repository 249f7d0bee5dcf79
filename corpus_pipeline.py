"""Corpus pipeline: turn raw documents into the token IDs of a deduplicated training mixture.

Each stage consumes the full output of the previous one. All stages but the last are filters that return rows
unchanged, extra columns included, with one row per document: null ``doc_id`` rows are dropped, and for duplicate IDs
the row with the smallest text hash is evaluated. Null text is treated as empty, texts are never truncated, and empty
input yields empty output. Only the two deduplication stages shuffle the text column.
"""

from __future__ import annotations

import argparse
import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crashlake.llm.corpus import deduplicate_documents, read_corpus, filter_by_doc_ids
from crashlake.llm.exact_dedup import find_exact_duplicates
from crashlake.llm.jaccard import JaccardJoin
from crashlake.llm.language import filter_by_language
from crashlake.llm.queries import (
    build_language_identifier,
    tokenize_documents,
    build_training_mixture,
)
from crashlake.session import build_session
from crashlake.sources import files
from crashlake.sources.scratch import eager_shuffle_cleanup, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``docs`` and drop texts with no letters or an ambiguous language."""
    docs = deduplicate_documents(docs)
    return filter_by_language(docs, build_language_identifier(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case, and keep the largest ID in each group."""
    docs = deduplicate_documents(docs)
    return filter_by_doc_ids(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8, 5-word shingles), keeping each connected component's smallest ID."""
    docs = deduplicate_documents(docs)
    return filter_by_doc_ids(docs, JaccardJoin(docs).groups().filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic."""
    docs = deduplicate_documents(docs)
    return build_training_mixture(docs).keep_sampled(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, then decode it to compute a checksum for round-trip verification."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result under ``out`` and reading it back.

    Each completed stage writes a ``<stage>.json`` manifest with its output directory and row count. A rerun with
    the same ``out`` assumes the input is unchanged and resumes after the last manifest. Partial output from an
    interrupted stage is never read. Without ``out``, results stay in shared scratch space until the application exits.
    """
    out = out or create_scratch_folder(spark, "pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    input_dir = sf_dir.rstrip("/")
    for name, stage in STAGES:
        if not files.exists(spark, f"{out}/{name}.json"):
            _write_result(stage(spark, docs, sf_dir), out, name, input_dir)
        manifest = json.loads(files.read_text(spark, f"{out}/{name}.json"))
        if manifest["input"] != input_dir:
            raise ValueError(
                f"{name} in {out} was made from {manifest['input']}, not from {input_dir}; use a new folder"
            )
        docs = spark.read.parquet(f"{out}/{manifest['folder']}")
        input_dir = manifest["folder"]
    return docs


def _write_result(result_df: DataFrame, out: str, name: str, input_dir: str) -> None:
    spark = result_df.sparkSession
    stage_dir = f"{name}-{uuid4().hex}"
    with eager_shuffle_cleanup(spark):
        result_df.write.parquet(f"{out}/{stage_dir}")
    manifest = {
        "input": input_dir,
        "folder": stage_dir,
        "rows": spark.read.parquet(f"{out}/{stage_dir}").count(),
    }
    files.publish_text(spark, out, f"{name}.json", json.dumps(manifest))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="where the stages are stored; give it again to resume",
    )
    options = parser.parse_args()
    run(build_session(), options.tables, options.out)
