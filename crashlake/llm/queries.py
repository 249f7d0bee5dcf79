"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm import bpe, quality
from crashlake.llm.corpus import held_out, read_corpus, get_vocabulary_path
from crashlake.llm.exact_dedup import find_exact_duplicates
from crashlake.llm.jaccard import JaccardJoin
from crashlake.llm.language import (
    LanguageIdentifier,
    Vocabulary,
    fit_language_identifier,
    identify_languages,
)
from crashlake.llm.line_dedup import deduplicate_lines
from crashlake.llm.maxent import fit_language_model, score_texts
from crashlake.llm.mixing import Marginal, Mixture, profile_documents
from crashlake.llm.toxicity import fit_toxicity, score_toxicity
from crashlake.sources.scratch import materialize

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3
# Sample 40% of the tokens, with topics slightly rebalanced, English fixed at 45% and sources weighted equally.
MIXTURE_FRACTION = 0.4
MIXTURE_MARGINALS = (
    Marginal("topic", exponent=0.7),
    Marginal("lang", {"en": 0.45}, exponent=0.5),
    Marginal("source", exponent=0),
)


def build_language_identifier(labelled_df: DataFrame) -> LanguageIdentifier:
    """Fit a language identifier using the multilingual vocabulary."""
    return fit_language_identifier(
        labelled_df, Vocabulary.read(get_vocabulary_path(LANGUAGE_VOCABULARY))
    )


def build_training_mixture(documents_df: DataFrame) -> Mixture:
    """Fit the training mixture to the production target shares."""
    return Mixture(profile_documents(documents_df), MIXTURE_MARGINALS, MIXTURE_FRACTION)


def tokenize_documents(documents_df: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    tokens_df = bpe.round_trip(
        documents_df, bpe.read_tokenizer(get_vocabulary_path(TOKENIZER))
    )
    return tokens_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
        "ids",
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents_df = read_corpus(spark, sf_dir, "documents")
    predictions_df = identify_languages(
        documents_df, build_language_identifier(documents_df.filter(~held_out(4)))
    )
    return predictions_df.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "accepted"
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document with its exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(read_corpus(spark, sf_dir, "documents"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line in the corpus."""
    return deduplicate_lines(read_corpus(spark, sf_dir, "documents"))


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's calibrated probability and whether it is sampled into the training mixture."""
    return build_training_mixture(read_corpus(spark, sf_dir, "documents")).sample()


def mixture_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the training mixture with its targets by source, language and topic."""
    return build_training_mixture(read_corpus(spark, sf_dir, "documents")).report()


def _materialize_quality_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialize(
        quality.compute_quality_metrics(read_corpus(spark, sf_dir, "documents")),
        "quality-ledger",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask, and results under the base and standard policies."""
    evaluated_df = quality.apply_policy(
        _materialize_quality_metrics(spark, sf_dir)
    ).withColumn("base_failed", ~quality.BASE.keeps())
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failures", "policy_version"
    )


def quality_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per policy, how many documents each quality rule rejects and how many its removal would recover."""
    return quality.ablate_rules(_materialize_quality_metrics(spark, sf_dir))


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log10 probability under the language model and a unigram baseline.

    One seventh of the documents are held out from training.
    """
    documents_df = read_corpus(spark, sf_dir, "documents")
    model = fit_language_model(documents_df.filter(~held_out(7)))
    return score_texts(documents_df, model).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return tokenize_documents(read_corpus(spark, sf_dir, "documents")).drop("ids")


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (5-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin(read_corpus(spark, sf_dir, "documents")).classes()


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels from training."""
    documents_df = read_corpus(spark, sf_dir, "documents")
    model = fit_toxicity(
        documents_df, read_corpus(spark, sf_dir, "labels").filter(~held_out(4))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored_df = score_toxicity(documents_df, model)
    return scored_df.select(
        "doc_id", held_out(4).alias("held_out"), "score", predicted.alias("predicted")
    )
