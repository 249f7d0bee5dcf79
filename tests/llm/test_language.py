"""Tests for language identification."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlake.llm import queries
from crashlake.llm.corpus import read_corpus
from crashlake.llm.language import (
    LanguageIdentifier,
    Vocabulary,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.support import (
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

VOCABULARY = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b" a",
    b" ab",
    b"bbb",
    "é".encode(),
]


def enumerate_segmentations(text):
    if not text:
        yield []
    for token_id, token in enumerate(VOCABULARY):
        if text.startswith(token):
            yield from (
                [token_id, *rest]
                for rest in enumerate_segmentations(text[len(token) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, generate_random_text(1, 200, "abc"), "first"),
        (2, generate_random_text(2, 200, "xyzé"), "second"),
        (3, "abc", None),
    ]
    return fit_language_identifier(
        with_conflicting_columns(create_documents_df(spark, rows)),
        Vocabulary.of(VOCABULARY),
    )


def test_forward_algorithm_sums_over_all_segmentations():
    log_probs = np.log(
        np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY)), 2).T
    )
    identifier = LanguageIdentifier(
        Vocabulary.of(VOCABULARY), ["x", "y"], np.zeros(2), log_probs
    )
    texts = ["ababa", "", "Abbbb\n aba  É", "a"]
    for text, actual in zip(
        texts, identifier.log_likelihoods(pa.array(texts)), strict=True
    ):
        normalized = "".join(f" {word}" for word in text.lower().split()).encode()
        likelihoods = sum(
            np.exp(log_probs[token_ids].sum(axis=0))
            for token_ids in enumerate_segmentations(normalized)
        )
        assert actual == pytest.approx(np.log(likelihoods), abs=1e-9)


def test_training_counts_tokens_over_all_segmentations(spark):
    identifier = fit_language_identifier(
        create_documents_df(spark, [(1, "abab abab bbb", "x")]),
        Vocabulary.of(VOCABULARY),
        iterations=1,
    )
    expected_counts = np.zeros(len(VOCABULARY))
    for word in (b" abab", b" abab", b" bbb"):
        segmentations = list(enumerate_segmentations(word))
        np.add.at(
            expected_counts, np.concatenate(segmentations), 1 / len(segmentations)
        )
    assert np.exp(identifier.piece_logs[:, 0]) == pytest.approx(
        expected_counts / expected_counts.sum(), abs=1e-3
    )
    assert math.isclose(np.exp(identifier.piece_logs).sum(), 1)


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = "cab " * 100 + "zéx " * 200_000
    rows = [(1, None), (2, ""), (3, "12 + 3 …"), (4, "CAB"), (4, "CAB"), (None, "zéx")]
    rows += [(5, long_mixed_text), (6, "x" * 10**5)]
    result_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred", "accepted") == [
        (None, "second", True),
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
        *[(4, "first", True)] * 2,
        (5, "second", True),
        (6, "second", True),
    ]
    assert all(
        0.9 < row.score <= 1 if row.accepted else row.score == 0
        for row in result_df.collect()
    )


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    documents_df = create_documents_df(spark, [(1, "same", lang) for lang in "cab"])
    prediction = identify_languages(
        documents_df,
        fit_language_identifier(documents_df, Vocabulary.of(VOCABULARY), iterations=1),
    ).first()
    assert (prediction.lang_pred, prediction.score, prediction.accepted) == (
        "a",
        pytest.approx(1 / 3),
        False,
    )


def test_handles_empty_training_and_scoring_input(spark, model):
    empty_df = create_documents_df(spark, [])
    assert identify_languages(empty_df, model).count() == 0
    untrained_model = fit_language_identifier(empty_df, Vocabulary.of(VOCABULARY))
    result_df = identify_languages(
        create_documents_df(spark, ["text", "1"]), untrained_model
    )
    assert collect_sorted_rows(result_df) == [(0, "und", 0, True), (1, "und", 0, False)]


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.language_id(spark, medium_dir).join(
        read_corpus(spark, medium_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    count, accuracy = (
        predictions_df.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert count > 200 and accuracy > 0.97
