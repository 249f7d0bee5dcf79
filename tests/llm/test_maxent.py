"""Tests for language model scoring."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from crashlake.llm import queries, sql
from crashlake.llm.maxent import fit_language_model, score_texts
from tests.llm.support import create_documents_df, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


def generate_skip_bigram_text(seed):
    """Generate text in which every third word has the same numeric suffix as the word two positions earlier."""
    rng = Random(seed)
    return " ".join(
        f"call{n} filler{rng.randrange(300)} echo{n}"
        for n in rng.choices(range(12), k=40)
    )


@pytest.fixture(scope="module")
def training(spark):
    return create_documents_df(
        spark, [generate_skip_bigram_text(seed) for seed in range(600)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(
        with_conflicting_columns(training), frequent_words=100, hash_bits=14
    )


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_text(
    spark, medium_dir
):
    scored_rows = queries.lm_scoring(spark, medium_dir).collect()
    assert_same_rows(
        [row[:6] for row in scored_rows], run_sql(medium_dir, sql.UNIGRAM_SCORES)
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.1
    )


def test_next_word_probabilities_sum_to_one(model):
    network = model.network
    tokens = network.tokens(
        pa.array(
            [
                f"call1 filler2 {word}"
                for word in [*network.frequent.to_pylist(), "unseen"]
            ]
        )
    )
    assert np.sum(
        10 ** network.log10_probabilities(tokens)[tokens.offsets[:-1] + 2]
    ) == pytest.approx(1, abs=1e-5)


def test_rare_words_share_unknown_token_probability(spark, model):
    rare_words = [
        row.word
        for row in model.word_counts.collect()
        if row.word not in model.network.frequent.to_pylist()
    ]
    unknown_log_prob = model.network.log10_probabilities(
        model.network.tokens(pa.array(["unseen"]))
    ).sum()
    scored_rows = score_texts(
        create_documents_df(spark, [*rare_words, "unseen"]), model
    ).collect()
    assert len(rare_words) > 200 and sum(
        10 ** (row.score - unknown_log_prob) for row in scored_rows
    ) == pytest.approx(1, abs=1e-5)
    assert sorted(row.n_known for row in scored_rows) == [1] + [2] * len(rare_words)


def test_skip_gram_features_capture_context_across_unknown_word(spark, model):
    texts = [f"call{n} novel echo{n}" for n in range(12)] + [
        f"call{n} novel echo{(n + 1) % 12}" for n in range(12)
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_texts(create_documents_df(spark, texts), model), "doc_id", "score"
        )
    ]
    assert min(scores[:12]) > max(scores[12:]) + 0.5


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = fit_language_model(
        training.repartition(3), frequent_words=100, hash_bits=14
    )
    assert np.array_equal(refitted_model.network.weights, model.network.weights)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, " \n"),
        (3, "CALL1 new"),
        (3, "CALL1 new"),
        (None, "x" * 10**5),
        (4, "echo1 " * 200_000),
    ]
    scored_df = score_texts(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    expected = [
        (None, 2, 1),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 2),
        (3, 3, 2),
        (4, 200_001, 200_001),
    ]
    assert collect_sorted_rows(scored_df, "doc_id", "n_tokens", "n_known") == expected
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_handles_empty_training_and_scoring_input(spark, model):
    empty_df = create_documents_df(spark, [])
    assert score_texts(empty_df, model).collect() == []
    scored_row = score_texts(
        create_documents_df(spark, ["a b"]), fit_language_model(empty_df)
    ).first()
    assert scored_row[1:5] == (3, 0, 0, pytest.approx(3 * math.log10(0.5)))
