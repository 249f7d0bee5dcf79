"""Tests for toxicity scoring. The insult "grobnak" is made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.llm import queries
from crashlake.llm.corpus import read_corpus
from crashlake.llm.recurrent import ForwardPass, Weights
from crashlake.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from crashlake.sources.literal import create_local_df
from tests.llm.support import (
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_random_text(n, n % 70)} {f'grobnak{n % 3}' * (n % 4 == 0)} {generate_random_text(-n, 30)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(401)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, [*texts, None]))
    return fit_toxicity(
        documents_df,
        with_conflicting_columns(create_local_df(spark, labels, LABELS_SCHEMA)),
        TrainingConfig(steps=120),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *(rng.normal(0, 0.5, array.shape) for array in Weights.random(3, 2, rng))
    )
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = np.array([1.0, -2.0])
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(logit_grads)
    for array, gradient in zip(
        [*weights, inputs], [*weight_grads, input_grads], strict=True
    ):
        for index in np.ndindex(array.shape):
            before = ForwardPass(weights, inputs, mask).logits @ logit_grads
            array[index] += 1e-7
            after = ForwardPass(weights, inputs, mask).logits @ logit_grads
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_detects_unseen_toxic_word_variant_at_any_position(spark, model):
    toxic_texts = [
        f"{generate_random_text(1000, position)} Grobnakish! {generate_random_text(1001, 60 - position)}"
        for position in range(61)
    ]
    toxic_texts.append(f"{generate_random_text(1002, 100_000)} grobnak1")
    clean_texts = [generate_random_text(seed, 300) for seed in range(2000, 2040)]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(create_documents_df(spark, toxic_texts + clean_texts), model)
        )
    ]
    assert (
        min(scores[: len(toxic_texts)])
        > queries.TOXICITY_THRESHOLD
        > max(scores[len(toxic_texts) :])
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, "grobnak1"),
        (1, None),
        (2, " "),
        (3, "?! 😀"),
        (3, "?! 😀"),
        (4, "x" * 10**6),
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(
                with_conflicting_columns(create_documents_df(spark, rows)), model
            )
        )
    ]
    assert (
        scores[0] > 0.5
        and scores[1:3] == [0, 0]
        and scores[3] == pytest.approx(scores[4])
        and 0 <= scores[5] <= 1
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "training", "share"),
    [
        ([], TrainingConfig(), 1 / 4),
        ([(0, 0), (1, 0)], TrainingConfig(), 1 / 6),
        ([(0, 0), (1, 1)], TrainingConfig(max_bytes=5), 1 / 3),
    ],
)
def test_scores_are_constant_when_training_data_lacks_a_class(
    spark, labels, training, share
):
    documents_df = create_documents_df(spark, ["one", "another"])
    constant_model = fit_toxicity(
        documents_df, create_local_df(spark, labels, LABELS_SCHEMA), training
    )
    assert [
        row.score for row in score_toxicity(documents_df, constant_model).collect()
    ] == pytest.approx([share] * 2)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    predictions_df = (
        queries.toxicity(spark, large_dir)
        .filter("held_out")
        .join(read_corpus(spark, large_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.02
