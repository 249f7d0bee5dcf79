"""Tests for mixing sources to target weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.llm import queries
from crashlake.llm.mixing import Marginal, Mixture, profile_documents
from crashlake.llm.raking import rake
from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def profiles(spark):
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'web', concat('books', id % 3)) AS source",
        "if(id % 2 = 0 AND id % 5 > 0 OR id % 7 < 3, 'en', 'fr') AS lang",
        "nullif(id % 11 % 3, 0) AS topic",
        "10 + id % 13 AS n_tokens",
    )


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    token_counts = np.array([400, 100, 200, 300])
    row_factors, column_factors = rake(
        [rows, columns], token_counts, [np.array([30.0, 70.0]), np.array([50.0, 50.0])]
    )
    table = (token_counts * row_factors[rows] * column_factors[columns]).reshape(2, 2)
    assert [*table.sum(axis=1), *table.sum(axis=0)] == pytest.approx([30, 70, 50, 50])
    assert table[0, 0] * table[1, 1] / (table[0, 1] * table[1, 0]) == pytest.approx(6)


def test_sample_meets_all_targets_without_shuffle(profiles):
    marginals = (
        Marginal("topic", exponent=0),
        Marginal("lang", {"en": 0.5}),
        Marginal("source", {"web": 0.25}, 0),
    )
    mixture = Mixture(profiles, marginals, 0.4)
    token_budget = 0.4 * profiles.agg(F.sum("n_tokens")).first()[0]
    shares = {"topic": 1 / 3, "lang": 1 / 2, "source": 1 / 4}
    report = mixture.report().collect()
    assert len(report) == 9
    for row in report:
        assert row.target_tokens == pytest.approx(token_budget * shares[row.marginal])
        assert row.expected_tokens == pytest.approx(row.target_tokens)
        assert row.sampled_tokens == pytest.approx(row.target_tokens, rel=0.04)
    assert "Exchange" not in get_physical_plan(mixture.sample())
    assert collect_sorted_rows(mixture.sample()) == collect_sorted_rows(
        Mixture(profiles.repartition(3), marginals, 0.4).sample()
    )


def test_redistributes_budget_from_undersized_or_missing_levels(profiles):
    sample_df = Mixture(
        profiles,
        [Marginal("source", {"books0": 0.8, "absent": 0.1}, max_levels=1)],
        0.5,
    ).sample()
    assert collect_sorted_rows(
        sample_df.filter("source = 'books0'")
        .select("probability", "sampled")
        .distinct()
    ) == [(1, True)]
    assert sample_df.selectExpr("sum(n_tokens * probability) / sum(n_tokens)").first()[
        0
    ] == pytest.approx(0.5)


def test_in_memory_and_distributed_fits_meet_targets_for_many_sources(profiles):
    hosts_df = profiles.withColumn(
        "source", F.expr("if(doc_id < 20000, 'hot', concat('host', doc_id DIV 70))")
    )
    marginals = Marginal("lang", {"en": 0.5}), Marginal("source", exponent=0)
    in_memory = Mixture(hosts_df, marginals, 0.05)
    distributed = Mixture(hosts_df, marginals, 0.05, memory_bytes=0)
    token_budget = 0.05 * hosts_df.agg(F.sum("n_tokens")).first()[0]
    fitted_tokens = [
        row.expected_tokens
        for row in distributed.report().orderBy("marginal").collect()
    ]
    assert fitted_tokens == pytest.approx(
        [token_budget / 2] * 2 + [token_budget / 574] * 574
    )
    in_memory_sample, distributed_sample = (
        mixture.sample().toArrow().sort_by("doc_id")
        for mixture in (in_memory, distributed)
    )
    np.testing.assert_allclose(
        in_memory_sample["probability"], distributed_sample["probability"], rtol=1e-9
    )
    assert len(in_memory_sample) == 60_000 and in_memory_sample["sampled"].equals(
        distributed_sample["sampled"]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "void"),
        (2, "", None, None),
        (3, "a b", None, None),
        (3, "a b", None, None),
    ]
    rows += [(None, "a", "en", "web"), (4, "lengthier " * 300_000, "en", "web")]
    sample_df = queries.build_training_mixture(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).sample()
    assert collect_sorted_rows(sample_df, "doc_id", "n_tokens") == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 300_000),
    ]
    assert collect_sorted_rows(sample_df.filter("topic IS NOT NULL"), "doc_id") == [
        (4,)
    ]
    assert collect_sorted_rows(
        sample_df.filter("doc_id = 1"), "probability", "sampled"
    ) == [(0, False)]
    assert sample_df.filter("probability BETWEEN 0 AND 1").distinct().count() == 5


def test_empty_input_returns_no_rows(spark):
    mixture = Mixture(
        profile_documents(create_documents_df(spark, [])),
        queries.MIXTURE_MARGINALS,
        0.5,
    )
    assert mixture.sample().collect() == mixture.report().collect() == []


def test_rejects_shares_summing_to_more_than_one():
    with pytest.raises(ValueError, match="more than 1"):
        Marginal("lang", {"en": 0.7, "fr": 0.4})
