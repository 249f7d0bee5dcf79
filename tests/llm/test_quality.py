"""Tests for the document quality rules."""

from random import Random

from crashlake.llm import quality, queries, sql
from crashlake.llm.corpus import read_corpus
from crashlake.sources.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    generate_random_text,
    run_sql,
    runs_python,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def get_failed_rules(spark, texts):
    metrics_df = quality.compute_quality_metrics(create_documents_df(spark, texts))
    return [
        {rule for bit, rule in enumerate(quality.RULES) if failure_mask >> bit & 1}
        for _, failure_mask in collect_sorted_rows(metrics_df, "doc_id", "failures")
    ]


def test_matches_sql_reference(spark, medium_dir):
    assert_same_rows(
        queries.quality_rules(spark, medium_dir).collect(),
        run_sql(medium_dir, sql.QUALITY_VERDICTS),
    )


def test_repeated_word_count_matches_brute_force(spark):
    rng = Random(1)
    texts = [rng.choices("aB", k=rng.randint(0, 60)) for _ in range(300)] + [
        ["x"] * 8,
        ["x"] * 9,
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
        repeated_starts = (
            start for start, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
        )
        expected.append(
            (
                doc_id,
                len(
                    {start + offset for start in repeated_starts for offset in range(8)}
                ),
            )
        )
    metrics_df = quality.compute_quality_metrics(
        create_documents_df(spark, [" ".join(words) for words in texts])
    )
    assert collect_sorted_rows(metrics_df, "doc_id", "n_repeat_words") == expected


def test_each_violation_triggers_only_its_own_rule(spark):
    clean_text = generate_random_text(1, 60)
    lines = [generate_random_text(seed, 10) for seed in range(6)]
    violations = {
        "repeated_passages": f"{clean_text} {clean_text}",
        "odd_word_length": " ".join(word * 4 for word in clean_text.split()),
        "many_symbols": clean_text.replace(" ", "# ", 7),
        "few_letters": clean_text.replace(" ", "123456 "),
        "repeated_lines": clean_text + "\none two" * 4,
        "mostly_capitals": clean_text.upper(),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "many_ellipses": "... \n".join(lines),
        "broken_characters": clean_text + "�" * 9,
        "short_lines": clean_text.replace(" ", "\n"),
        "short_text": generate_random_text(1, 20),
        "overlong_text": generate_random_text(1, 100_001),
    }
    boundary_text = clean_text.replace(" ", "# ", 6)
    assert get_failed_rules(
        spark, [clean_text, boundary_text, *violations.values()]
    ) == [set(), set(), *({rule} for rule in violations)]


def test_handles_edge_case_rows_without_python_udfs_or_shuffle(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 <\x0bb\n \n \nc\nc\nc\r"),
        (None, "a"),
        (None, "a"),
        (4, "a " * 200_000),
    ]
    metrics_df = quality.compute_quality_metrics(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_sorted_rows(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ) == [
        *[(None, 1, 1, 0, 0, 0)] * 2,
        (1, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0),
        (3, 5, 7, 1, 1, 0),
        (4, 200_000, 200_000, 0, 0, 200_000),
    ]
    assert get_failed_rules(spark, [None]) == [{"too_few_words", "short_text"}]
    assert not runs_python(metrics_df) and "Exchange" not in get_physical_plan(
        metrics_df
    )


def test_ablation_matches_policy_with_rule_removed(spark, medium_dir):
    metrics_df = materialize(
        quality.compute_quality_metrics(read_corpus(spark, medium_dir, "documents")),
        "ledger",
    )
    failure_masks = [mask for (mask,) in metrics_df.select("failures").collect()]
    for row in quality.ablate_rules(metrics_df, [quality.STANDARD]).collect():
        ablated_policy = quality.Policy(
            0, [rule for rule in quality.STANDARD.rules if rule != row.rule]
        )
        assert row.kept + row.regained == sum(
            mask & ablated_policy.mask == 0 for mask in failure_masks
        )
    assert row.kept == quality.apply_policy(metrics_df).filter("kept").count()


def test_empty_input_returns_no_rows(spark):
    metrics_df = quality.compute_quality_metrics(create_documents_df(spark, []))
    assert (
        quality.apply_policy(metrics_df).collect()
        == quality.ablate_rules(metrics_df).collect()
        == []
    )
