"""Tests for line deduplication and its edit distance check. All typos are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from crashlake.llm import line_dedup
from crashlake.llm.edit_distance import within_edit_distance
from crashlake.llm.line_dedup import split_oversized_buckets, deduplicate_lines
from crashlake.sources.literal import create_local_df
from crashlake.sources.scratch import settle
from tests.llm.support import (
    create_documents_df,
    generate_random_text,
    runs_python,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LETTERS = "abcé😀"


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(left, right, max_edits):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or not max_edits:
        return max(len(left), len(right)) <= max_edits
    return any(
        is_within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, edits):
    rng = Random(edits)
    texts = [
        "".join(rng.choices(LETTERS[: rng.randint(1, 5)], k=rng.randint(0, 90)))
        for _ in range(2000)
    ]
    rows = [(text, add_typos(rng, text, rng.randint(0, 8))) for text in texts]
    pairs_df = create_local_df(spark, rows, "a string, b string")
    comparison_df = pairs_df.select(
        within_edit_distance(F.col("a"), F.col("b"), edits),
        F.levenshtein("a", "b") <= edits,
    )
    assert set(comparison_df.collect()) == {(True, True), (False, False)}


@pytest.mark.parametrize(
    ("edits", "crowd", "tile"), [(1, 64, 1024), (2, 64, 1024), (2, 2, 4), (3, 6, 3)]
)
def test_deduplication_matches_brute_force(spark, edits, crowd, tile):
    rng = Random(edits)
    base_lines = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (6, 19, 21, 30, 47, 72, 73, 96, 97, 128)
    ]
    texts = [
        [add_typos(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(8)]
        for _ in range(50)
    ]
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        retained_lines, num_exact = [], 0
        for line in lines:
            num_exact += line in seen
            is_near_duplicate = any(
                min(len(line), len(other)) >= 20
                and is_within_edit_distance(line, other, edits)
                for other in seen
            )
            retained_lines += [] if is_near_duplicate or line in seen else [line]
            seen.add(line)
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                8,
                num_exact,
                8 - num_exact - len(retained_lines),
            )
        )
    documents_df = create_documents_df(spark, ["\n".join(lines) for lines in texts])
    assert (
        collect_sorted_rows(
            deduplicate_lines(documents_df, edits, crowd=crowd, tile=tile)
        )
        == expected
    )
    assert sum(row[-1] for row in expected) > 50


@pytest.mark.parametrize(
    "template",
    ["Your parcel has the tracking number {}{}.", "{} was then shipped as {} by air"],
)
def test_bucket_splitting_finds_all_near_duplicates_in_templated_lines(spark, template):
    rng = Random(7)
    fields = [
        ["".join(rng.choices("0123é😀", k=rng.randint(2, 5))) for _ in range(2)]
        for _ in range(500)
    ]
    lines = list(dict.fromkeys(template.format(*values) for values in fields))
    lines = list(dict.fromkeys(lines + [add_typos(rng, line, 2) for line in lines[:5]]))
    expected = [
        (i, int(any(is_within_edit_distance(line, other, 2) for other in lines[:i])))
        for i, line in enumerate(lines)
    ]
    assert (
        collect_sorted_rows(
            deduplicate_lines(create_documents_df(spark, lines), crowd=8, tile=32),
            "doc_id",
            "n_near",
        )
        == expected
    )
    assert 50 < sum(num_near for _, num_near in expected) < 450


def test_bucket_splitting_limits_candidate_pairs_for_templated_lines(spark):
    line_expr = "concat('Your parcel has the tracking number ', pmod(xxhash64(id), 1000000000000), '.') AS line"
    entries_df = spark.range(20_000).selectExpr(
        "id", line_expr, "0L AS key", "20000L AS size", "true AS indexed"
    )
    buckets = split_oversized_buckets(entries_df, edits=2, tile=1024).groupBy("key")
    buckets = buckets.agg(
        F.count("*").alias("n"), F.count_if("indexed").alias("indexed")
    )
    max_bucket_size, num_pairs, num_candidates = buckets.selectExpr(
        "max(n)", "sum(n * n)", "sum(n * indexed)"
    ).first()
    assert (
        max_bucket_size < 100
        and num_pairs < 20_000**2 / 50
        and num_candidates < 20_000**2 / 500
    )


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    intermediate_dfs = []
    monkeypatch.setattr(
        line_dedup,
        "settle",
        lambda df, label: intermediate_dfs.append(df) or settle(df, label),
    )
    long_text = generate_random_text(1, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\n \na\n\nb"),
        (4, "b\nc"),
        (4, "b\nc"),
        (None, "c"),
        (5, long_text),
    ]
    rows += [(6, f"#{long_text[1:]}#\nend"), (7, f"{long_text} more")]
    result_df = deduplicate_lines(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_sorted_rows(result_df) == [
        (None, "c", 1, 0, 0),
        (1, "", 0, 0, 0),
        (2, "", 0, 0, 0),
        (3, "a\n\n \n\nb", 6, 1, 0),
        *[(4, "", 2, 2, 0)] * 2,
        (5, long_text, 1, 0, 0),
        (6, "end", 2, 0, 1),
        (7, f"{long_text} more", 1, 0, 0),
    ]
    assert intermediate_dfs and not any(
        map(runs_python, [*intermediate_dfs, result_df])
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []
