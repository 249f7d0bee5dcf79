"""Tests for exact deduplication."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from crashlake.llm import queries, sql
from crashlake.llm.exact_dedup import Directory, HashIndex, find_exact_duplicates
from tests.llm.support import (
    create_documents_df,
    generate_random_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_matches_sql_reference(spark, medium_dir):
    assert_same_rows(
        queries.exact_dedup(spark, medium_dir).collect(),
        run_sql(medium_dir, sql.EXACT_DUPLICATES),
    )


def test_directory_doubles_only_on_bucket_overflow():
    distinct_counts = np.array([6, 6, 0, 1, 2, 2, 2, 2])
    directory = Directory.grow(
        distinct_counts, distinct_counts + [0, 0, 0, 0, 0, 0, 0, 35], capacity=10
    )
    assert directory.buckets[directory.slots].tolist() == [
        [0, 3, 1],
        [1, 3, 1],
        *[[1, 2, 1]] * 2,
        *[[1, 1, 4]] * 4,
    ]


@pytest.mark.parametrize("key_bits", [5, 63])
def test_groups_are_correct_with_hash_collisions_and_skew(spark, tmp_path, key_bits):
    texts = [
        "hot" if doc_id % 3 == 0 else generate_random_text(doc_id % 100, 5)
        for doc_id in range(900)
    ]
    index = HashIndex.build(
        create_documents_df(spark, texts).repartition(5), str(tmp_path), 3000, key_bits
    )
    assert index.buckets.count() >= 4 and index.buckets.filter("pages > 1").count() >= 1

    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text].append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_same_rows(HashIndex(spark, str(tmp_path)).copies().collect(), expected)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, "É a"),
        (4, "É A"),
        (5, "é a"),
        (6, long_text + "x"),
        (7, long_text + "y"),
    ]
    rows += [(-8, "twice"), (-8, "twice"), (None, "twice"), (None, "alone")]
    result_df = find_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_sorted_rows(result_df.drop("text_sha256")) == [
        (None, None, 1, True),
        (None, -8, 3, False),
        (-8, -8, 3, False),
        (-8, -8, 3, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        *((doc_id, doc_id, 1, True) for doc_id in (5, 6, 7)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
