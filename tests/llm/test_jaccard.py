"""Tests for the n-gram Jaccard similarity join and connected components."""

from itertools import combinations, pairwise
from random import Random

import pytest

from crashlake.llm import queries
from crashlake.llm.components import find_connected_components
from crashlake.llm.corpus import read_corpus
from crashlake.llm.jaccard import JaccardJoin, SimilarityConfig
from crashlake.sources.literal import create_local_df
from tests.llm.support import (
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_similar_pairs(texts):
    """Compare all pairs of texts and yield ``(left_id, right_id, jaccard)`` where the similarity is at least 0.8."""
    words_by_id = {
        doc_id: words for doc_id, text in texts.items() if (words := split_words(text))
    }
    ngrams = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_id.items()
    }
    for left, right in combinations(sorted(ngrams), 2):
        overlap = len(ngrams[left] & ngrams[right])
        if (
            jaccard := overlap / (len(ngrams[left]) + len(ngrams[right]) - overlap)
        ) >= 0.8:
            yield left, right, jaccard


def brute_force_clusters(texts):
    clusters, degrees = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(texts, 0)
    for left, right, _ in brute_force_similar_pairs(texts):
        degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
        merged = clusters[left] | clusters[right]
        clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(cluster), degrees[doc_id], doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (1, 0.99)]
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
    assert (
        (1 - threshold**rows) ** bands
        <= 1 - recall
        < (1 - threshold**rows) ** (bands - 1)
    )


def test_corpus_clusters_match_brute_force(spark, medium_dir):
    texts = dict(
        read_corpus(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.jaccard_join(spark, medium_dir).collect(), brute_force_clusters(texts)
    )


def test_tiling_large_cluster_does_not_drop_or_duplicate_pairs(spark):
    rng = Random(1)
    base_words = generate_random_text(1, 120).split()
    variants = (
        [
            generate_random_text(rng.random(), 1) if rng.random() < 0.012 else word
            for word in base_words
        ]
        for _ in range(150)
    )
    texts = list(map(" ".join, variants))
    join = JaccardJoin(
        create_documents_df(spark, texts), SimilarityConfig(block_texts=16)
    )
    assert_same_rows(
        join.classes().collect(), brute_force_clusters(dict(enumerate(texts)))
    )
    assert collect_sorted_rows(join.membership()) == [
        (doc_id, texts.index(text)) for doc_id, text in enumerate(texts)
    ]
    representative_pairs = list(
        brute_force_similar_pairs({texts.index(text): text for text in texts})
    )
    assert len(representative_pairs) > 500
    assert_same_rows(join.pairs().collect(), representative_pairs)


def generate_near_duplicates(seed, count, num_edits, num_words=300):
    """Yield ``count`` variants of one random text, each with ``num_edits`` words replaced."""
    rng = Random(f"{seed} {num_edits}")
    base_words = generate_random_text(seed, num_words).split()
    for _ in range(count):
        edit_positions = rng.sample(range(num_words), num_edits)
        yield " ".join(
            generate_random_text(rng.random(), 1) if i in edit_positions else word
            for i, word in enumerate(base_words)
        )


def test_clusters_with_dense_cores_and_outliers_match_brute_force(spark):
    texts = [
        *generate_near_duplicates(1, 60, 1),
        *generate_near_duplicates(1, 30, 4),
        *generate_near_duplicates(1, 30, 7),
        *generate_near_duplicates(2, 40, 1),
        generate_random_text(3, 300),
        None,
    ]
    texts += texts[:70:7]
    join = JaccardJoin(
        create_documents_df(spark, [*enumerate(texts), *enumerate(texts[:60])]),
        SimilarityConfig(block_texts=8),
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert collect_sorted_rows(join.classes()) == expected
    assert collect_sorted_rows(join.groups()) == [
        (doc_id, cluster_id, is_kept) for doc_id, cluster_id, _, is_kept in expected
    ]


def test_dense_cluster_forms_one_core_and_prunes_most_tile_assignments(spark):
    join = JaccardJoin(
        create_documents_df(spark, generate_near_duplicates(1, 400, 1)),
        SimilarityConfig(block_texts=8),
    )
    cores_df = join.cores(0.9)
    assert cores_df.select("core").distinct().count() == 1
    singleton_cores_df = cores_df.withColumn("core", cores_df["doc_id"])
    assert join.seats(cores_df).count() < join.seats(singleton_cores_df).count() / 100


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(1, 100_000)
    prefix = generate_random_text(2, 2000)
    texts = [
        None,
        "",
        " ",
        "Two words",
        "two\nwords",
        "two",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    texts += [
        long_text,
        f"new {long_text}",
        f"{prefix} {generate_random_text(3, 2000)}",
        f"{prefix} {generate_random_text(4, 2000)}",
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "two")]
    actual = collect_sorted_rows(
        JaccardJoin(
            with_conflicting_columns(create_documents_df(spark, rows))
        ).classes()
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)))
    assert [row[:2] for row in actual if not row[3]] == [(4, 3), (7, 6), (9, 8)]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(create_documents_df(spark, [])).classes().collect() == []


def test_connected_components_map_chain_and_star_nodes_to_min_id(spark):
    chain = Random(1).sample(range(60), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 400)), (1000, 1000)]
    roots_df = find_connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert collect_sorted_rows(roots_df) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
