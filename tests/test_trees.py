"""Tests for individual regression trees."""

import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from crashlake.operators import trees
from crashlake.operators.trees import TreeGrower, TreeParams


@pytest.fixture
def rows():
    rng = np.random.default_rng(1)
    features = np.column_stack(
        [rng.integers(5, size=3000), rng.normal(size=(3000, 2)).round(1)]
    )
    target = (
        np.isin(features[:, 0], [1, 4])
        + 0.5 * (features[:, 2] > 0.3)
        + rng.normal(0, 0.2, 3000)
    )
    return features, target, rng.uniform(0.5, 2, 3000)


@pytest.mark.parametrize("categorical", [0, 1])
def test_split_matches_exhaustive_search_over_thresholds_and_subsets(rows, categorical):
    features, target, weights = rows

    def weighted_sse(*masks):
        return sum(
            weights[mask]
            @ (target[mask] - np.average(target[mask], 0, weights[mask])) ** 2
            for mask in masks
        )

    left_masks = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    left_masks += [
        np.isin(features[:, 0], subset)
        for size in (1, 2) * categorical
        for subset in combinations(range(5), size)
    ]
    grower = TreeGrower(features, categorical)
    tree, fitted = grower.grow(
        weights * target, weights, TreeParams(1, 1, 3), np.random.default_rng(1)
    )
    assert weights @ (target - fitted) ** 2 == pytest.approx(
        min(weighted_sse(left, ~left) for left in left_masks)
    )
    assert tree.gain[0] == pytest.approx(
        weighted_sse(slice(None)) - weights @ (target - fitted) ** 2
    )


@pytest.mark.parametrize("min_leaf", [1, 40])
def test_deep_tree_reproduces_fitted_values_and_respects_min_leaf_size(rows, min_leaf):
    features, target, weights = rows
    tree, fitted = TreeGrower(features, 1).grow(
        weights * target, weights, TreeParams(29, min_leaf, 2), np.random.default_rng(1)
    )
    assert np.array_equal(tree.predict(features), fitted)
    leaf_sizes = tree.rows[tree.slot < 0]
    assert (leaf_sizes.sum(), leaf_sizes.min()) == (3000, min_leaf)


@pytest.mark.parametrize("sign", [1, -1])
def test_unseen_category_is_routed_to_larger_child(sign):
    categories = np.array([[0.0], [0], [0], [1]])
    tree, _ = TreeGrower(categories, 1).grow(
        sign * categories[:, 0],
        np.ones(4),
        TreeParams(1, 1, 1),
        np.random.default_rng(1),
    )
    assert tree.predict(np.array([[0.0], [1], [7]])) == pytest.approx([0, sign, 0])


def test_grow_peak_memory_is_below_feature_matrix_size():
    rng = np.random.default_rng(1)
    features = rng.integers(9, size=(200_000, 23)).astype(float)
    target = rng.random(200_000)
    grower = TreeGrower(features, 13)
    weights = np.ones(len(target))
    tracemalloc.start()
    try:
        grower.grow(target, weights, TreeParams(4, 5, 23), rng)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < features.nbytes


@pytest.mark.parametrize("limit", [("_ROWS_AT_ONCE", 50), ("_MAX_TABLE", 0)])
@pytest.mark.parametrize(
    "shape", [TreeParams(12, 1, 4), TreeParams(12, 7, 1, 1.0, (3,))]
)
def test_tree_is_independent_of_batch_size_and_table_size_limit(
    rows, monkeypatch, limit, shape
):
    features, target, weights = rows
    features = np.column_stack([features, weights > 1])

    def fit_tree():
        tree, fitted = TreeGrower(features, 1).grow(
            weights * target, weights, shape, np.random.default_rng(1)
        )
        return *tree, fitted

    expected = fit_tree()
    monkeypatch.setattr(trees, *limit)
    np.testing.assert_equal(fit_tree(), expected)


@pytest.mark.parametrize("count", [1, 40, 3000])
def test_ensemble_prediction_equals_sum_of_tree_predictions(rows, monkeypatch, count):
    monkeypatch.setattr(trees, "_ROWS_AT_ONCE", 700)
    features, target, weights = rows
    grower = TreeGrower(features, 1)
    rng = np.random.default_rng(1)
    ensemble = [
        grower.grow(weights * target, weights, TreeParams(depth, 2, 2), rng)[0]
        for depth in (0, 1, 5, 29)
    ]
    unseen_features = (features + [2, 0.05, -0.3])[:count]
    unseen_features[::9, 2] = np.nan
    assert np.array_equal(
        trees.predict_ensemble(ensemble, unseen_features),
        sum(tree.predict(unseen_features) for tree in ensemble),
    )
