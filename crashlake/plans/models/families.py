"""Classifier families with their default hyperparameters, search spaces and fitting logic."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random
from typing import ClassVar

import numpy as np

from crashlake.operators.trees import TreeGrower, TreeParams, Tree

SEED = 42
FOREST_TREES_PER_TASK = 50
BOOSTING_L2_PENALTY = 1.0


def _log_uniform(rng: Random, low: float, high: float) -> float:
    return math.exp(rng.uniform(math.log(low), math.log(high)))


def _features_per_split(rule: str, slots: int) -> int:
    return max(
        math.ceil(
            {"sqrt": math.sqrt(slots), "log2": math.log2(slots), "all": slots}[rule]
        ),
        1,
    )


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression. Minimises ``||w||^2 / 2 + c * sum(class-balanced log loss)``."""

    family: ClassVar[str] = "logistic_regression"

    c: float = 1.0

    @classmethod
    def draw(cls, rng: Random) -> Logistic:
        return cls(_log_uniform(rng, 0.001, 100))


@dataclass(frozen=True)
class Forest:
    """Random forest. Each tree is seeded independently, so it can be fitted in any task."""

    family: ClassVar[str] = "random_forest"

    trees: int = 100
    max_depth: int = 8
    min_leaf: int = 20
    features_per_split: str = "sqrt"

    @property
    def effort(self) -> float:
        """Estimated task cost: total tree levels weighted by relative cost. Comparable with ``Boosting.effort``."""
        return (
            len(self.tasks()[0])
            * self.max_depth
            * (4 if self.features_per_split == "all" else 2)
        )

    @classmethod
    def draw(cls, rng: Random) -> Forest:
        size_params = rng.randint(100, 399), rng.randint(4, 29), rng.randint(1, 19)
        return cls(*size_params, rng.choice(("sqrt", "log2", "all")))

    def tasks(self) -> list[range]:
        """Return the range of tree indices assigned to each task."""
        tree_ids = range(self.trees)
        return [
            tree_ids[start : start + FOREST_TREES_PER_TASK]
            for start in tree_ids[::FOREST_TREES_PER_TASK]
        ]

    def grow(
        self,
        grower: TreeGrower,
        labels: np.ndarray,
        weights: np.ndarray,
        tree_ids: range,
    ) -> Iterator[Tree]:
        """Fit each tree on a bootstrap sample."""
        params = TreeParams(
            self.max_depth,
            self.min_leaf,
            _features_per_split(self.features_per_split, grower.slots),
        )
        for tree_id in tree_ids:
            rng = np.random.default_rng([SEED, tree_id])
            sample_weights = weights * np.bincount(
                rng.integers(len(labels), size=len(labels)), minlength=len(labels)
            )
            yield grower.grow(sample_weights * labels, sample_weights, params, rng)[0]

    def probability(self, tree_sum: np.ndarray) -> np.ndarray:
        """Return the mean of the tree predictions."""
        return tree_sum / self.trees


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees, the deployed model family. The tree outputs sum to the log-odds."""

    family: ClassVar[str] = "boosted_trees"

    trees: int = 300
    max_depth: int = 2
    min_leaf: int = 20
    learning_rate: float = 0.05

    @property
    def effort(self) -> float:
        return self.trees * self.max_depth * 3

    @classmethod
    def draw(cls, rng: Random) -> Boosting:
        size_params = rng.randint(100, 499), rng.randint(3, 14), rng.randint(5, 99)
        return cls(*size_params, _log_uniform(rng, 0.01, 0.2))

    def tasks(self) -> list[range]:
        """Assign all trees to a single task, since each tree depends on the previous ones."""
        return [range(self.trees)]

    def grow(
        self,
        grower: TreeGrower,
        labels: np.ndarray,
        weights: np.ndarray,
        tree_ids: range,
    ) -> Iterator[Tree]:
        """Fit each tree as a damped Newton step on the log loss. Classes are balanced, so log-odds start at 0."""
        # Subsample features per split, or department (about 100 levels) would win most splits by overfitting.
        # Always include flags: they cannot overfit that way, and shallow trees would rarely sample an interacting pair.
        max_features = _features_per_split("sqrt", grower.slots)
        params = TreeParams(
            self.max_depth,
            self.min_leaf,
            max_features,
            BOOSTING_L2_PENALTY,
            grower.flags,
        )
        rng = np.random.default_rng(SEED)
        log_odds = np.zeros(len(labels))
        for _ in tree_ids:
            probs = self.probability(log_odds)
            hessians = weights * np.maximum(probs * (1 - probs), 1e-12)
            tree, predictions = grower.grow(
                weights * (labels - probs), hessians, params, rng
            )
            log_odds += self.learning_rate * predictions
            yield tree._replace(value=self.learning_rate * tree.value)

    def probability(self, tree_sum: np.ndarray) -> np.ndarray:
        """Return the sigmoid of the summed tree outputs."""
        return 1 / (1 + np.exp(-tree_sum))


TreeModelConfig = Forest | Boosting
ModelConfig = Logistic | TreeModelConfig

FAMILIES: dict[str, type[ModelConfig]] = {
    config_cls.family: config_cls for config_cls in (Logistic, Forest, Boosting)
}
