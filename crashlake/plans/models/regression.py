"""Fit multiple logistic regressions at once on the full training set, with one-hot encoded categorical features.

Coefficient order: the levels of each categorical feature, then the remaining vector slots, then the intercept.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.array_sum import sum_over_tasks
from crashlake.plans.evaluation.scores import SCORE_COLUMNS
from crashlake.plans.lake.features import LABEL
from crashlake.plans.models.encoding import (
    TrainingSet,
    vectors_to_matrix,
    get_slot_feature_names,
)
from crashlake.plans.models.families import Logistic

# Newton's method takes about ten passes but needs a full Hessian per model. Wider models use L-BFGS (same optimum).
MAX_NEWTON_INPUTS = 1000
_ROWS_AT_ONCE = 4096
_MAX_PASSES = 100
_TOLERANCE = 1e-5


def fit_regressions(train_set: TrainingSet, configs: Sequence[Logistic]) -> np.ndarray:
    """Fit the regressions and return one row of coefficients per config."""
    level_counts = train_set.encoder.level_counts
    n_coefs = (
        sum(level_counts)
        + len(get_slot_feature_names(train_set.encoder.features))
        - len(level_counts)
        + 1
    )
    if n_coefs <= MAX_NEWTON_INPUTS:
        return _fit_newton(
            train_set, np.array([config.c for config in configs]), n_coefs
        )
    return np.array([_fit_lbfgs(train_set, config.c) for config in configs])


def predict_probabilities(
    coefficients: np.ndarray, level_counts: Sequence[int], vector: Column
) -> Column:
    """Return an array column with one predicted probability per row of ``coefficients``."""

    @F.arrow_udf("array<double>")
    def regression_probabilities(vectors: pa.Array) -> pa.Array:
        indices, values = _inputs(vectors_to_matrix(vectors), level_counts)
        log_odds = sum(
            coefficients.T[indices[:, slot]] * values[:, slot, None]
            for slot in range(values.shape[1])
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(coefficients), _sigmoid(log_odds).ravel()
        )

    return regression_probabilities(vector)


def fit_and_score(
    train_set: TrainingSet, configs: Sequence[Logistic], rows: DataFrame
) -> DataFrame:
    """Fit each config and return its index (``recipe``), the label and the probability for every input row."""
    scores = predict_probabilities(
        fit_regressions(train_set, configs),
        train_set.encoder.level_counts,
        F.col("vector"),
    )
    return train_set.encoder.encode(rows).select(
        LABEL, F.posexplode(scores).alias("recipe", SCORE_COLUMNS.score)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _inputs(
    vectors: np.ndarray, level_counts: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse design matrix as coefficient indices and values per row and slot, including the intercept."""
    values = np.column_stack([vectors, np.ones(len(vectors))])
    widths = np.array([*level_counts, *[1] * (values.shape[1] - len(level_counts))])
    is_categorical = np.arange(values.shape[1]) < len(level_counts)
    return np.cumsum(widths) - widths + np.where(is_categorical, values, 0).astype(
        np.int64
    ), np.where(is_categorical, 1, values)


def _fit_newton(train_set: TrainingSet, c: np.ndarray, n_coefs: int) -> np.ndarray:
    """Fit all models with Newton's method, sharing each pass over the data. Halve any step that increases the loss."""
    penalty = (np.arange(n_coefs) < n_coefs - 1) / c[:, None]
    best_coefs = np.zeros((len(c), n_coefs))
    step = np.zeros((len(c), n_coefs))
    best_loss = np.full(len(c), np.inf)
    unconverged = np.arange(len(c))
    for _ in range(_MAX_PASSES):
        candidates = (best_coefs + step)[unconverged]
        for i, coefs, sums in zip(
            unconverged,
            candidates,
            _compute_loss_derivatives(train_set, candidates),
            strict=True,
        ):
            loss = sums[-1, 0] + penalty[i] @ coefs**2 / 2
            if loss <= best_loss[i] * (1 + 1e-12):
                best_coefs[i], best_loss[i] = coefs, loss
                step[i] = -np.linalg.solve(
                    sums[:n_coefs] + np.diag(penalty[i]),
                    sums[n_coefs] + penalty[i] * coefs,
                )
            else:
                step[i] /= 2
        if not len(
            unconverged := np.flatnonzero(np.abs(step).max(axis=1) > _TOLERANCE)
        ):
            return best_coefs + step
    raise ArithmeticError(
        f"the logistic regression did not converge for c = {c[unconverged]}"
    )


def _compute_loss_derivatives(
    train_set: TrainingSet, coefficients: np.ndarray
) -> np.ndarray:
    """Return the log loss Hessian for each coefficient vector, with the gradient and the loss appended as two rows."""
    level_counts = train_set.encoder.level_counts
    n_coefs = coefficients.shape[1]
    shape = len(coefficients), n_coefs + 2, n_coefs

    def aggregate_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for chunk in (
            batch.slice(offset, _ROWS_AT_ONCE)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_AT_ONCE)
        ):
            design = np.zeros((len(chunk), n_coefs))
            labels = chunk["label"].to_numpy()
            weights = chunk["weight"].to_numpy()
            np.put_along_axis(
                design,
                *_inputs(vectors_to_matrix(chunk["vector"]), level_counts),
                axis=1,
            )
            for model_sums, log_odds in zip(sums, coefficients @ design.T, strict=True):
                probs = _sigmoid(log_odds)
                weighted_design = (
                    design * np.sqrt(weights * probs * (1 - probs))[:, None]
                )
                model_sums[:n_coefs] += weighted_design.T @ weighted_design
                model_sums[n_coefs] += (weights * (probs - labels)) @ design
                model_sums[-1] += weights @ (
                    np.logaddexp(0, log_odds) - labels * log_odds
                )
        return sums

    return sum_over_tasks(train_set.rows, aggregate_partition, shape)


def _fit_lbfgs(train_set: TrainingSet, c: float) -> np.ndarray:
    slot_cols = [
        f"slot_{index}"
        for index in range(len(get_slot_feature_names(train_set.encoder.features)))
    ]
    categorical_cols = slot_cols[: len(train_set.encoder.level_counts)]
    one_hot_cols = [f"hot_{name}" for name in categorical_cols]
    # Spark normalises the loss by the sum of the weights, which equals the row count.
    reg_param = 1 / (c * train_set.size)
    stages = [
        OneHotEncoder(
            inputCols=categorical_cols,
            outputCols=one_hot_cols,
            handleInvalid="keep",
            dropLast=False,
        ),
        VectorAssembler(
            inputCols=[*one_hot_cols, *slot_cols[len(one_hot_cols) :]],
            outputCol="features",
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=1000,
            tol=1e-11,
        ),
    ]
    train_df = train_set.rows.withColumns(
        {name: F.col("vector")[index] for index, name in enumerate(slot_cols)}
    )
    model = Pipeline(stages=stages).fit(train_df).stages[-1]
    return np.append(model.coefficients.toArray(), model.intercept)
