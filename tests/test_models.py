"""Tests for training, tuning, the registry, experiments and scoring. Tests of pipeline logic use small ensembles."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from crashlake.plans.lake.features import ENRICHED, FeatureSet, build_feature_matrix
from crashlake.plans.lake.queries import accident_frame, silver_usagers
from crashlake.plans.models import (
    benchmark,
    ensembles,
    families,
    queries,
    regression,
)
from crashlake.plans.models.encoding import prepare_training_set
from crashlake.plans.models.ensembles import deserialize_trees
from crashlake.plans.models.families import Boosting, Forest, Logistic
from crashlake.plans.models.model import SeverityModel
from crashlake.plans.models.registry import Registry
from crashlake.plans.models.training import train
from crashlake.plans.service.prediction_log import parse_predictions
from crashlake.sources.literal import create_local_df
from crashlake.sources.scratch import materialize
from crashlake.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

SMALL_BOOSTING = Boosting(trees=8, learning_rate=0.5)
SMALL_FOREST = Forest(trees=5, max_depth=3)
LARGE_DATASET_FEATURES = FeatureSet("many", ("code",), ("speed",))


@pytest.fixture(scope="module")
def matrix(spark, medium_dir):
    return materialize(
        build_feature_matrix(accident_frame(spark, medium_dir)), "matrix"
    )


@pytest.fixture(scope="module")
def many_rows(spark):
    columns = (
        "string(id % 50) AS code",
        "string(id % 25000) AS free_text",
        "double(id % 997) AS speed",
    )
    return spark.range(30_000).selectExpr(
        "id", *columns, "pmod(hash(id), 2000) < id % 997 AS is_grave"
    )


@pytest.fixture(scope="module")
def deployed(matrix):
    return train(matrix, ENRICHED, Boosting())


@pytest.fixture(scope="module")
def staged(spark, deployed, tmp_path_factory):
    registry = Registry(spark, str(tmp_path_factory.mktemp("registry")))
    registry.promote(registry.record(deployed))
    return registry


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, str(tmp_path / "registry"))


def compute_holdout_auc(training_result):
    test = training_result.scored.where("split = 'test'").toPandas()
    n_pos = test.is_grave.sum()
    n_neg = (~test.is_grave).sum()
    return (test.probabilite.rank()[test.is_grave].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def compute_newton_probabilities(train_pdf, eval_pdf, c):
    """Score ``eval_pdf`` with an L2-regularised, class-balanced logistic regression fitted by Newton's method."""

    def build_design_matrix(pdf):
        one_hot = [
            pdf[name] == level
            for name in ENRICHED.categorical
            for level in train_pdf[name].unique()
        ]
        passthrough = [pdf[name] for name in (*ENRICHED.numeric, *ENRICHED.boolean)]
        return np.column_stack([np.ones(len(pdf)), *one_hot, *passthrough]).astype(
            float
        )

    x = build_design_matrix(train_pdf)
    y = train_pdf.is_grave.to_numpy()
    weight = len(y) / (2 * np.where(y, y.sum(), (~y).sum()))
    penalty = np.diag([0.0] + [1 / c] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * (weight * p * (1 - p))) @ x + penalty,
            x.T @ (weight * (p - y)) + penalty @ beta,
        )
    return 1 / (1 + np.exp(-build_design_matrix(eval_pdf) @ beta))


class TestTraining:
    @pytest.mark.parametrize("newton_limit", [regression.MAX_NEWTON_INPUTS, 0])
    def test_logistic_regression_converges_to_reference_solution(
        self, matrix, monkeypatch, newton_limit
    ):
        monkeypatch.setattr(regression, "MAX_NEWTON_INPUTS", newton_limit)
        scored_pdf = train(matrix, ENRICHED, Logistic()).scored.toPandas()
        expected = compute_newton_probabilities(
            matrix.where("split = 'train'").toPandas(), scored_pdf, 1.0
        )
        assert np.abs(scored_pdf.probabilite - expected).max() < 2e-5

    def test_random_forest_meets_minimum_holdout_auc(self, matrix):
        assert compute_holdout_auc(train(matrix, ENRICHED, Forest())) > 0.72

    def test_boosting_meets_minimum_auc_and_tunes_threshold_on_validation_split(
        self, spark, deployed
    ):
        assert compute_holdout_auc(deployed) > 0.74
        pos_scores = (
            deployed.scored.where("split = 'valid' AND is_grave").toPandas().probabilite
        )
        assert deployed.model.threshold == max(
            t / 100 for t in range(1, 100) if (pos_scores >= t / 100).mean() >= 0.8
        )
        importances = (
            deployed.model.importances(spark).orderBy("importance_rank").toPandas()
        )
        assert sorted(importances.feature) == sorted(ENRICHED.columns)
        assert "departement" in list(importances.feature[:3])
        assert (
            importances.importance.sum() == pytest.approx(1)
            and importances.importance.is_monotonic_decreasing
        )

    def test_model_is_independent_of_holdout_labels_and_row_order(self, matrix):
        flipped_df = matrix.withColumn(
            "is_grave", F.expr("is_grave = (split = 'train')")
        ).repartition(5)
        expected_df, actual_df = (
            train(df, ENRICHED, SMALL_FOREST).scored for df in (matrix, flipped_df)
        )
        assert_same_rows(
            collect_sorted_rows(expected_df, "accident_id", "probabilite"),
            collect_sorted_rows(actual_df, "accident_id", "probabilite"),
        )

    def test_respects_min_leaf_size(self, many_rows):
        training_set = prepare_training_set(many_rows, LARGE_DATASET_FEATURES)
        for min_leaf in (5, 99):
            trees = deserialize_trees(
                SeverityModel.fit(training_set, Boosting(4, 12, min_leaf)).parameters
            )
            assert min(tree.rows.min() for tree in trees) == min_leaf

    def test_model_is_independent_of_parallelism(
        self, many_rows, configure, monkeypatch
    ):
        def fit_forest(cores, trees_per_task):
            monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
            monkeypatch.setattr(families, "FOREST_TREES_PER_TASK", trees_per_task)
            configure({"spark.sql.shuffle.partitions": cores})
            model = SeverityModel.fit(
                prepare_training_set(
                    many_rows.repartition(cores), LARGE_DATASET_FEATURES
                ),
                SMALL_FOREST,
            )
            return [tree.value.tolist() for tree in deserialize_trees(model.parameters)]

        assert fit_forest(2, 5) == fit_forest(4, 2)

    def test_trains_on_high_cardinality_feature(self, many_rows):
        model = SeverityModel.fit(
            prepare_training_set(
                many_rows, FeatureSet("wide", ("free_text",), ("speed",))
            ),
            SMALL_BOOSTING,
        )
        assert (
            model.encoder.level_counts == [25_001]
            and model.score(many_rows).dropna().count() == 30_000
        )

    def test_downsampling_keeps_minority_class_and_balances_weights(self, many_rows):
        training_set = prepare_training_set(
            many_rows.withColumn("is_grave", F.expr("id < 300")),
            LARGE_DATASET_FEATURES,
            max_rows=3000,
        )
        majority, minority = collect_sorted_rows(
            training_set.rows.groupBy("label").agg(F.count("*"), F.sum("weight"))
        )
        assert (training_set.size, minority[1], majority[1]) == (
            30_000,
            300,
            pytest.approx(2700, rel=0.1),
        )
        assert majority[2] == pytest.approx(minority[2])

    def test_rejects_single_class_training_set(self, matrix):
        with pytest.raises(ValueError, match="both classes"):
            train(matrix.where("is_grave OR split <> 'train'"), ENRICHED, Logistic())

    @pytest.mark.parametrize(
        "recipe",
        [Logistic(), SMALL_FOREST, SMALL_BOOSTING],
        ids=lambda recipe: recipe.family,
    )
    def test_handles_edge_case_and_unseen_categories(self, spark, recipe):
        rows = [
            ("train", "", True),
            ("train", None, False),
            ("train", "__unknown", False),
            ("test", "new", True),
        ]
        df = create_local_df(spark, rows, "split string, code string, is_grave boolean")
        assert (
            0
            < train(df, FeatureSet("tiny", ("code",)), recipe)
            .scored.first()
            .probabilite
            < 1
        )

    def test_distinguishes_null_from_zero(self, spark):
        columns = (
            "if(id < 200, 'train', 'test') AS split",
            "'a' AS code",
            "if(id % 2 = 0, NULL, 0d) AS flow",
        )
        df = spark.range(204).selectExpr(*columns, "id % 2 = 0 AS is_grave")
        assert (
            compute_holdout_auc(
                train(
                    df, FeatureSet("gaps", ("code",), sparse=("flow",)), SMALL_BOOSTING
                )
            )
            == 1
        )


class TestSearch:

    def test_batched_trial_scores_match_fitted_model(self, matrix, monkeypatch):
        monkeypatch.setattr(ensembles, "ROWS_PER_SCORING_TASK", 500)
        training_set = prepare_training_set(matrix.where("split = 'train'"), ENRICHED)
        test_df = matrix.where("split = 'test'")
        recipes = [SMALL_BOOSTING, replace(SMALL_BOOSTING, max_depth=5)]
        expected = [
            (index, row.is_grave, row.probabilite)
            for index, recipe in enumerate(recipes)
            for row in SeverityModel.fit(training_set, recipe).score(test_df).collect()
        ]
        assert_same_rows(
            ensembles.fit_and_score(training_set, recipes, test_df).collect(), expected
        )

    def test_rows_are_replicated_to_tasks_in_batches(self, many_rows):
        trials_df = ensembles.fit_and_score(
            prepare_training_set(many_rows, LARGE_DATASET_FEATURES),
            [SMALL_FOREST, SMALL_BOOSTING],
            many_rows,
        )
        explode_nodes = [
            line
            for line in get_physical_plan(trials_df).splitlines()
            if "Generate explode" in line
        ]
        assert explode_nodes and not any("vector" in line for line in explode_nodes)
        assert collect_sorted_rows(trials_df.groupBy("recipe").count()) == [
            (0, 30_000),
            (1, 30_000),
        ]


class TestPromotion:
    @pytest.mark.parametrize(
        ("metrics", "promotions"),
        [
            (
                [(0.85, 0.60), (0.70, 0.90), (0.82, 0.75)],
                ["not_selected", "not_selected", "promoted"],
            ),
            (
                [(0.82, 0.75), (0.70, 0.90), (0.82, 0.75)],
                ["not_servable", "not_selected", "not_selected"],
            ),
            (
                [(0.60, 0.50), (0.60, 0.90), (0.75, 0.40)],
                ["not_selected", "not_selected", "below_gates"],
            ),
        ],
    )
    def test_selects_best_run_by_recall_then_f1_then_family_order(
        self, spark, metrics, promotions
    ):
        families = [Logistic.family, Forest.family, Boosting.family]
        rows = [(family, *pair) for family, pair in zip(families, metrics, strict=True)]
        runs_df = create_local_df(
            spark, rows, "family string, recall double, f1_macro double"
        )
        result_df = benchmark.select_best_run(
            runs_df.withColumn(
                "meets_gates", F.expr("recall >= 0.8 AND f1_macro >= 0.7")
            )
        )
        assert dict(collect_sorted_rows(result_df, "family", "promotion")) == dict(
            zip(families, promotions, strict=True)
        )

    def test_reloaded_model_returns_same_predictions(self, staged, deployed, matrix):
        loaded = staged.load_alias()
        assert (loaded.version, loaded.model.recipe, loaded.model.features) == (
            1,
            Boosting(),
            ENRICHED,
        )
        assert collect_sorted_rows(loaded.model.decide(matrix)) == collect_sorted_rows(
            deployed.model.decide(matrix)
        )

    def test_alias_updates_only_when_model_meets_promotion_thresholds(
        self, matrix, registry
    ):
        learnable_df = matrix.withColumn(
            "is_grave", F.col("agglomeration") != F.col("flag_2roues_motorise")
        )
        attempts = [
            (matrix, True, 0),
            (learnable_df, False, 0),
            (learnable_df, True, 1),
            (matrix, True, 1),
        ]
        for df, promote, expected_version in attempts:
            benchmark.compare_models(
                df, registry, [SMALL_BOOSTING], "enriched", promote
            )
            assert (
                registry.load_alias().version if registry.has_alias() else 0
            ) == expected_version
        assert registry.runs().count() == 4
