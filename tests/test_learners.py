"""Tests for tree models: MLlib parity, pruning, scoring and serialization."""

from dataclasses import dataclass, field, replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from panelkit.functions.campaign import is_target_churner
from panelkit.learning import mllib, scoring
from panelkit.learning.binning import fit_on_shared_bins
from panelkit.learning.learners import RandomForest, EstimatorLearner, Tree
from panelkit.learning.matrix import cached_matrix
from panelkit.operators.labels import select_labelled_months
from panelkit.schema import CLASS, CUSTOMER, KEYS, MONTH
from panelkit.sources.tables import read_panel
from tests.helpers import assert_same_model, local


@pytest.fixture(scope="module")
def full_tree(matrix):
    return Tree().fit(matrix, is_target_churner())


@pytest.mark.parametrize(
    "kind, options",
    [
        (DecisionTreeRegressor, {}),
        (RandomForestRegressor, {"numTrees": 5}),
        (GBTClassifier, {"maxIter": 3}),
    ],
)
def test_scores_match_mllib(matrix, kind, options):
    estimator = kind(**options)
    model = EstimatorLearner(estimator).fit(matrix, is_target_churner(), seed=4)
    labelled_df = matrix.frame.withColumn(
        "label", is_target_churner().cast("double")
    ).coalesce(1)
    score = (
        vector_to_array(F.col("probability"))[1]
        if model.logistic
        else F.col("prediction")
    )
    expected = (
        estimator.setSeed(4)
        .fit(labelled_df)
        .transform(labelled_df)
        .select(CUSTOMER, score.alias("prob"))
    )
    scores = scoring.with_mean_score(matrix, model)
    np.testing.assert_allclose(
        local(scores, CUSTOMER)["prob"], local(expected, CUSTOMER)["prob"]
    )


@pytest.mark.parametrize(
    "count, expected", [(1000, [1.0, 0.0, 0.0, 1.0]), (0, [0.0] * 4)]
)
def test_trees_fit_on_shared_bins_predict_from_raw_values(spark, count, expected):
    df = spark.range(count).selectExpr(
        f"id AS {CUSTOMER}", f"202101 AS {MONTH}", "100 * nullif(id % 10, 0) AS a"
    )
    is_missing_or_high = (F.col(CUSTOMER) % 10).isin(0, 8, 9)
    with cached_matrix(df) as matrix:
        model = fit_on_shared_bins(
            matrix,
            32,
            2,
            lambda binned_matrix, _: Tree().fit(binned_matrix, is_missing_or_high),
        )
    assert (
        list(model.predict(np.array([[np.nan], [100.0], [700.0], [800.0]]))) == expected
    )


def test_preserves_split_for_rare_class(spark):
    imbalanced_df = spark.range(10_000).selectExpr(
        f"id AS {CUSTOMER}", f"202101 AS {MONTH}", "nullif(id % 10, 0) AS a"
    )
    with cached_matrix(imbalanced_df) as matrix:
        model = Tree().fit(matrix, F.col(CUSTOMER) % 100 == 0)
    assert list(model.predict(np.array([[np.nan], [3.0]]))) == [0.1, 0.0]


def test_trees_are_invariant_to_duplicate_features_and_monotonic_transforms(
    spark, planted
):
    original_df = select_labelled_months(read_panel(spark, planted), 202101).select(
        *KEYS, CLASS, "ctrx_quarter"
    )
    transformed_df = original_df.selectExpr(
        *KEYS, CLASS, "ln(ctrx_quarter + 1) AS logged", "exp(ctrx_quarter) AS stretched"
    )
    node_stats = []
    for df in (original_df, transformed_df):
        with cached_matrix(df) as matrix:
            node_stats.append(
                Tree(max_depth=3)
                .fit(matrix, is_target_churner())
                .nodes[["n_rows", "value"]]
                .tolist()
            )
    assert node_stats[0] == node_stats[1]


def test_rejects_reserved_columns_as_features(matrix):
    with pytest.raises(ValueError, match="cannot be features"):
        cached_matrix(matrix.frame, [CLASS])


def test_empty_training_set_produces_constant_model(matrix):
    assert len(RandomForest(trees=3).fit(matrix, F.lit(None)).nodes) == 1


def test_pruning_full_tree_matches_fitting_with_limits(matrix, full_tree, table):
    learner = Tree(max_depth=4, min_split=30)
    values = np.stack(table["features"])
    pruned = learner.trim(full_tree)
    np.testing.assert_array_equal(
        pruned.predict(values), learner.fit(matrix, is_target_churner()).predict(values)
    )
    assert pruned.nodes["n_rows"][pruned.is_split].min() >= 30
    leaf_churn_rates = (
        (table[CLASS] == "BAJA+2").groupby(pruned.reach(values)[:, 0]).transform("mean")
    )
    np.testing.assert_allclose(pruned.predict(values), leaf_churn_rates)


def test_cost_complexity_pruning_finds_optimal_subtree(full_tree):
    def max_penalized_gain(index: int) -> float:
        node = full_tree.nodes[index]
        if node["left"] < 0:
            return 0
        return max(
            0,
            node["gain"]
            - 0.8
            + max_penalized_gain(node["left"])
            + max_penalized_gain(node["right"]),
        )

    pruned = full_tree.cut_unprofitable(0.8)
    assert 1 < len(pruned.nodes) < len(full_tree.nodes)
    assert (pruned.nodes["gain"][pruned.is_split] - 0.8).sum() == pytest.approx(
        max_penalized_gain(0)
    )


def test_forest_is_reproducible_after_unpersist(spark, planted):
    with cached_matrix(
        select_labelled_months(read_panel(spark, planted), 202102)
    ) as matrix:
        original = RandomForest(trees=3, max_depth=4).fit(
            matrix, is_target_churner(), seed=1
        )
        matrix.frame.unpersist(blocking=True)
        refitted = RandomForest(trees=3, max_depth=4).fit(
            matrix, is_target_churner(), seed=1
        )
    assert (
        original.nodes[["feature", "n_rows", "value"]].tolist()
        == refitted.nodes[["feature", "n_rows", "value"]].tolist()
    )


def test_max_leaves_applies_to_every_tree(matrix, full_tree):
    assert list(Tree(max_leaves=7).trim(full_tree).leaves_per_tree()) == [7]
    assert (
        list(
            RandomForest(trees=4, max_leaves=5)
            .fit(matrix, is_target_churner())
            .leaves_per_tree()
        )
        == [5] * 4
    )


def test_models_exceeding_broadcast_limit_are_scored_in_multiple_passes(
    matrix, full_tree, table, monkeypatch
):
    models = [full_tree, Tree(max_depth=1).trim(full_tree), full_tree]
    monkeypatch.setattr(scoring, "MAX_NODES_PER_PASS", len(full_tree.nodes) + 3)
    scores = local(scoring.with_scores(matrix, models).drop("features"), CUSTOMER)[
        "scores"
    ]
    np.testing.assert_array_equal(
        np.stack(scores).T,
        [model.predict(np.stack(table["features"])) for model in models],
    )


def test_in_memory_tree_transfer_matches_file_based_transfer(
    matrix, full_tree, monkeypatch
):
    monkeypatch.setattr(mllib, "_MOST_NODES_AS_TEXT", 0)
    assert_same_model(Tree().fit(matrix, is_target_churner()), full_tree)


def test_deep_trees_are_pruned_to_min_split_before_collect(matrix, full_tree):
    fields = ["depth", "feature", "left", "right", "n_rows", "value"]
    learner = Tree(min_split=40)
    assert (
        learner.fit(matrix, is_target_churner()).nodes[fields].tolist()
        == learner.trim(full_tree).nodes[fields].tolist()
    )


@dataclass(frozen=True)
class _RecordingLearner:
    tree: Tree
    fits: list = field(default_factory=list, repr=False)

    def fit(self, *args):
        self.fits.append(self.tree.fit(*args))
        return self.fits[-1]
