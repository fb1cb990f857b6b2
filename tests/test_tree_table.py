"""Tests that DataFrame-backed trees produce the same results as in-memory trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.functions.campaign import is_target_churner
from panelkit.learning import scoring, tree_table
from panelkit.learning.boosting import GradientBoosting
from panelkit.learning.learners import RandomForest, Tree, estimate_max_nodes
from panelkit.learning.trees import TreeModel
from panelkit.schema import CUSTOMER
from tests.helpers import assert_same_model, local

FOREST = RandomForest(trees=103, min_split=8)


@pytest.fixture(scope="module")
def in_memory(matrix):
    return FOREST.fit(matrix, is_target_churner(), seed=3)


@pytest.fixture(scope="module")
def as_table(matrix):
    return FOREST.fit_table(matrix, is_target_churner(), seed=3)


def _collect_tree_model(trees) -> TreeModel:
    return TreeModel.from_nodes(trees.names, trees.nodes.toArrow())


def test_join_based_pruning_matches_in_memory_pruning(as_table, in_memory):
    pruned = as_table.cut_at(F.col("feature") == "canarito_1")
    expected = in_memory.cut_at(in_memory.splits_on("canarito_1"))
    assert_same_model(_collect_tree_model(pruned), expected)
    assert list(local(pruned.nodes, "tree_no", "node")["depth"]) == list(
        expected.nodes["depth"]
    )
    assert expected.nodes["depth"].max() > 4 and 1 in expected.leaves_per_tree()


def test_model_above_broadcast_limit_is_scored_with_joins(matrix, table, monkeypatch):
    large = GradientBoosting(3, max_leaves=5).fit(matrix, is_target_churner())
    small = Tree(max_depth=1).fit(matrix, is_target_churner())
    monkeypatch.setattr(scoring, "MAX_NODES_PER_PASS", 10)
    models = [small, large, small]
    features = np.stack(table["features"])
    scores = local(scoring.with_scores(matrix, models).drop("features"), CUSTOMER)[
        "scores"
    ]
    np.testing.assert_array_equal(
        np.stack(scores).T, [model.predict(features) for model in models]
    )
    staged_scores = local(scoring.with_staged_scores(matrix, large, [2]), CUSTOMER)[
        "prob"
    ]
    np.testing.assert_array_equal(
        staged_scores, large.running_scores(large.leaf_values(features))[:, 2]
    )


@pytest.mark.parametrize(
    "learner",
    [
        Tree(max_leaves=7),
        Tree(min_split=30, complexity=0.01),
        Tree(complexity=1.0),
        RandomForest(6, max_leaves=5),
    ],
    ids=["leaf_limit", "complexity", "only_the_root", "forest"],
)
def test_executor_side_pruning_matches_in_memory_pruning(matrix, learner):
    assert_same_model(
        _collect_tree_model(learner.fit_table(matrix, is_target_churner(), seed=2)),
        learner.fit(matrix, is_target_churner(), seed=2),
    )


@pytest.mark.parametrize(
    "learner",
    [Tree(), Tree(max_depth=3), Tree(min_split=200), RandomForest(4, min_leaf=40)],
)
def test_node_count_stays_within_estimate_on_random_labels(matrix, learner):
    num_nodes = len(learner.fit(matrix, F.hash(CUSTOMER) % 2 == 0).nodes)
    assert 1 < num_nodes <= estimate_max_nodes(learner, matrix.rows)
