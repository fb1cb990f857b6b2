"""Tests for level-wise random forest training on binned features."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.functions.campaign import is_churner
from panelkit.learning import levels, mllib, splits
from panelkit.learning.binning import Bins
from panelkit.learning.learners import RandomForest
from panelkit.learning.matrix import FeatureMatrix
from panelkit.learning.trees import TreeModel
from panelkit.schema import CLASS, CUSTOMER
from tests.helpers import assert_same_model


@pytest.fixture(autouse=True)
def without_mllib(monkeypatch):
    monkeypatch.setattr(levels, "ROWS_WORTH_LEVELS", 0)
    monkeypatch.delattr(mllib, "_fit")


def assert_best_splits(tree, values, edges, target, weight, limits):
    """Check each node's statistics against its rows, and its gain against a brute-force search of all bin edges."""
    split_masks = np.array(
        [
            column <= edge
            for column, feature_edges in zip(values.T, edges)
            for edge in feature_edges
        ]
    )

    def check_node(node, row_mask):
        total_weight = weight[row_mask].sum()
        positive_weight = (weight * target)[row_mask].sum()
        assert node["n_rows"] == row_mask.sum() and node["value"] == pytest.approx(
            positive_weight / total_weight
        )
        left_masks = split_masks & row_mask
        left_masks = left_masks[
            np.minimum(left_masks.sum(axis=1), row_mask.sum() - left_masks.sum(axis=1))
            >= limits.min_leaf
        ]
        left_weights = left_masks @ weight
        left_positive_weights = left_masks @ (weight * target)
        gains = (
            left_positive_weights**2 / left_weights
            + (positive_weight - left_positive_weights) ** 2
            / (total_weight - left_weights)
            - positive_weight**2 / total_weight
        )
        can_split = (
            node["depth"] < limits.max_depth and row_mask.sum() >= limits.min_split
        )
        assert node["gain"] == pytest.approx(
            gains.max(initial=0) if can_split else 0, abs=1e-9
        )
        if node["feature"] >= 0:
            goes_left = values[:, node["feature"]] <= node["threshold"]
            check_node(tree.nodes[node["left"]], row_mask & goes_left)
            check_node(tree.nodes[node["right"]], row_mask & ~goes_left)

    assert len(tree.nodes) > 3
    check_node(tree.nodes[0], weight > 0)


@pytest.fixture(scope="module")
def plain(matrix, table):
    """Return the feature values, bin edges and target."""
    return (
        np.stack(table["features"]),
        Bins.of(matrix, 32).edges,
        (table[CLASS] != "CONTINUA").to_numpy(),
    )


def _collect_tree_model(trees) -> TreeModel:
    return TreeModel.from_nodes(trees.names, trees.nodes.toArrow())


def test_every_split_maximizes_weighted_gain(matrix, table, plain):
    forest = RandomForest(
        1, max_depth=9, min_split=7, min_leaf=2, features_per_split=1.0, bootstrap=False
    )
    tree = forest.fit(
        matrix, F.when(F.col(CUSTOMER) % 5 > 0, is_churner()), F.col(CUSTOMER) % 7 / 4
    )
    assert_best_splits(
        tree,
        *plain,
        ((table[CUSTOMER] % 5 > 0) * (table[CUSTOMER] % 7) / 4).to_numpy(),
        forest
    )


def test_trees_are_independent_of_partitioning_and_batch_size(matrix, monkeypatch):
    forest = RandomForest(12, max_depth=8)
    repartitioned = FeatureMatrix(matrix.frame.repartition(3), matrix.names)
    expected = forest.fit(matrix, is_churner(), seed=1)
    sample_sizes = expected.nodes["n_rows"][expected.roots]
    assert (
        sample_sizes.mean() == pytest.approx(matrix.rows, rel=0.05)
        and len(set(sample_sizes)) > 6
    )
    assert len(set(expected.nodes["feature"][expected.roots])) > 1
    monkeypatch.setattr(splits, "_SUMS_PER_STEP", 400)
    for values_per_bundle in (0, 800):
        monkeypatch.setattr(levels, "VALUES_PER_BUNDLE", values_per_bundle)
        assert_same_model(
            _collect_tree_model(forest.fit_table(repartitioned, is_churner(), seed=1)),
            expected,
        )


def test_fitting_with_max_leaves_matches_pruning_full_forest(matrix):
    params = {"trees": 5, "row_share": 0.6, "bootstrap": False}
    model = RandomForest(max_leaves=7, **params).fit(matrix, is_churner(), seed=2)
    assert_same_model(
        model, RandomForest(**params).fit(matrix, is_churner(), seed=2).cut_to_leaves(7)
    )
    assert model.nodes["n_rows"][model.roots] == pytest.approx(
        0.6 * matrix.rows, rel=0.15
    )


def test_forest_without_labelled_rows_predicts_zero(matrix, plain):
    assert (
        not RandomForest(3)
        .fit(matrix, F.lit(None).cast("boolean"))
        .predict(plain[0])
        .any()
    )
