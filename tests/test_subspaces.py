"""Tests for random subspace ensembles, where each tree is trained on its own feature subset."""

import numpy as np

from panelkit.functions.campaign import is_churner
from panelkit.learning import learners, levels, mllib
from panelkit.operators.canaries import sample_features


def test_batched_tree_training_matches_individual_mllib_fits(
    matrix, table, monkeypatch
):
    learner = learners.Tree(3, min_split=50, min_leaf=20)
    features = np.stack(table["features"])
    subspaces = [sample_features(matrix.names, 0.5, seed) for seed in range(5)]
    expected = learners.fit_on_subspaces(learner, matrix, is_churner(), subspaces)
    monkeypatch.setattr(levels, "ROWS_WORTH_LEVELS", 0)
    monkeypatch.setattr(learners, "_TREES_PER_FIT", 3)
    monkeypatch.delattr(mllib, "_fit")
    actual = learners.fit_on_subspaces(learner, matrix, is_churner(), subspaces)
    np.testing.assert_allclose(
        actual.leaf_values(features), expected.leaf_values(features)
    )
    assert all(
        tree.used_names <= set(subspace)
        for tree, subspace in zip(actual.each_tree(), subspaces, strict=True)
    )
