"""Tests for random forests trained on caller-supplied bootstrap counts."""

import numpy as np
from pyspark.sql import functions as F

from panelkit.functions.campaign import is_churner
from panelkit.learning import learners, mllib
from panelkit.learning.binning import Bins
from panelkit.schema import CLASS, CUSTOMER
from tests.test_levels import _collect_tree_model, assert_best_splits


def test_each_tree_uses_its_bootstrap_counts_without_a_separate_fit(
    matrix, table, monkeypatch
):
    monkeypatch.delattr(mllib, "_fit")
    monkeypatch.setattr(learners, "_TREES_PER_FIT", 2)
    forest = learners.RandomForest(3, max_depth=7, features_per_split=1.0)
    moduli = (3, 4, 5)
    trees = forest.fit_on_draws(
        matrix,
        is_churner(),
        F.array(*(F.col(CUSTOMER) % modulus for modulus in moduli)),
    )
    reference_inputs = (
        np.stack(table["features"]),
        Bins.of(matrix, 32).edges,
        (table[CLASS] != "CONTINUA").to_numpy(),
    )
    for tree, modulus in zip(
        _collect_tree_model(trees).each_tree(), moduli, strict=True
    ):
        assert_best_splits(
            tree, *reference_inputs, table[CUSTOMER].to_numpy() % modulus, forest
        )
