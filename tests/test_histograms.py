"""Tests for histogram-based gradient boosting against a reference Newton boosting implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.functions.campaign import is_churner
from panelkit.learning import boosting, histograms, newton
from panelkit.learning.binning import Bins
from panelkit.learning.boosting import (
    GradientBoosting,
    BoostingRun,
    FitSpec,
    CanaryBoosting,
    fit_models,
)
from panelkit.schema import CLASS, CUSTOMER
from tests.helpers import assert_same_model
from tests.test_boosting import _make_range_matrix, _reference_newton_steps


@pytest.fixture(autouse=True)
def in_several_blocks_without_mllib(monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_WORTH_HISTOGRAMS", 0)
    monkeypatch.setattr(boosting, "_VALUES_WORTH_A_TASK", 2400)
    monkeypatch.setattr(boosting, "ROUNDS_PER_STRETCH", 2)
    monkeypatch.delattr(newton, "fit_rows")


@pytest.mark.parametrize(
    "limits", [{}, {"_SUMS_PER_JOB": 0, "_SUMS_KEPT": 0, "_MOST_SUMMANDS": 2}]
)
def test_each_round_matches_reference_newton_steps(matrix, table, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(histograms, name, limit)
    learner = GradientBoosting(3, learning_rate=0.2, max_leaves=6, min_leaf=15, bins=8)
    train_pdf = table[table[CUSTOMER] % 5 > 0]
    model = learner.fit(
        matrix,
        F.when(F.col(CUSTOMER) % 5 > 0, is_churner()),
        1 + F.col(CUSTOMER) % 1009 / 1009,
    )
    target = (train_pdf[CLASS] != "CONTINUA").to_numpy()
    weight = 1 + train_pdf[CUSTOMER].to_numpy() % 1009 / 1009
    values = np.stack(train_pdf["features"])
    edges = Bins.of(matrix, 8).edges
    base_rate = np.average(target, weights=weight)
    margin = np.full(len(values), np.log(base_rate / (1 - base_rate)))
    assert len(model.roots) == 3
    for actual in model.leaf_values(values).T:
        prob = 1 / (1 + np.exp(-margin))
        steps = 0.2 * _reference_newton_steps(
            values, edges, weight * (target - prob), weight * prob * (1 - prob), learner
        )
        np.testing.assert_allclose(actual, steps, atol=1e-9)
        margin += steps


@pytest.mark.parametrize("positives, expected", [((0, 8, 9), "+--+"), ((0, 1), "++--")])
def test_learns_split_direction_for_missing_values(spark, positives, expected):
    with _make_range_matrix(spark, 200, "nullif(id % 10, 0) AS a") as matrix:
        model = GradientBoosting(3, 1.0).fit(
            matrix, (F.col(CUSTOMER) % 10).isin(*positives)
        )
    probs = model.predict(np.array([[np.nan], [1], [7], [8]]))
    assert (
        "".join(np.where(probs > 0.5, "+", "-")) == expected
        and list(model.leaves_per_tree()) == [2] * 3
    )


def test_resumed_individual_fits_match_uninterrupted_joint_fit(matrix):
    learners = GradientBoosting(
        5, max_leaves=4, feature_share=0.7, bins=8
    ), CanaryBoosting(5, feature_share=1.0, bins=8)
    specs = [FitSpec(learner, is_churner(), seed=1) for learner in learners]
    for spec, expected in zip(specs, fit_models(matrix, specs), strict=True):
        with BoostingRun(matrix, [spec], [expected.each_tree()[:3]]) as run:
            assert_same_model(run.grow()[0], expected)
    assert len(expected.roots) == 5 and not expected.splits_on("canarito").any()


@pytest.mark.parametrize(
    "learner",
    [
        GradientBoosting(2, max_leaves=40, min_leaf=10),
        CanaryBoosting(2, 1.0, 0.1, 10, 1.0),
    ],
)
def test_task_local_subtrees_produce_same_tree_in_fewer_passes(
    spark, monkeypatch, learner
):
    original_total, passes = histograms._total, []
    monkeypatch.setattr(
        histograms, "_total", lambda *args: passes.append(1) or original_total(*args)
    )
    target = F.hash(CUSTOMER) % 3 == 0
    weight = 1 + F.sqrt(CUSTOMER) % 1
    features = [
        f"nullif(pmod(hash(id, '{name}'), 20), 0) AS {name}"
        for name in (*"abcdefghijk", "canarito_1")
    ]
    with _make_range_matrix(spark, 1200, *features) as matrix:
        subtree_model = learner.fit(matrix, target, weight)
        subtree_passes = len(passes)
        monkeypatch.setattr(histograms, "_BRANCH_SHARE", 0, raising=False)
        baseline_model = learner.fit(matrix, target, weight)
    assert subtree_passes < len(passes) - subtree_passes and list(
        subtree_model.leaves_per_tree()
    ) == list(baseline_model.leaves_per_tree())
    for field in ("n_rows", "gain", "value"):
        np.testing.assert_allclose(
            np.sort(subtree_model.nodes[field]),
            np.sort(baseline_model.nodes[field]),
            atol=1e-9,
        )
