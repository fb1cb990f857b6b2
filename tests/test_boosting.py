"""Tests for gradient boosting: reference Newton steps, binning, SQL scoring, joint training and checkpointing."""

import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.functions.campaign import is_target_churner, is_churner
from panelkit.learning import boosting, newton, scoring
from panelkit.learning.binning import Bins
from panelkit.learning.boosting import (
    GradientBoosting,
    FitSpec,
    CanaryBoosting,
    fit_models,
)
from panelkit.learning.learners import RandomForest
from panelkit.learning.matrix import MISSING_SENTINEL, cached_matrix
from panelkit.schema import CLASS, CUSTOMER, MONTH
from tests.helpers import assert_same_model, local, pairwise_auc


def _make_range_matrix(spark, num_rows: int, *features: str):
    return cached_matrix(
        spark.range(num_rows).selectExpr(
            f"id AS {CUSTOMER}", f"202101 AS {MONTH}", *features
        )
    )


def _reference_newton_steps(values, edges, gradient, hessian, learner):
    """Return each row's Newton step from a best-first tree, trying every bin edge with missing values on either side."""
    left_masks = [
        np.where(column > MISSING_SENTINEL, column <= edge, missing_left)
        for column, column_edges in zip(values.T, edges)
        for edge, missing_left in product(np.unique(column_edges), (True, False))
    ]

    def score(mask):
        return gradient[mask].sum() ** 2 / hessian[mask].sum()

    def find_best_split(mask):
        candidates = [(mask & left, mask & ~left) for left in left_masks]
        valid_splits = [
            children
            for children in candidates
            if min(child.sum() for child in children) >= learner.min_leaf
        ]
        gains = [
            (sum(map(score, children)) - score(mask), children)
            for children in valid_splits
        ]
        return mask, *max(gains, key=lambda split: split[0], default=(0, ()))

    leaves = [find_best_split(np.ones(len(values), bool))]
    while len(leaves) < learner.max_leaves and leaves[-1][1] > 0:
        leaves = sorted(
            [*leaves[:-1], *map(find_best_split, leaves[-1][2])],
            key=lambda leaf: leaf[1],
        )
    return sum(
        mask * gradient[mask].sum() / hessian[mask].sum() for mask, _, _ in leaves
    )


@pytest.mark.parametrize(
    "levels", [2, 30], ids=["grown_in_instalments", "grown_at_once"]
)
def test_each_round_matches_reference_newton_steps(matrix, table, monkeypatch, levels):
    monkeypatch.setattr(newton, "MAX_DEPTH", levels)
    monkeypatch.setattr(boosting, "ROUNDS_PER_STRETCH", 2)
    learner = GradientBoosting(4, learning_rate=0.2, max_leaves=6, min_leaf=15, bins=8)
    values = np.stack(table["features"])
    model = learner.fit(matrix, is_churner(), 1 + F.col(CUSTOMER) % 1009 / 1009)
    target = (table[CLASS] != "CONTINUA").to_numpy()
    weight = 1 + table[CUSTOMER].to_numpy() % 1009 / 1009
    edges = Bins.of(matrix, 8).edges
    base_rate = np.average(target, weights=weight)
    margin = np.full(len(values), np.log(base_rate / (1 - base_rate)))
    assert len(model.roots) == 4
    for actual in model.leaf_values(values).T:
        prob = 1 / (1 + np.exp(-margin))
        steps = 0.2 * _reference_newton_steps(
            values, edges, weight * (target - prob), weight * prob * (1 - prob), learner
        )
        np.testing.assert_allclose(actual, steps, atol=1e-9)
        margin += steps


@pytest.mark.parametrize(
    "positives, expected", [((0, 8, 9), "+--+"), ((0, 1), "++--"), ((0,), "+---")]
)
def test_learns_default_direction_for_missing_values(spark, positives, expected):
    with _make_range_matrix(spark, 200, "nullif(id % 10, 0) AS a") as matrix:
        model = GradientBoosting(2, 1.0, max_leaves=2).fit(
            matrix, (F.col(CUSTOMER) % 10).isin(*positives)
        )
    probs = model.predict(np.array([[np.nan], [1], [7], [8]]))
    assert "".join(np.where(probs > 0.5, "+", "-")) == expected


def test_splits_on_very_rare_binary_feature(spark):
    with _make_range_matrix(
        spark, 60_000, "int(id IN (7, 50007)) AS rare", "id % 100 AS other"
    ) as matrix:
        model = GradientBoosting(1, max_leaves=2, min_leaf=1).fit(
            matrix, F.col(CUSTOMER).isin(7, 50_007)
        )
    assert model.used_names == {"rare"} and list(model.nodes["n_rows"]) == [
        60_000,
        59_998,
        2,
    ]


def test_equal_frequency_bins_handle_missing_and_frequent_values(spark):
    features = (
        "id AS even",
        "if(id < 500, NULL, id) AS holed",
        "if(id < 900, 0, id - 950) AS sparse",
        "1 AS constant",
    )
    with _make_range_matrix(spark, 1000, *features) as matrix:
        bins = Bins.of(matrix, 5)
    assert bins.edges[:2, :4].tolist() == [
        [199.5, 399.5, 599.5, 799.5],
        [MISSING_SENTINEL / 2, 624.5, 749.5, 874.5],
    ]
    assert {-0.5, 0.5} <= set(bins.edges[2])
    assert list(bins.varies) == [True, True, True, False] and list(
        bins.has_missing
    ) == [False, True, False, False]


def test_empty_input_produces_no_trees(spark):
    with _make_range_matrix(spark, 0, "id AS a") as matrix:
        assert len(GradientBoosting().fit(matrix, F.col(CUSTOMER) > 0).nodes) == 0


def test_jointly_fitted_models_match_individually_fitted_models(matrix, monkeypatch):
    learner = GradientBoosting(3, max_leaves=4, feature_share=0.6, row_share=0.8)
    outside_fold = F.col(CUSTOMER) % 3 > 0
    specs = [
        FitSpec(learner, is_churner(), seed=1),
        FitSpec(learner, is_churner(), seed=2),
        FitSpec(
            replace(learner, rounds=1),
            F.when(outside_fold, is_target_churner()),
            F.lit(2),
            seed=1,
        ),
        FitSpec(learner, F.lit(False)),
    ]
    individual_models = matrix.fit_each(
        lambda spec: spec.learner.fit(matrix, spec.target, spec.weight, spec.seed),
        specs,
    )
    monkeypatch.setattr(boosting, "ROUNDS_PER_STRETCH", 2)
    for actual, expected in zip(
        fit_models(matrix, specs), individual_models, strict=True
    ):
        assert_same_model(actual, expected)
    assert [len(model.roots) for model in individual_models] == [3, 3, 1, 0]
    assert list(individual_models[0].nodes["value"]) != list(
        individual_models[1].nodes["value"]
    )


def test_boosting_round_uses_no_python_workers(matrix, monkeypatch, capsys):
    original_fit_rows = newton.fit_rows
    monkeypatch.setattr(
        newton,
        "fit_rows",
        lambda tree, df, names: df.explain() or original_fit_rows(tree, df, names),
    )
    GradientBoosting(2, max_leaves=2).fit(matrix, is_target_churner())
    plans = capsys.readouterr().out
    assert plans.count("InMemoryTableScan") == 2 and not re.search(
        "Python|Arrow", plans
    )


def test_sql_and_arrow_paths_return_same_scores_and_leaves(matrix, monkeypatch, capsys):
    models = [
        GradientBoosting(3, 0.3, 12, 5).fit(matrix, is_churner()),
        RandomForest(3, max_depth=4).fit(matrix, is_target_churner()),
    ]
    models[0].nodes["missing_left"][::2] = False
    models.append(GradientBoosting().fit(matrix, F.lit(True)))

    def run_scoring():
        dfs = scoring.with_scores(matrix, models), scoring.with_leaves(
            matrix, models[1]
        )
        outputs = [
            np.stack(local(df.drop("features"), CUSTOMER).iloc[:, -1]) for df in dfs
        ]
        return outputs, [
            "Arrow" in (df.explain() or capsys.readouterr().out) for df in dfs
        ]

    sql_outputs, uses_arrow = run_scoring()
    assert uses_arrow == [False, False] and "mpayroll" in models[0].used_names
    monkeypatch.setattr(scoring, "MAX_STEPS_IN_SQL", 0)
    arrow_outputs, uses_arrow = run_scoring()
    assert uses_arrow == [True, True]
    for actual, expected in zip(sql_outputs, arrow_outputs):
        np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_canary_boosting_stops_early_and_never_splits_on_canaries(matrix, table):
    model = CanaryBoosting(max_rounds=40, leaf_bound=0.8, feature_share=1.0).fit(
        matrix, is_churner(), seed=1
    )
    values = np.stack(table["features"])
    churned = (table[CLASS] != "CONTINUA").to_numpy()
    assert 1 < len(model.roots) < 40 and not model.splits_on("canarito").any()
    assert pairwise_auc(model.predict(values), churned) > 0.9

    for leaf_ids, prob in zip(
        model.reach(values).T, model.running_scores(model.leaf_values(values)).T
    ):
        steps = (
            np.bincount(leaf_ids, churned - prob)[leaf_ids]
            / np.bincount(leaf_ids, prob * (1 - prob))[leaf_ids]
        )
        np.testing.assert_allclose(
            model.nodes["value"][leaf_ids], steps.clip(-0.8, 0.8), atol=1e-9
        )


def test_feature_sampling_always_includes_a_canary():
    names = (*(f"real_{i}" for i in range(100)), "canarito_1", "canarito_2")
    samples = [CanaryBoosting().features_for(names, seed) for seed in range(200)]
    assert {
        (len(sample), sum(name.startswith("canarito") for name in sample))
        for sample in samples
    } == {(51, 1)}


def test_boosting_starts_from_base_rate_and_reaches_max_leaves(matrix, table):
    target = is_target_churner() | (F.col(CUSTOMER) % 19 == 0)
    labels = (table[CLASS] == "BAJA+2") | (table[CUSTOMER] % 19 == 0)
    model = GradientBoosting(
        rounds=5, learning_rate=0.027, max_leaves=31, min_leaf=2
    ).fit(matrix, target)
    assert model.predict(np.stack(table["features"])).mean() == pytest.approx(
        labels.mean(), rel=0.1
    )
    assert list(model.leaves_per_tree()) == [31] * 5


def test_boosting_subsamples_rows_and_scales_min_leaf(matrix):
    model = GradientBoosting(rounds=2, row_share=0.5).fit(matrix, is_target_churner())
    assert model.nodes["n_rows"][model.roots] == pytest.approx(
        matrix.rows / 2, rel=0.15
    )
    assert [
        GradientBoosting(min_leaf=3).for_more_rows(factor).min_leaf
        for factor in (0.1, 2, 2.6)
    ] == [1, 6, 8]
