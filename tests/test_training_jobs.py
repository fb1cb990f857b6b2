"""End-to-end tests for training jobs, using small budgets and a synthetic panel with a known signal."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from panelkit.learning.learners import RandomForest, Tree
from panelkit.plans import decision_trees
from panelkit.schema import CUSTOMER
from tests.helpers import (
    assert_same_rows,
    read_exported,
    get_true_labels,
    local,
    pairwise_auc,
    make_synthetic_panel,
)

SMALL_FOREST = RandomForest(trees=10, max_depth=4, min_leaf=10)


def assert_detects_churners(result: pd.DataFrame) -> None:
    assert result["prob"].between(0, 1).all()
    assert pairwise_auc(result["prob"], get_true_labels(result)) > 0.85


def assert_contacts_inactive_customers(result: pd.DataFrame, list_path) -> None:
    """Assert that the latest (unlabeled) month's contact budget is fully used, mostly on low-activity customers."""
    activity = (
        result.merge(make_synthetic_panel()).groupby("predicted")["ctrx_quarter"].mean()
    )
    assert (
        result["predicted"].sum() == np.ceil(len(result) * 11 / 162)
        and activity[1] < activity[0] - 8
    )
    assert_same_rows(read_exported(list_path), result[[CUSTOMER, "predicted"]])


def test_tree_contact_list_keeps_earlier_lists(spark, planted, tmp_path):
    for seed in (1, 2):
        result = local(
            decision_trees.tree_contact_list(
                spark, planted, output_dir=tmp_path, seed=seed
            )
        )
    assert_detects_churners(result)
    np.testing.assert_allclose(
        result[["prob_continua", "prob_baja1", "prob"]].sum(axis=1), 1
    )
    assert (
        len(list(tmp_path.glob("*/contact_list.csv")))
        == len(list(tmp_path.glob("*/settings.json")))
        == 2
    )


def test_deeper_trees_overfit(spark, planted):
    curve = local(decision_trees.tree_depth_curve(spark, planted), "maxdepth")
    assert (
        list(curve["maxdepth"]) == list(range(2, 25))
        and curve["train_profit"].is_monotonic_increasing
    )
    assert curve["test_profit"].max() > curve["test_profit"].iloc[-1] > 0


def test_monte_carlo_runs_differ_and_support_custom_metrics(spark, planted):
    runs = local(
        decision_trees.monte_carlo_validation(
            spark, planted, runs=4, metrics={"top": "max(prob)"}
        ),
        "run_no",
    )
    assert (
        runs["testing"].nunique()
        == runs["testing_pos"].nunique()
        == 1
        < runs["top"].nunique()
    )
    np.testing.assert_allclose(
        runs["ganancia_test"],
        (800_000 * runs["aciertos"] - 20_000 * runs["envios"]) / 0.3,
    )
    np.testing.assert_allclose(
        runs["running_mean"], runs["ganancia_test"].expanding().mean()
    )


def test_tree_comparison_stops_at_first_significant_result(spark, planted):
    runs = local(
        decision_trees.tree_duel(
            spark, planted, first=Tree(0), second=Tree(1), runs_per_batch=4
        ),
        "run_no",
    )
    assert list(runs["run_no"]) == [1, 2, 3, 4, 5, 6]
    assert (
        list(runs["p_value"] <= 0.05)
        == list(runs["winner"] == 2)
        == [False] * 5 + [True]
    )


def test_resumed_grid_search_matches_uninterrupted_ranking(spark, planted, folder):
    grid = {"min_splits": (10, 100), "seeds": (1, 2)}
    decision_trees.tree_grid_search(
        spark, planted, output_dir=folder.root, depths=(2,), **grid
    )
    resumed = local(
        decision_trees.tree_grid_search(
            spark, planted, output_dir=folder.root, depths=(2, 5), **grid
        )
    )
    assert folder.log("grid_log").read().count() == 8 and sorted(
        resumed["position"]
    ) == [1, 2, 3, 4]
    assert_same_rows(
        resumed,
        local(decision_trees.tree_grid_search(spark, planted, depths=(2, 5), **grid)),
    )


def test_less_regularized_tree_splits_more_on_canary_features(spark, planted):
    nodes = local(
        decision_trees.canary_tree_report(spark, planted, canaries=10)
    ).set_index(["tree_name", "node"])
    canary_splits = nodes.groupby("tree_name")["is_canary"].sum()
    assert canary_splits["loose"] > canary_splits["cautious"] and set(
        nodes.xs(1, level="node")["feature"]
    ) == {"ctrx_quarter"}
    for name, node in nodes.dropna(subset="feature").index:
        children = nodes.loc[
            [(name, 2 * node), (name, 2 * node + 1)], ["n_rows", "n_baja2"]
        ]
        assert list(children.sum()) == list(
            nodes.loc[(name, node), ["n_rows", "n_baja2"]]
        )


def test_pruning_removes_all_canary_splits(spark, planted):
    result = local(decision_trees.canary_pruned_tree(spark, planted))
    assert (
        list(result["canary_splits_after"]) == [0, 0]
        and result["canary_splits_before"].sum() > 0
    )
    assert (
        result["nodes_after"]
        <= result["nodes_before"] - 2 * result["canary_splits_before"]
    ).all()
    assert (result["profit"] > 0).all()


def test_adversarial_validation_identifies_drifted_feature(spark, planted):
    result = local(
        decision_trees.adversarial_drift(spark, planted, exclude=["mpayroll"])
    ).set_index("feature")
    assert (
        result["importance"].idxmax() == "mcomisiones"
        and "mpayroll" not in result.index
    )
    assert result["auc"].min() > 0.9 and result["splits"].sum() <= 7
