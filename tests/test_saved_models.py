"""Tests for LightGBM text-format models against a reference parser and row-by-row tree traversal."""

import math
from collections import Counter

import pandas as pd
import pytest

from panelkit.learning import scoring
from panelkit.plans import saved_models
from panelkit.schema import CUSTOMER, KEYS, MONTH
from tests.helpers import assert_same_rows, read_exported, local, rows

# Synthetic model covering all three missing-value rules, a derived feature, an unknown feature and a single-leaf tree.
_MODEL_TEXT = """tree
average_output
feature_names=canarito_1 Master_Finiciomora ctrx_quarter_delta2 cproductos

Tree=0
num_leaves=5
num_cat=0
split_feature=3 1 2 0
split_gain=9 4 4 1
threshold=7 30 -0.5 0.5
decision_type=8 10 2 8
left_child=2 3 -1 -2
right_child=1 -3 -4 -5
leaf_value=0.1 0.2 0.3 0.4 -0.5
leaf_count=1 2 3 4 5
internal_value=0 0 0 0
internal_count=15 10 5 7

Tree=1
num_leaves=1
num_cat=0
split_feature=
split_gain=
threshold=
decision_type=
left_child=
right_child=
leaf_value=-2
leaf_count=15
internal_value=
internal_count=

end of trees
"""


def _parse_model_text(text: str) -> list[dict]:
    """Parse model text into one dict of numeric lists per tree, with split feature names under ``names``."""
    sections = [{}]
    for name, _, value in (line.partition("=") for line in text.split("\n")):
        sections += [{}] if name == "Tree" else []
        sections[-1][name] = value.split()
    header, *blocks = sections
    trees = [
        {name: [float(item) for item in items] for name, items in block.items()}
        for block in blocks
    ]
    for tree in trees:
        tree["names"] = [
            header["feature_names"][int(index)] for index in tree["split_feature"]
        ]
        tree["divisor"] = len(trees) if "average_output" in header else 1
    return trees


def _predict_leaf(tree: dict, row: dict) -> int:
    node = 0 if tree["names"] else -1
    while node >= 0:
        value = row.get(tree["names"][node].lower(), math.nan)
        decision_type = tree["decision_type"][node]
        value = 0 if math.isnan(value) and decision_type == 2 else value
        goes_left = (
            decision_type == 10
            if math.isnan(value)
            else value <= tree["threshold"][node]
        )
        node = int(tree["left_child" if goes_left else "right_child"][node])
    return -node - 1


def _walk_nodes(tree: dict, node: int, parent: int | None = None, depth: int = 0):
    if node < 0:
        yield node, parent, depth, *[None] * 6, tree["leaf_count"][~node], tree[
            "leaf_value"
        ][~node]
        return
    children = [int(tree[side][node]) for side in ("left_child", "right_child")]
    missing_rule = {2: "zero", 8: "right", 10: "left"}[tree["decision_type"][node]]
    split = [tree[name][node] for name in ("names", "threshold", "split_gain")]
    yield node, parent, depth, *split, *children, missing_rule, tree["internal_count"][
        node
    ], tree["internal_value"][node]
    for child in children:
        yield from _walk_nodes(tree, child, node, depth + 1)


@pytest.fixture(scope="module")
def models(small_tables, tmp_path_factory) -> tuple[str, dict]:
    """Write the supplied and synthetic models to a directory; return its path and the parsed trees of the usable models."""
    model_dir = tmp_path_factory.mktemp("models")
    model_files = pd.read_parquet(f"{small_tables}/model_files.parquet")
    model_texts = dict(
        zip(model_files["file_name"], model_files["model_text"].fillna(""))
    )
    model_texts["made up/small one.txt"] = _MODEL_TEXT
    for name, text in model_texts.items():
        (model_dir / name).parent.mkdir(exist_ok=True)
        (model_dir / name).write_text(text)
    usable_models = {
        name: _parse_model_text(text)
        for name, text in model_texts.items()
        if "end of trees" in text and "num_cat=1" not in text
    }
    assert len(usable_models) == len(model_texts) - 4
    return str(model_dir), usable_models


@pytest.fixture(scope="module")
def walked(small_tables, models) -> pd.DataFrame:
    panel = (
        pd.read_parquet(f"{small_tables}/customer_months.parquet")
        .set_index(list(KEYS))
        .sort_index()
        .astype(float)
    )
    lags = {offset: panel.groupby(CUSTOMER).shift(offset) for offset in (1, 2)}
    derived_features = [lag.add_suffix(f"_lag{offset}") for offset, lag in lags.items()]
    derived_features += [
        (panel - lag).add_suffix(f"_delta{offset}") for offset, lag in lags.items()
    ]
    scores = []
    for key, row in (
        pd.concat([panel, *derived_features], axis=1).to_dict("index").items()
    ):
        for name, trees in models[1].items():
            leaves = tuple(_predict_leaf(tree, row) for tree in trees)
            margin = (
                sum(tree["leaf_value"][leaf] for tree, leaf in zip(trees, leaves))
                / trees[0]["divisor"]
            )
            scores.append((name, *key, 1 / (1 + math.exp(-margin)), leaves))
    return pd.DataFrame(scores, columns=["file_name", *KEYS, "prob", "leaves"])


def test_imports_nodes_and_reports_rejected_files(
    spark, small_tables, models, tmp_path
):
    result = local(
        saved_models.import_tree_models(
            spark, small_tables, model_dir=models[0], output_dir=tmp_path
        )
    )
    expected = [
        (name, tree_no, *node)
        for name, trees in models[1].items()
        for tree_no, tree in enumerate(trees)
        for node in _walk_nodes(tree, 0 if tree["names"] else -1)
    ]
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))
    assert Counter(read_exported(tmp_path / "unusable_files.tsv", "\t")["status"]) == {
        "incomplete": 3,
        "categorical": 1,
    }


def test_feature_importance_and_report_for_synthetic_model(spark, small_tables, models):
    def get_synthetic_model_rows(job):
        return job(spark, small_tables, model_dir=models[0]).where(
            "file_name = 'made up/small one.txt'"
        )

    assert rows(
        get_synthetic_model_rows(saved_models.saved_model_importance),
        "position",
        "feature",
        "cover",
        "gain_share",
    ) == [
        (1, "cproductos", 15, 9 / 18),
        (2, "Master_Finiciomora", 10, 4 / 18),
        (3, "ctrx_quarter_delta2", 5, 4 / 18),
        (4, "canarito_1", 7, 1 / 18),
    ]
    assert rows(get_synthetic_model_rows(saved_models.saved_model_report))[0][1:] == (
        "usable",
        2,
        1,
        3.0,
        3.0,
        5,
        1,
        0,
    )


def test_multi_pass_scores_and_leaves_match_reference(
    spark, small_tables, models, walked, tmp_path, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_NODES_PER_PASS", 3000)
    result = local(
        saved_models.score_saved_models(
            spark, small_tables, model_dir=models[0], output_dir=tmp_path
        )
    )
    assert_same_rows(result.assign(leaves=result["leaves"].map(tuple)), walked)
    assert (
        read_exported(tmp_path / "unknown_features.tsv", "\t")["feature"]
        .str.startswith("canarito")
        .all()
    )


def test_small_model_scores_match_reference_without_python_udf(
    spark, small_tables, walked, tmp_path, monkeypatch
):
    monkeypatch.delattr("panelkit.learning.imported._score_in_arrow")
    (tmp_path / "made up").mkdir()
    (tmp_path / "made up/small one.txt").write_text(_MODEL_TEXT)
    result = local(
        saved_models.score_saved_models(spark, small_tables, model_dir=str(tmp_path))
    )
    expected = walked[walked["file_name"] == "made up/small one.txt"]
    assert_same_rows(result.assign(leaves=result["leaves"].map(tuple)), expected)


def test_boosted_ensemble_contact_list_matches_reference(spark, small_tables, walked):
    result = local(saved_models.saved_ensemble_contact_list(spark, small_tables))
    latest_scores = walked[
        walked["file_name"].str.startswith("boost")
        & (walked[MONTH] == walked[MONTH].max())
    ]
    expected = latest_scores.groupby(list(KEYS), as_index=False)["prob"].agg(
        models="size", prob="mean"
    )
    rank = expected["prob"].rank(ascending=False, method="first")
    assert_same_rows(
        result,
        expected.assign(
            predicted=(rank <= math.ceil(len(expected) * 11 / 162)).astype(int)
        ),
    )


def test_contact_list_is_empty_without_usable_models(spark, small_tables):
    assert saved_models.saved_ensemble_contact_list(
        spark, small_tables, experiment="legacy"
    ).isEmpty()


def test_drift_at_split_points_matches_pandas(spark, small_tables, models):
    panel = pd.read_parquet(f"{small_tables}/customer_months.parquet")
    trees = [tree for model_trees in models[1].values() for tree in model_trees]
    split_counts = Counter(
        (name.lower(), split_point)
        for tree in trees
        for name, split_point in zip(tree["names"], tree["threshold"])
    )
    expected = []
    for (name, threshold), count in split_counts.items():
        if name in panel:
            non_null_counts = panel.groupby(MONTH)[name].count()
            left_counts = (panel[name] <= threshold).groupby(panel[MONTH]).sum()
            left_fraction = left_counts / non_null_counts
            monthly_stats = zip(
                non_null_counts.index,
                non_null_counts,
                left_counts,
                left_fraction,
                left_fraction - left_fraction[202102],
            )
            expected += [
                (name, threshold, month, count, *stats)
                for month, *stats in monthly_stats
            ]
    result = local(
        saved_models.drift_at_split_points(spark, small_tables, model_dir=models[0])
    )
    result, expected = (
        pdf.astype({"threshold": str})
        for pdf in (result, pd.DataFrame(expected, columns=result.columns))
    )
    assert_same_rows(result, expected)
