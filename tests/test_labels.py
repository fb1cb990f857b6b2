"""Tests for churn labels, key validation and the training matrix."""

import pytest

from panelkit.functions.months import month_range, shift_month
from panelkit.operators import labels
from panelkit.plans.labelling import churn_labels, training_matrix
from panelkit.schema import CLASS, KEYS
from tests.helpers import (
    KEY_DDL,
    read_exported,
    get_true_labels,
    local,
    make_synthetic_panel,
    rows,
)

_MONTHS = (202011, 202012, 202101, 202102, 202103)
# One tuple per customer: retained, churned, reactivated, churned in the last month, new. A dash marks a month with no row.
_CLASSES = (
    ("CONTINUA", "CONTINUA", "CONTINUA", None, None),
    ("CONTINUA", "BAJA+2", "BAJA+1", "-", "-"),
    ("BAJA+1", "-", "CONTINUA", None, None),
    ("-", "-", "BAJA+2", "BAJA+1", "-"),
    ("-", "-", "-", "-", None),
)
EXPECTED = [
    (customer, month, label)
    for customer, history in enumerate(_CLASSES)
    for month, label in zip(_MONTHS, history)
    if label != "-"
]


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame([row[:2] for row in EXPECTED], KEY_DDL)


def test_month_arithmetic_crosses_year_boundaries():
    assert month_range(202011, 202103) == _MONTHS
    assert (shift_month(202012, 1), shift_month(202101, -13)) == (202101, 201912)


def test_labels_handle_gaps_reactivations_and_final_months(panel):
    assert rows(labels.with_class(panel)) == EXPECTED


def test_presence_grid_produces_same_labels(panel):
    grid = labels.build_presence_grid(panel)
    assert grid.count() == 25
    assert rows(grid.where("mes_0 = 1"), *KEYS, CLASS) == EXPECTED


def test_labels_for_selected_months_match_full_panel(panel):
    months = (202011, 202102)
    assert rows(labels.select_labelled_months(panel, *months)) == [
        row for row in EXPECTED if row[1] in months
    ]


def test_month_missing_from_panel_counts_as_churn(spark):
    panel = spark.createDataFrame([(1, 202101), (1, 202102), (1, 202104)], KEY_DDL)
    assert [row[2] for row in rows(labels.with_class(panel))] == [
        "BAJA+2",
        "BAJA+1",
        None,
    ]


@pytest.mark.parametrize("fault", [(1, 202101), (None, 202101), (2, None)])
def test_rejects_null_or_duplicate_keys(spark, fault):
    with pytest.raises(ValueError, match="null or repeated keys"):
        labels.require_unique_keys(spark.createDataFrame([(1, 202101), fault], KEY_DDL))


def test_exports_full_labelled_panel(spark, planted, tmp_path):
    churn_labels(spark, planted, output_dir=tmp_path)
    exported = read_exported(tmp_path / "labelled.csv.gz")
    assert list(exported.columns) == [*make_synthetic_panel().columns, CLASS]
    assert (
        len(exported)
        == len(make_synthetic_panel())
        == read_exported(tmp_path / "class_counts.tsv", "\t")["n_rows"].sum()
    )


def test_training_matrix_balances_class_weights_and_preserves_nulls(spark, planted):
    result = local(
        training_matrix(
            spark, planted, train=[202101, 202102], exclude=["mcomisiones"]
        ),
        *KEYS
    )
    train = result[result["month_role"] == "train"]
    assert set(result["month_role"]) == {"train", "test", "future", "unused"}
    assert list(train.groupby("target_any")["balanced_weight"].sum()) == pytest.approx(
        [len(train) / 2] * 2
    )
    assert result["balanced_weight"].count() == len(train)
    assert (
        list(train["target_baja2"] == 1)
        == list(train["class_weight"] == 1.00002)
        == list(get_true_labels(train))
    )
    assert set(result["features"].map(len)) == {4}
    assert list(result["n_missing"]) == list(make_synthetic_panel()["mpayroll"].isna())
