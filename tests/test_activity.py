"""Tests for panels with custom entities and time grains, and for training on categorical columns."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelkit.functions.periods import PanelSpec
from panelkit.learning import categories
from panelkit.learning.categories import MixedTypeModel
from panelkit.learning.learners import RandomForest, Tree
from panelkit.operators.events import build_event_panel
from panelkit.operators.labels import with_class
from panelkit.plans import activity
from panelkit.schema import CLASS
from tests.helpers import read_exported, local, rows, settings

EVENT_COLUMNS = "event_id user_id ts event_type value"
ORDER_COLUMNS = (
    "o_orderkey o_custkey o_orderdate o_orderpriority o_orderstatus o_totalprice"
)


def _write_table(data_dir, name: str, columns: str, records) -> str:
    pq.write_table(
        pa.table(list(map(list, zip(*records))), columns.split()),
        data_dir / f"{name}.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "start",
    [datetime(2023, 12, 30, 23, 59), datetime(2024, 2, 27, tzinfo=timezone.utc)],
)
def test_daily_labels_and_lags_handle_gaps_year_end_and_leap_day(
    spark, tmp_path, start
):
    visits = [
        (1, 0, "view", 9.0),
        (1, 1, "purchase", 2.0),
        (1, 1, "purchase", 2.0),
        (1, 1, "purchase", 3.0),
    ]
    visits += [
        (1, 2, "purchase", np.nan),
        (1, 4, "purchase", 11.0),
        (2, 5, "Purchase", 1.0),
        (None, 9, "view", 0.0),
    ]
    events = [
        (0, user, start + timedelta(days), event_type, value)
        for user, days, event_type, value in visits
    ]
    data_dir = _write_table(
        tmp_path, "events", EVENT_COLUMNS, [*events, (0, 1, None, "view", 0.0)]
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        panel_df = activity.daily_churn_panel(
            spark, data_dir, output_dir=tmp_path / "out"
        )
        panel_df = panel_df.withColumn("day", F.date_diff("day", F.lit(start.date())))
        columns = (
            "user_id",
            "day",
            CLASS,
            "n_events",
            "n_events_delta1",
            "purchase_value_lag2",
            "purchase_value_tend6",
        )
        assert rows(panel_df, *columns) == [
            (1, 0, "CONTINUA", 1, None, None, None),
            (1, 1, "BAJA+2", 2, 1, None, None),
            (1, 2, "BAJA+1", 1, -1, None, None),
            (1, 4, "BAJA+1", 1, 0, 5.0, 3.0),
            (2, 5, None, 1, None, None, None),
        ]
    assert list(
        read_exported(tmp_path / "out" / "class_counts.tsv", "\t")["baja_1"]
    ) == [0, 0, 1, 1, 0]


@pytest.mark.parametrize(
    "grain, step, first",
    [
        ("week", 7, date(2023, 11, 27)),
        ("month", 30, 202312),
        ("day", 1, date(2023, 12, 3)),
    ],
)
def test_class_labels_are_consistent_across_entities_and_grains(
    spark, grain, step, first
):
    visits = [
        (shop, date(2023, 12, 3) + timedelta(step * i))
        for shop in "ab"
        for i in range(3 + (shop == "b"))
    ]
    spec = PanelSpec("the shop", "period", grain)
    panel_df = build_event_panel(
        spark.createDataFrame(visits, ["the shop", "at"]),
        spec,
        "at",
        {"visits": "count(*)"},
    )
    result = rows(
        with_class(panel_df, spec=spec).where("`the shop` = 'a'"), "period", CLASS
    )
    assert result[0][0] == first and [label for _, label in result] == [
        "CONTINUA",
        "BAJA+2",
        "BAJA+1",
    ]


def test_monitor_detects_auc_shift_and_all_zero_day(spark, tmp_path):
    purchases = {
        1: [1.0, 9.0],
        2: [2.0, 8.0, 0.0],
        3: [3.0, 8.0, 0.0, 4.0],
        4: [None, None, None],
    }
    start = datetime(2024, 1, 1)
    events = [
        (0, user, start + timedelta(day), "purchase", amount)
        for user in purchases
        for day, amount in enumerate(purchases[user])
    ]
    result_df = activity.daily_activity_monitor(
        spark, _write_table(tmp_path, "events", EVENT_COLUMNS, events)
    )
    columns = (
        F.day("day"),
        "n_rows",
        "n_null",
        "broken",
        "auc",
        "null_hit_rate",
        "auc_shift",
    )
    assert rows(result_df.where("feature = 'purchase_value'"), *columns) == [
        (1, 4, 1, False, 0.0, 0.0, 0.0),
        (2, 4, 1, False, 0.25, 1.0, 0.25),
        (3, 3, 1, True, None, None, None),
        (4, 1, 0, False, None, None, None),
    ]


@pytest.mark.parametrize("limit", [256, 3], ids=["by_subsets", "by_order"])
def test_single_split_separates_any_category_subset(spark, folder, monkeypatch, limit):
    monkeypatch.setattr(categories, "MOST_UNORDERED_CATEGORIES", limit)
    monkeypatch.setattr(categories, "MAX_BROADCAST_ROWS", limit)
    train_df = spark.range(70).selectExpr(
        "id", "nullif(chr(97 + id % 7), 'g') AS kind", "1.0 AS x", "'u' AS same"
    )
    target = (F.col("id") % 7).isin(1, 3, 6)
    MixedTypeModel.fit(
        Tree(max_depth=1), train_df, ["x", "kind", "same"], target, ["id"]
    ).save(folder)
    loaded_model = MixedTypeModel.load(folder)
    test_df = spark.createDataFrame(
        [(kind, 1.0, "u") for kind in (*"abcdA", None)], train_df.columns[1:]
    )
    expected = [
        ("A", 1, 0.0),
        ("a", 0, 0.0),
        ("b", 0, 1.0),
        ("c", 0, 0.0),
        ("d", 0, 1.0),
        (None, 0, 1.0),
    ]
    assert rows(loaded_model.scores(test_df), "kind", "unseen", "prob") == expected
    assert loaded_model.trees.nodes.where("categories IS NOT NULL").count() == (
        limit == 256
    )


def test_order_lapse_labels_imputation_and_unseen_categories(spark, tmp_path):
    order_specs = [
        (1, 0, "high", 10.0),
        (1, 0, None, np.inf),
        (1, 365, "low", 30.0),
        (1, 731, "rush", None),
    ]
    order_specs += [
        (2, 635, "high", 50.0),
        (9, 636, None, 7.0),
        (9, 1000, "rush", 9.0),
        (None, 2000, "low", 1.0),
    ]
    start = datetime(2020, 1, 1)
    orders = [
        (order_id, customer_id, start + timedelta(days), priority, "O", price)
        for order_id, (customer_id, days, priority, price) in enumerate(order_specs)
    ]
    _write_table(
        tmp_path,
        "customer",
        "c_custkey c_mktsegment c_acctbal",
        [(1, "cars", 4.0), (2, None, None)],
    )
    result_df = activity.order_lapse_scores(
        spark,
        _write_table(tmp_path, "orders", ORDER_COLUMNS, orders),
        forest=RandomForest(3),
    )
    assert rows(
        result_df.drop("o_orderstatus").withColumn("prob", F.col("prob").between(0, 1))
    ) == [
        (0, 0, "high", "cars", 10.0, 4.0, 0, True),
        (1, 0, "high", "cars", 30.0, 4.0, 0, True),
        (2, 1, "low", "cars", 30.0, 4.0, 0, True),
        (3, None, "rush", "cars", 8.0, 4.0, 1, True),
        (4, 1, "high", "cars", 50.0, 4.0, 0, True),
        (5, None, "rush", "cars", 7.0, 4.0, 1, True),
        (6, None, "rush", "cars", 9.0, 4.0, 1, True),
    ]


def test_scores_are_null_without_historical_orders(spark, tmp_path):
    _write_table(
        tmp_path, "customer", "c_custkey c_mktsegment c_acctbal", [(2, "cars", 4.0)]
    )
    data_dir = _write_table(
        tmp_path,
        "orders",
        ORDER_COLUMNS,
        [(0, 1, datetime(2020, 1, 1), "low", "O", 1.0)],
    )
    [record] = local(activity.order_lapse_scores(spark, data_dir)).to_dict("records")
    assert (
        record["unseen"] == 2
        and pd.isna(record["prob"])
        and pd.isna(record["c_mktsegment"])
    )
