"""Tests that lag features share window expressions across columns."""

import re

from panelkit.operators.history import delta_sql, lag_sql, with_lags_and_deltas
from panelkit.schema import CUSTOMER, MONTH


def test_lags_use_one_window_per_offset_and_match_per_column_lags(spark, capsys):
    keys = (
        f"nullif(id div 5, 0) AS {CUSTOMER}",
        f"int(202101 + 2 * (id % 5)) AS {MONTH}",
    )
    panel = spark.range(20).selectExpr(
        *keys, "int(id) AS a", "nullif(id % 3, 0) / 2 AS `b.c`", "id * id AS d"
    )
    feature_cols = panel.columns[2:]
    sql_builders = {"lag": lag_sql, "delta": delta_sql}
    per_column_exprs = [
        f"{build_sql(name, k)} AS `{name}_{kind}{k}`"
        for kind, build_sql in sql_builders.items()
        for name in feature_cols
        for k in (1, 2)
    ]
    actual = with_lags_and_deltas(panel, feature_cols)
    expected = panel.selectExpr("*", *per_column_exprs)
    actual.explain()
    assert len(re.findall(r"\blag\(", capsys.readouterr().out)) == 2
    assert (
        actual.schema == expected.schema
        and actual.orderBy("a").collect() == expected.orderBy("a").collect()
    )
