"""Tests that forests trained on rows aggregated into counts behave like those trained on individual rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.learning import alike_rows
from panelkit.learning.categories import MixedTypeModel
from panelkit.learning.learners import RandomForest
from tests.helpers import local


def test_row_aggregation_preserves_bootstrap_sizes_node_limits_and_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(alike_rows, "ROWS_WORTH_COUNTING", 0)
    monkeypatch.delattr(RandomForest, "fit_table")
    df = spark.range(6000).selectExpr(
        "id", "chr(97 + id % 3) AS kind", "100D * nullif(id % 10, 0) AS x"
    )
    target = F.expr("kind = 'b' AND id % 10 IN (0, 8, 9)")
    model = MixedTypeModel.fit(
        RandomForest(2, min_split=300, min_leaf=100), df, ["kind", "x"], target, ["id"]
    )
    nodes = local(model.trees.nodes)
    sample_sizes = nodes["n_rows"][nodes["node"] == 0]
    assert (
        list(sample_sizes) == pytest.approx([6000] * 2, rel=0.05)
        and sample_sizes.nunique() == 2
    )
    assert (
        nodes["n_rows"].min() >= 100
        and nodes["n_rows"][nodes["feature"].notna()].min() >= 300
    )
    assert 750 in set(nodes["threshold"])
    scores = local(
        model.scores(df.withColumn("x", F.col("x") + 50)).withColumn("target", target)
    )
    assert len(scores) == 6000
    np.testing.assert_array_equal(scores["prob"], scores["target"])
