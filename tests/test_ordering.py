"""Tests for running aggregates and exact quantiles against pandas, on groups that span multiple partitions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import tile
from panelkit.operators.ordering import with_running_aggregates, with_position
from tests.helpers import local, settings


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    groups = rng.choice(
        ["hot", "warm", "cold", None], 3000, p=[0.8, 0.15, 0.001, 0.049]
    )
    values = np.where(rng.random(3000) < 0.1, np.nan, rng.integers(-3, 4, 3000))
    return pd.DataFrame({"id": range(3000), "group": groups, "value": values})


@pytest.mark.parametrize("merge_partitions", ["true", "false"])
def test_running_aggregates_match_pandas(spark, skewed, merge_partitions):
    value = F.col("value")
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_partitions}
    ):
        result = with_running_aggregates(
            spark.createDataFrame(pa.Table.from_pandas(skewed)),
            [value.desc_nulls_last(), "id"],
            ["group"],
            sums={"so_far": value},
            totals={"total": value},
            earlier_maxima={"highest_id": F.col("id")},
        )
        result = local(result, "id")
    sorted_pdf = skewed.sort_values(["value", "id"], ascending=[False, True]).fillna(
        {"value": 0, "group": "none"}
    )
    grouped = sorted_pdf.groupby("group")
    np.testing.assert_array_equal(
        result["so_far"], grouped["value"].cumsum().sort_index()
    )
    np.testing.assert_array_equal(
        result["total"], grouped["value"].transform("sum").sort_index()
    )
    preceding_max = grouped["id"].transform(lambda ids: ids.cummax().shift())
    np.testing.assert_array_equal(result["highest_id"], preceding_max.sort_index())


def test_tied_rows_are_distributed_across_partitions(spark, many_tasks):
    tied_df = spark.range(4000).selectExpr("id", "id * 0 AS month", "0.5 AS prob")
    ranked_df = with_position(tied_df, ["prob", "id"], ["month"])
    result = local(ranked_df.withColumn("task", F.spark_partition_id()), "id")
    assert list(result["position"]) == list(range(1, 4001))
    assert result["task"].value_counts().max() < 800


def test_with_position_handles_empty_input(spark):
    assert with_position(spark.range(0), ["id"]).count() == 0


def test_tiles_are_balanced_with_larger_tiles_first(spark):
    positions = spark.range(1, 14).select(
        F.col("id").alias("n"), F.explode(F.sequence(F.lit(1), "id")).alias("p")
    )
    result = local(
        positions.withColumn("tile", tile(F.col("p"), F.col("n"), 5)), "n", "p"
    )
    for size, group in result.groupby("n"):
        assert list(group["tile"]) == [
            i + 1
            for i, bucket in enumerate(np.array_split(range(size), 5))
            for _ in bucket
        ]
