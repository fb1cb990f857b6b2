"""Wilcoxon signed-rank test on two models' profits, ``ganancia1`` and ``ganancia2``, paired by split."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.ordering import with_running_aggregates

# Use the exact distribution when there are fewer pairs than this and no ties or zero differences.
_EXACT_TEST_LIMIT = 50


def _compute_signed_rank_cdf() -> np.ndarray:
    """Return the null CDF, where entry [m, w] is P(positive rank sum <= w) for m ranks with random signs."""
    pmf = np.zeros((_EXACT_TEST_LIMIT, _EXACT_TEST_LIMIT**2 // 2))
    pmf[0, 0] = 1.0
    for rank in range(1, _EXACT_TEST_LIMIT):
        pmf[rank] = (pmf[rank - 1] + np.roll(pmf[rank - 1], rank)) / 2
    return pmf.cumsum(axis=1)


def _compute_p_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
    cdf = _compute_signed_rank_cdf()
    for batch in batches:
        num_ranked = batch["ranked"].astype(float)
        expected_rank_sum = num_ranked * (num_ranked + 1) / 4
        deviation = (batch["rank_sum"] - expected_rank_sum).abs()
        variance = (
            expected_rank_sum * (2 * num_ranked + 1) / 6 - batch["ties"] / 48
        ).where(num_ranked > 0)
        p_values = ((deviation - 0.5).clip(lower=0) / np.sqrt(2 * variance)).map(
            math.erfc
        )
        use_exact = (
            num_ranked.between(1, _EXACT_TEST_LIMIT - 1)
            & (batch["ties"] == 0)
            & (num_ranked == batch["pairs"])
        )
        tail_probs = cdf[
            num_ranked[use_exact].astype(int),
            (expected_rank_sum - deviation)[use_exact].astype(int),
        ]
        p_values[use_exact] = np.minimum(2 * tail_probs, 1.0)
        yield p_values


def _p_value() -> Column:
    """Return the two-sided p-value from a test's four summary statistics, or null if all differences are zero."""
    return F.pandas_udf(_compute_p_values, "double")(
        F.struct("pairs", "ranked", "rank_sum", "ties")
    )


def _drop_incomplete_pairs(runs_df: DataFrame) -> DataFrame:
    return runs_df.withColumn(
        "difference", F.col("ganancia1") - F.col("ganancia2")
    ).dropna(subset="difference")


def signed_rank_test(runs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return both means, the first model's win rate, the rank sum and the p-value for each comparison."""
    difference = F.col("difference")
    count = F.col("count")
    abs_diff_df = (
        _drop_incomplete_pairs(runs_df)
        .groupBy(*group_cols, F.abs(difference).alias("gap"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(difference > 0).alias("wins"),
            F.sum("ganancia1").alias("total1"),
            F.sum("ganancia2").alias("total2"),
        )
    )
    tie_count = F.when(F.col("gap") > 0, count.cast("double")).otherwise(0.0)
    average_rank = F.col("last_rank") - (tie_count - 1) / 2
    stats_df = (
        with_running_aggregates(
            abs_diff_df, ["gap"], group_cols, sums={"last_rank": tie_count}
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("pairs"),
            (F.sum("total1") / F.sum(count)).alias("mean1"),
            (F.sum("total2") / F.sum(count)).alias("mean2"),
            (F.sum("wins") / F.sum(count)).alias("win_share"),
            F.sum(F.col("wins") * average_rank).alias("rank_sum"),
            F.sum(tie_count).alias("ranked"),
            F.sum(tie_count * tie_count * tie_count - tie_count).alias("ties"),
        )
    )
    return stats_df.withColumn("p_value", _p_value()).drop("ranked", "ties")


def sequential_test(
    runs_df: DataFrame, group_cols: Sequence[str], budget: int = 50, alpha: float = 0.05
) -> DataFrame:
    """Repeat the test after each run, in ``run_no`` order, until the p-value is at most ``alpha`` or no runs remain.

    Returns the runs up to the stopping point with cumulative ``pairs``, ``p_value``, ``mean1`` and ``mean2``.
    ``winner`` is null except on the last run, where it is 1, 2, or 0 for no significant difference. Spark applies the
    limit before the shuffle, so each task sends at most ``budget`` rows per comparison to the window functions.
    """
    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy("run_no")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    current_diff, p_value, mean1, mean2 = (
        F.col(name) for name in ("nonzero", "p_value", "mean1", "mean2")
    )

    # The rank sum equals the number of pairs i <= j whose differences have a positive sum; a zero sum counts as half.
    rank_sum_increment = F.aggregate(
        "seen",
        F.lit(0.0),
        lambda acc, diff: acc + (F.signum(diff + current_diff) + 1) / 2,
    )
    tie_count = F.size(
        F.filter("seen", lambda diff: F.abs(diff) == F.abs(current_diff))
    )
    stats_df = (
        _drop_incomplete_pairs(runs_df)
        .withColumn("pairs", F.row_number().over(ordered_window))
        .where(F.col("pairs") <= budget)
        .withColumn("nonzero", F.nullif("difference", F.lit(0)))
        .withColumn("seen", F.collect_list(current_diff).over(cumulative_window))
        .withColumns(
            {
                "ranked": F.size("seen"),
                "rank_sum": F.sum(F.coalesce(rank_sum_increment, F.lit(0.0))).over(
                    cumulative_window
                ),
                "ties": F.sum(3 * tie_count * (tie_count - 1)).over(cumulative_window),
                "mean1": F.avg("ganancia1").over(cumulative_window),
                "mean2": F.avg("ganancia2").over(cumulative_window),
            }
        )
        .withColumn("p_value", _p_value())
    )
    stopping_point = F.coalesce(
        F.min(F.when(p_value <= alpha, F.col("pairs"))).over(group_window),
        F.max("pairs").over(group_window),
    )
    winner = F.when(
        (p_value < alpha) & (mean1 != mean2), F.when(mean1 > mean2, 1).otherwise(2)
    ).otherwise(0)
    return (
        stats_df.withColumn("stop", stopping_point)
        .where(F.col("pairs") <= F.col("stop"))
        .withColumn("winner", F.when(F.col("pairs") == F.col("stop"), winner))
        .select(*runs_df.columns, "pairs", p_value, mean1, mean2, "winner")
    )
