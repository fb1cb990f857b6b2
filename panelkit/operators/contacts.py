"""Select customers to contact by score threshold or contact budget."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.campaign import (
    BUDGET_POPULATION,
    DEFAULT_CUTOFF,
    contact_budget,
)
from panelkit.operators.ordering import with_position
from panelkit.runtime import broadcast_if_small
from panelkit.schema import CUSTOMER, MONTH

SCORE_DECIMALS = 12


def contact_order() -> list[Column]:
    """Return the contact sort order: score descending, nulls last, with ties broken by customer ID."""
    return [F.desc_nulls_last("prob"), F.asc(CUSTOMER)]


def mean_score() -> Column:
    """Return the mean ``prob`` of a group, rounded so that summation order cannot reorder tied customers."""
    return F.round(F.avg("prob"), SCORE_DECIMALS).alias("prob")


def above_threshold(threshold: float, inclusive: bool = False) -> Column:
    """Return whether the score exceeds the threshold (or equals it, if ``inclusive``). Null scores yield false."""
    prob = F.col("prob")
    return prob.isNotNull() & (prob >= threshold if inclusive else prob > threshold)


def rank_scores(scores: DataFrame, by: Sequence[str] = (MONTH,)) -> DataFrame:
    """Add each customer's ``position`` in contact order and the ``n_rows`` of their group."""
    return with_position(scores, contact_order(), by)


def is_within_budget(cut: Column | int) -> Column:
    """Return whether a ranked row is within the contact budget for ``cut``."""
    return F.col("position") <= contact_budget(cut, F.col("n_rows"))


def smallest_selecting_cut(cuts: Sequence[int]) -> Column:
    """Return the smallest cut whose budget includes a ranked row, or null if there is none."""
    return F.coalesce(*(F.when(is_within_budget(cut), cut) for cut in sorted(cuts)))


def predict_by_budget(
    scores: DataFrame, cut: int = DEFAULT_CUTOFF, by: Sequence[str] = (MONTH,)
) -> DataFrame:
    """Add ``predicted``: 1 for the top-ranked customers within the contact budget, 0 otherwise."""
    return rank_scores(scores, by).select(
        *scores.columns, is_within_budget(cut).cast("int").alias("predicted")
    )


def build_contact_lists(
    ranked_df: DataFrame, cuts: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return a ``predicted`` flag for every customer, per group and ``cut``."""
    exploded_df = ranked_df.withColumn("cut", F.explode(F.lit(list(cuts))))
    return exploded_df.select(
        *by,
        "cut",
        CUSTOMER,
        is_within_budget(F.col("cut")).cast("int").alias("predicted"),
    )


def approximate_threshold(
    scores: DataFrame,
    by: Sequence[str],
    cut: int = DEFAULT_CUTOFF,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each group's score threshold for the budget from a quantile sketch, with exact row counts around it."""
    non_null_df = scores.where(F.col("prob").isNotNull())
    prob = F.col("prob")
    threshold = F.col("threshold")
    negated_threshold = F.percentile_approx(
        -prob, min(cut / BUDGET_POPULATION, 1.0), accuracy
    )
    thresholds = non_null_df.groupBy(*by).agg(
        (0.0 - negated_threshold).alias("threshold")
    )
    counts_df = (
        non_null_df.join(broadcast_if_small(thresholds), list(by))
        .groupBy(*by, threshold)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(prob > threshold).alias("n_above"),
            F.count_if(prob >= threshold).alias("n_at_or_above"),
        )
    )
    budget = contact_budget(cut, F.col("n_rows")).alias("budget")
    return counts_df.select(
        *by, "n_rows", budget, threshold, "n_above", "n_at_or_above"
    )
