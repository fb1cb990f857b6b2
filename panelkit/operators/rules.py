"""Evaluate manually defined targeting rules by month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.campaign import DEFAULT_PAYOFF, Payoff, is_target_churner
from panelkit.functions.columns import quoted
from panelkit.operators.profit import is_first_max
from panelkit.schema import MONTH


def _aggregate_rule_totals(
    labelled_df: DataFrame, rules: Mapping[object, str], key_col: str, payoff: Payoff
) -> DataFrame:
    """Compute totals per month and rule in a single aggregation. ``base_rate`` is the month's overall hit rate."""
    totals_sql = ", ".join(
        f"struct({key!r} AS {key_col}, count_if({sql}) AS contacts, count_if(_hit AND ({sql})) AS hits)"
        for key, sql in rules.items()
    )
    grouped = labelled_df.withColumn("_hit", is_target_churner()).groupBy(MONTH)
    monthly_totals = grouped.agg(
        F.expr(f"array({totals_sql}) AS totals"),
        F.expr("count_if(_hit) / count(*) AS base_rate"),
    )
    rule_totals = monthly_totals.select(MONTH, F.inline("totals"), "base_rate")
    return rule_totals.withColumn(
        "profit", payoff.profit(F.col("hits"), F.col("contacts"))
    )


def evaluate_rules(
    labelled_df: DataFrame, rules: Mapping[str, str], payoff: Payoff = DEFAULT_PAYOFF
) -> DataFrame:
    """Compute the hit rate, lift and profit of each named SQL predicate. A null predicate is treated as false."""
    hit_rate = F.try_divide("hits", "contacts").alias("hit_rate")
    lift = F.try_divide(hit_rate, "base_rate").alias("lift")
    totals = _aggregate_rule_totals(labelled_df, rules, "rule_name", payoff)
    return totals.select(
        MONTH, "rule_name", "contacts", "hits", hit_rate, lift, "profit"
    )


def sweep_threshold(
    labelled_df: DataFrame,
    column: str,
    thresholds: Sequence[float],
    payoff: Payoff = DEFAULT_PAYOFF,
) -> DataFrame:
    """Compute the profit of contacting rows with ``column < threshold`` for each threshold; flag each month's best."""
    rules = {threshold: f"{quoted(column)} < {threshold!r}" for threshold in thresholds}
    totals = _aggregate_rule_totals(labelled_df, rules, "threshold", payoff).drop(
        "base_rate"
    )
    return totals.withColumn("is_best", is_first_max("profit", "threshold", [MONTH]))
