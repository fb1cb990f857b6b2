"""Evaluate scores by campaign profit and AUC. Inputs contain the keys, a ``prob`` score and the class label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.campaign import (
    DEFAULT_PAYOFF,
    Payoff,
    contact_budget,
    is_target_churner,
)
from panelkit.operators.contacts import above_threshold, contact_order
from panelkit.operators.ordering import with_running_aggregates, with_position
from panelkit.runtime import broadcast_if_small, materialize
from panelkit.schema import CUSTOMER

# Half-width of the plateau's moving-average window, in the same units as a cut.
PLATEAU_HALF_WIDTH = 1000
# Order-preserving log-scale score buckets, each about 1.6% wide. There are fewer than 9,000; nulls go in the lowest.
_SCORE_BUCKET_SQL = "floor(64 * ln(least(greatest(prob, 1e-30), 1e30)))"


def campaign_totals(
    is_contacted: Column, payoff: Payoff = DEFAULT_PAYOFF
) -> list[Column]:
    """Return the ``contacts``, ``hits`` and ``profit`` aggregates over the rows that match ``is_contacted``."""
    contacts = F.count_if(is_contacted)
    hits = F.count_if(is_contacted & is_target_churner())
    return [
        contacts.alias("contacts"),
        hits.alias("hits"),
        payoff.profit(hits, contacts).alias("profit"),
    ]


def row_profit(is_contacted: Column, payoff: Payoff = DEFAULT_PAYOFF) -> Column:
    """Return the profit for a row, or 0 if it is not contacted."""
    return (
        F.when(
            is_contacted, F.when(is_target_churner(), payoff.hit).otherwise(payoff.miss)
        )
        .otherwise(0)
        .cast("long")
    )


def is_first_max(value_col: str, order_col: str, by: Sequence[str]) -> Column:
    """Flag the first row with the maximum value in each group. Intended for small reports, such as one row per cut."""
    return (
        F.rank().over(Window.partitionBy(*by).orderBy(F.desc(value_col), order_col))
        == 1
    )


def profit_at_threshold(
    scored_df: DataFrame,
    by: Sequence[str],
    threshold: float | None = None,
    payoff: Payoff = DEFAULT_PAYOFF,
) -> DataFrame:
    """Compute each group's profit from contacting everyone above ``threshold`` (default: break-even probability)."""
    threshold = payoff.break_even if threshold is None else threshold
    contacts, _, profit = campaign_totals(
        above_threshold(threshold, inclusive=True), payoff
    )
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_target_churner()).alias("positives"),
        *campaign_totals(above_threshold(threshold), payoff),
        contacts.alias("contacts_inclusive"),
        profit.alias("profit_inclusive"),
    )


def compute_gain_curve(
    scored_df: DataFrame, by: Sequence[str], payoff: Payoff = DEFAULT_PAYOFF
) -> DataFrame:
    """Add ``position``, ``n_rows``, cumulative ``hits``, row profit ``ganancia`` and cumulative profit ``gan_acum``."""
    curve = with_position(
        scored_df, contact_order(), by, sums={"hits": is_target_churner().cast("int")}
    )
    return curve.withColumns(
        {
            "ganancia": row_profit(F.lit(True), payoff),
            "gan_acum": payoff.profit(F.col("hits"), F.col("position")),
        }
    )


def evaluate_curve_at_cuts(
    curve: DataFrame, by: Sequence[str], cuts: Sequence[int]
) -> DataFrame:
    """Return the point on each gain curve at each cut's contact budget."""
    position = F.col("position")
    n_rows = F.col("n_rows")
    return (
        curve.where(
            position.between(
                contact_budget(min(cuts), n_rows), contact_budget(max(cuts), n_rows)
            )
        )
        .withColumn("cut", F.explode(F.lit(list(cuts))))
        .where(position == contact_budget(F.col("cut"), n_rows))
        .select(
            *by,
            "cut",
            position.alias("contacts"),
            "hits",
            F.col("gan_acum").alias("profit"),
            F.col("prob").alias("last_prob"),
        )
    )


def select_peak_candidates(curve: DataFrame) -> DataFrame:
    """Select the hits and the first row of each gain curve. It decreases elsewhere, so only these rows can be peaks."""
    return curve.where(is_target_churner() | (F.col("position") == 1))


def find_best_cut(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the maximum profit of each gain curve and the first position that reaches it."""
    sort_key = F.struct(-F.col("gan_acum"), "position")
    return curve.groupBy(*by, "n_rows").agg(
        F.max("gan_acum").alias("best_profit"),
        F.min_by("position", sort_key).alias("best_position"),
        F.min_by("prob", sort_key).alias("best_prob"),
    )


def compute_peak_profit(
    scored_df: DataFrame, by: Sequence[str], payoff: Payoff = DEFAULT_PAYOFF
) -> DataFrame:
    """Compute the ``best_profit`` of ``find_best_cut`` without ranking most rows. ``scored_df`` is read twice.

    The curve is first evaluated at the ends of narrow score buckets using partial aggregation. Rows are then ranked
    only in buckets whose upper bound, reached if all positive gains come first, exceeds the best bucket-end profit.
    """
    gain = row_profit(F.lit(True), payoff)
    bucket = F.struct(*by, F.expr(_SCORE_BUCKET_SQL).alias("_band")).alias("band")
    bucketed_df = scored_df.select(bucket, CUSTOMER, "prob", gain.alias("gain"))
    bucket_totals = bucketed_df.groupBy("band").agg(
        F.sum("gain").alias("gain"), F.sum(F.greatest("gain", F.lit(0))).alias("rise")
    )
    group_window = Window.partitionBy(*(F.col("band")[name] for name in by))
    bucket_ends = bucket_totals.withColumn(
        "reached", F.sum("gain").over(group_window.orderBy(F.desc("band._band")))
    )
    bucket_ends = materialize(
        bucket_ends.withColumn("highest", F.max("reached").over(group_window))
    )

    candidate_buckets = bucket_ends.where("reached - gain + rise > highest").selectExpr(
        "band", "reached - gain AS before"
    )
    candidates_df = bucketed_df.join(broadcast_if_small(candidate_buckets), "band")
    candidates_df = with_running_aggregates(
        materialize(candidates_df),
        contact_order(),
        ["band"],
        sums={"gained": F.col("gain")},
    )
    curve_points = bucket_ends.select("band.*", "reached").union(
        candidates_df.selectExpr("band.*", "before + gained")
    )
    return curve_points.groupBy(*by).agg(F.max("reached").alias("best_profit"))


def find_best_plateau(
    curve: DataFrame,
    by: Sequence[str],
    reach: int = PLATEAU_HALF_WIDTH,
    payoff: Payoff = DEFAULT_PAYOFF,
) -> DataFrame:
    """Find the peak of each gain curve's centred moving average. Groups smaller than one full frame are omitted.

    The frame size grows with the group, so a sliding window is avoided. The moving sum is piecewise linear in the
    frame's centre: its slope increases where a hit enters the frame and decreases where one leaves. It is therefore
    evaluated only at those breakpoints and both endpoints, using running totals over the breakpoints.
    """
    position = F.col("position")
    centre = F.col("centre")
    slope_change = F.col("bend")
    half_width = contact_budget(reach, F.col("n_rows"))
    hit = F.when(is_target_churner(), 1).otherwise(0)
    first = half_width + 1
    last = F.col("n_rows") - half_width
    width = 2 * half_width + 1
    events = [
        (position - half_width - 1, hit),
        (position + half_width, -hit),
        (first, F.lit(0)),
        (last, F.lit(0)),
    ]
    event_array = F.array(
        *(F.struct(pos.alias("centre"), change.alias("bend")) for pos, change in events)
    )
    breakpoints = select_peak_candidates(curve).select(
        *by, "n_rows", F.inline(event_array)
    )
    breakpoints = breakpoints.groupBy(*by, "n_rows", centre).agg(
        F.sum(slope_change).alias("bend")
    )

    # Use decimals: the sums grow quadratically with group size and would overflow 64 bits.
    decimal_centre = centre.cast("decimal(20, 0)")
    totals = with_running_aggregates(
        breakpoints,
        [centre],
        by,
        sums={"slope": slope_change, "intercept": -slope_change * decimal_centre},
    )
    hits_in_frame = F.col("slope") * decimal_centre + F.col("intercept")
    frame_sum = (
        hits_in_frame * (payoff.hit - payoff.miss)
        + decimal_centre * width * payoff.miss
    )
    peaks = (
        totals.where(centre.between(first, last))
        .groupBy(*by, "n_rows")
        .agg(
            (F.max(frame_sum).cast("double") / width).alias("plateau_profit"),
            F.min_by(centre, F.struct(-frame_sum, centre)).alias("plateau_position"),
        )
    )
    return peaks.drop("n_rows")


def auc(
    scored_df: DataFrame, by: Sequence[str], targets: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact ROC AUC for each definition of the positive class, counting ties as half.

    Each name in ``targets`` produces the columns ``auc_<name>`` and ``n_<name>``. Rows with a null score are excluded.
    """
    count_exprs = [
        F.count_if(is_positive).alias(f"n_{name}")
        for name, is_positive in targets.items()
    ]
    score_counts = (
        scored_df.where(F.col("prob").isNotNull())
        .groupBy(*by, "prob")
        .agg(F.count("*").alias("n_rows"), *count_exprs)
    )
    return compute_auc_from_counts(score_counts, by, list(targets))


def compute_auc_from_counts(
    score_counts: DataFrame, by: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Compute ``auc`` from pre-aggregated counts: one row per group and ``prob``, with ``n_rows`` and each ``n_<name>``."""
    negatives = {name: F.col("n_rows") - F.col(f"n_{name}") for name in targets}
    cumulative_df = with_running_aggregates(
        score_counts,
        ["prob"],
        by,
        sums={f"up_to_{name}": negatives[name] for name in targets},
    )

    agg_exprs = [F.sum("n_rows").alias("n_rows")]
    for name in targets:
        positives = F.col(f"n_{name}")
        u_statistic = F.sum(positives * (F.col(f"up_to_{name}") - negatives[name] / 2))
        n_pairs = F.sum(positives).cast("double") * F.sum(negatives[name])
        agg_exprs += [
            F.sum(positives).alias(f"n_{name}"),
            F.try_divide(u_statistic, n_pairs).alias(f"auc_{name}"),
        ]
    return cumulative_df.groupBy(*by).agg(*agg_exprs)
