"""Measure feature drift between a base month and other months.

Functions that take a ``spec`` use its periods instead of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.campaign import is_target_churner
from panelkit.functions.periods import MONTHLY_SPEC, PanelSpec, Period
from panelkit.operators.cells import (
    column_name,
    build_column_index,
    unpivot_numeric,
    with_bin,
)
from panelkit.operators.profit import compute_auc_from_counts
from panelkit.operators.quantiles import cut_points, value_counts
from panelkit.runtime import MAX_BROADCAST_ROWS, materialize
from panelkit.schema import MONTH


def _compute_quantile_edges(
    base_df: DataFrame, features: Sequence[str], bins: int
) -> DataFrame:
    """Return the distinct quantile ``edges`` of each feature that has at least two.

    The result has at most one small row per feature, so it is safe to broadcast.
    """
    points = cut_points(
        value_counts(unpivot_numeric(base_df, features), ["column_no"]),
        ["column_no"],
        bins,
    )
    edges = points.select("column_no", F.array_distinct("points").alias("edges"))
    return F.broadcast(materialize(edges).where(F.size("edges") > 1))


def _build_monthly_histograms(
    panel: DataFrame,
    features: Sequence[str],
    edges: DataFrame,
    bins: int,
    spec: PanelSpec,
) -> DataFrame:
    """Return the row, non-null and zero counts and a bin-to-count map for each feature and month."""
    value = F.col("value")
    last_edge = F.try_element_at("edges", F.lit(-1))
    long_df = unpivot_numeric(panel, features, [spec.period]).join(
        edges, "column_no", "left"
    )
    closed_bin = F.col("bin_no") - value.eqNullSafe(last_edge).cast("int")
    binned_df = with_bin(long_df, bins + 1, ties_go_up=True)
    bin_counts = binned_df.groupBy(
        "column_no", spec.period, closed_bin.alias("bin_no")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_values"),
        F.count_if(value == 0).alias("n_zero"),
    )
    return bin_counts.groupBy("column_no", spec.period).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_values", "n_zero")),
        F.map_from_entries(F.collect_list(F.struct("bin_no", "n_values"))).alias(
            "in_bin"
        ),
    )


def _get_bin_count(histogram: Column, bin_no: Column) -> Column:
    return F.coalesce(histogram[bin_no], F.lit(0))


def _value_for_month(
    value: Column | str, month: Period, spec: PanelSpec = MONTHLY_SPEC
) -> Column:
    """Return an aggregate expression that selects ``value`` from the row for ``month``."""
    return F.first(
        F.when(
            F.col(spec.period) == month,
            F.col(value) if isinstance(value, str) else value,
        ),
        True,
    )


def compute_bin_counts(
    panel: DataFrame,
    features: Sequence[str],
    base_month: Period,
    bins: int = 10,
    spec: PanelSpec = MONTHLY_SPEC,
) -> DataFrame:
    """Count each month's values in the base month's quantile bins. Bins are [low, high); the last one is closed."""
    edges = _compute_quantile_edges(
        panel.where(spec.among_sql([base_month])), features, bins
    )
    bin_no = F.col("bin_no")
    return (
        _build_monthly_histograms(panel, features, edges, bins, spec)
        .join(edges, "column_no")
        .withColumn(
            "base",
            _value_for_month("in_bin", base_month, spec).over(
                Window.partitionBy("column_no")
            ),
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.size("edges") - 1)))
        .select(
            column_name(features).alias("feature"),
            spec.period,
            bin_no,
            F.col("edges")[bin_no - 1].alias("low"),
            F.col("edges")[bin_no].alias("high"),
            _get_bin_count(F.col("base"), bin_no).alias("base_count"),
            _get_bin_count(F.col("in_bin"), bin_no).alias("month_count"),
            F.col("n_values").alias("month_values"),
        )
    )


def _psi_term(expected: Column, actual: Column) -> Column:
    return (
        F.when(expected == actual, 0.0)
        .when((expected == 0) | (actual == 0), float("inf"))
        .otherwise((actual - expected) * F.log(actual / expected))
    )


def compare_months(
    panel: DataFrame,
    features: Sequence[str],
    base_month: Period,
    current_month: Period,
    bins: int = 10,
    *,
    open_ends: bool = False,
    epsilon: float = 0.0,
    spec: PanelSpec = MONTHLY_SPEC,
) -> DataFrame:
    """Compute each feature's null and zero percentages in both months and its population stability index (PSI).

    A bin that is empty in only one month makes the PSI infinite, unless ``epsilon`` sets a minimum proportion. Values
    outside the base month's range are not binned unless ``open_ends`` is set. The PSI includes a null-rate term
    when both months have nulls, and is null for a feature that is constant in the base month.
    """
    edges = _compute_quantile_edges(
        panel.where(spec.among_sql([base_month])), features, bins
    )
    if open_ends:
        inner_edges = F.slice("edges", 2, F.size("edges") - 2)
        edges = edges.withColumn(
            "edges",
            F.concat(F.lit([float("-inf")]), inner_edges, F.lit([float("inf")])),
        )
    stats = F.struct("n_rows", "n_values", "n_zero", "in_bin")
    histograms = _build_monthly_histograms(
        panel.where(spec.among_sql([base_month, current_month])),
        features,
        edges,
        bins,
        spec,
    )
    paired_df = histograms.groupBy("column_no").agg(
        _value_for_month(stats, base_month, spec).alias("base"),
        _value_for_month(stats, current_month, spec).alias("current"),
    )
    month_stats = F.col("base"), F.col("current")
    null_rates = [
        (month["n_rows"] - month["n_values"]) / month["n_rows"] for month in month_stats
    ]
    zero_rates = [month["n_zero"] / month["n_rows"] for month in month_stats]

    def add_psi_term(acc: Column, bin_no: Column) -> Column:
        proportions = (
            _get_bin_count(month["in_bin"], bin_no) / month["n_values"]
            for month in month_stats
        )
        return acc + _psi_term(
            *(F.greatest(proportion, F.lit(epsilon)) for proportion in proportions)
        )

    def build_percent_columns(prefix: str, rates: Sequence[Column]) -> list[Column]:
        base, current = (100.0 * rate for rate in rates)
        metrics = {"base": base, "current": current, "gap": F.abs(current - base)}
        return [
            metric.alias(f"{prefix}_{suffix}") for suffix, metric in metrics.items()
        ]

    null_term = F.when(F.least(*null_rates) > 0, _psi_term(*null_rates)).otherwise(0.0)
    psi = F.aggregate(
        F.sequence(F.lit(1), F.size("edges") - 1), null_term, add_psi_term
    )
    all_features_df = build_column_index(panel.sparkSession, features).join(
        paired_df, "column_no", "left"
    )
    return all_features_df.join(edges, "column_no", "left").select(
        column_name(features).alias("feature"),
        *build_percent_columns("null", null_rates),
        *build_percent_columns("zero", zero_rates),
        F.when(F.col("edges").isNotNull() & (F.col("current.n_values") > 0), psi).alias(
            "psi"
        ),
    )


def compute_cdf_at_thresholds(
    panel: DataFrame, thresholds: DataFrame, base_month: int
) -> DataFrame:
    """Compute the monthly fraction of values at or below each distinct (``feature``, ``threshold``).

    Values are binned between a feature's thresholds, so each is counted once rather than once per threshold.
    """
    thresholds = materialize(thresholds)
    threshold_counts = dict(thresholds.groupBy("feature").count().collect())
    features = sorted(threshold_counts)
    edges = thresholds.groupBy("feature").agg(
        F.sort_array(F.collect_list("threshold")).alias("edges")
    )
    feature_index = build_column_index(panel.sparkSession, features).withColumn(
        "feature", column_name(features)
    )
    edges = edges.join(feature_index, "feature")
    if sum(threshold_counts.values()) <= MAX_BROADCAST_ROWS:
        edges = F.broadcast(edges)

    long_df = unpivot_numeric(panel, features, [MONTH]).join(edges, "column_no")
    binned_df = with_bin(
        long_df, max(threshold_counts.values(), default=0), ties_go_up=False
    )
    bin_counts = binned_df.groupBy("column_no", MONTH, "bin_no").agg(
        F.count("value").alias("n_values")
    )
    monthly_totals = bin_counts.groupBy("column_no", MONTH).agg(
        F.sum("n_values").alias("n_values")
    )
    grid = monthly_totals.join(edges, "column_no").select(
        "*", F.posexplode("edges").alias("bin_no", "threshold")
    )

    cumulative_window = Window.partitionBy("column_no", MONTH).orderBy("bin_no")
    base_cdf = _value_for_month("share_left", base_month).over(
        Window.partitionBy("feature", "threshold")
    )
    return (
        grid.join(
            bin_counts.withColumnRenamed("n_values", "in_gap"),
            ["column_no", MONTH, "bin_no"],
            "left",
        )
        .withColumn(
            "n_left", F.sum(F.coalesce("in_gap", F.lit(0))).over(cumulative_window)
        )
        .withColumn("share_left", F.try_divide("n_left", "n_values"))
        .withColumn("shift", F.col("share_left") - base_cdf)
        .join(thresholds, ["feature", "threshold"])
        .select(*thresholds.columns, MONTH, "n_values", "n_left", "share_left", "shift")
    )


def compute_monthly_feature_auc(
    labelled_df: DataFrame,
    features: Sequence[str],
    base_month: Period | None,
    spec: PanelSpec = MONTHLY_SPEC,
) -> DataFrame:
    """Compute each feature's monthly churn AUC, its shift from the base month, and the hit rate among its nulls."""
    group_cols = ["column_no", spec.period]
    long_df = unpivot_numeric(
        labelled_df.withColumn("_hit", is_target_churner()),
        features,
        [spec.period, "_hit"],
    )
    count_exprs = [F.count("*").alias("n_rows"), F.count_if("_hit").alias("n_hit")]
    counts = materialize(
        long_df.groupBy(*group_cols, F.col("value").alias("prob")).agg(*count_exprs)
    )
    null_hit_rates = counts.where("prob IS NULL").select(
        *group_cols, F.expr("n_hit / n_rows AS null_hit_rate")
    )
    auc_df = compute_auc_from_counts(
        counts.where("prob IS NOT NULL"), group_cols, ["hit"]
    ).join(null_hit_rates, group_cols, "full")
    base_auc = F.max(F.when(F.col(spec.period) == base_month, F.col("auc_hit"))).over(
        Window.partitionBy("column_no")
    )
    return auc_df.fillna(0, ["n_rows", "n_hit"]).select(
        column_name(features).alias("feature"),
        spec.period,
        F.col("n_hit").alias("positives"),
        (F.col("n_rows") - F.col("n_hit")).alias("negatives"),
        F.col("auc_hit").alias("auc"),
        "null_hit_rate",
        (F.col("auc_hit") - base_auc).alias("auc_shift"),
    )
