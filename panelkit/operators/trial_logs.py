"""Reports on the trial logs of grid and adaptive hyperparameter searches. Input logs must be deduplicated."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import tile
from panelkit.operators.cells import column_name, unpivot_numeric
from panelkit.operators.ordering import with_running_aggregates, with_position
from panelkit.runtime import broadcast_if_small

SEED = "semilla"
PROFIT = "ganancia_test"
SEARCH = "search_id"
LINE = "line_no"
METRIC = "metrica"


def rank_settings(log_df: DataFrame, param_cols: Sequence[str]) -> DataFrame:
    """Rank grid configurations by mean profit. ``pending`` counts the seeds with no result for a configuration."""
    summary_df = (
        log_df.dropna(subset=PROFIT)
        .groupBy(*param_cols)
        .agg(
            F.count("*").alias("runs"),
            F.avg(PROFIT).alias("mean_profit"),
            F.stddev(PROFIT).alias("sd_profit"),
            F.min(PROFIT).alias("min_profit"),
            F.max(PROFIT).alias("max_profit"),
        )
    )
    ranked_df = with_position(
        summary_df, [F.round("mean_profit", 2).desc(), *param_cols]
    ).drop("n_rows")
    return ranked_df.withColumn(
        "pending", log_df.agg(F.count_distinct(SEED)).scalar() - F.col("runs")
    )


def estimate_selection_bias(log_df: DataFrame, param_cols: Sequence[str]) -> DataFrame:
    """Return each seed's best configuration and how far its profit exceeds its mean profit over the other seeds."""
    results_df = log_df.dropna(subset=PROFIT)
    best_config = F.min_by(
        F.struct(*param_cols, F.col(PROFIT).alias("own_profit")),
        F.struct(-F.col(PROFIT), *param_cols),
    )
    best_per_seed_df = (
        results_df.groupBy(SEED).agg(best_config.alias("best")).select(SEED, "best.*")
    )
    totals_df = results_df.groupBy(*param_cols).agg(
        (F.count("*") - 1).alias("other_runs"), F.sum(PROFIT).alias("total")
    )
    own_profit = F.col("own_profit")
    others_mean = F.try_divide(F.col("total") - own_profit, F.col("other_runs"))
    return best_per_seed_df.join(
        broadcast_if_small(totals_df), list(param_cols)
    ).select(
        SEED,
        *param_cols,
        own_profit,
        "other_runs",
        others_mean.alias("others_mean"),
        (own_profit - others_mean).alias("optimism"),
    )


def _log_time_seconds() -> Column:
    """Parse the log's UTC timestamp into epoch seconds, regardless of the session time zone.

    The date and time may be separated by a dot or a space.
    """
    timestamp_str = F.concat(F.translate("fecha", ".", " "), F.lit("Z"))
    return F.unix_timestamp(timestamp_str, "yyyyMMdd HHmmssX")


def compute_search_progress(log_df: DataFrame) -> DataFrame:
    """Return each trial's seconds since the search started, best metric so far, rank and restart flag."""
    metric = F.col(METRIC)
    best_before = F.col("best_before")
    trials_df = log_df.select(
        SEARCH, LINE, "iter", metric, _log_time_seconds().alias("second")
    )
    ranked_df = with_running_aggregates(
        trials_df, [metric.desc_nulls_last(), LINE], [SEARCH], sums={"rank": F.lit(1)}
    )
    running_max_exprs = {"best_before": metric, "previous": F.struct(LINE, "iter")}
    progress_df = with_running_aggregates(
        ranked_df, [LINE], [SEARCH], earlier_maxima=running_max_exprs
    )
    start_times_df = trials_df.groupBy(SEARCH).agg(F.min("second").alias("start"))
    return progress_df.join(broadcast_if_small(start_times_df), SEARCH).select(
        SEARCH,
        LINE,
        (F.col("second") - F.col("start")).alias("elapsed_s"),
        F.greatest(metric, best_before).alias("metrica_mejor"),
        (metric.isNotNull() & (best_before.isNull() | (metric > best_before))).alias(
            "improved"
        ),
        F.when(metric.isNotNull(), F.col("rank").cast("int")).alias("trial_rank"),
        F.coalesce(F.col("iter") <= F.col("previous.iter"), F.lit(False)).alias(
            "restarted"
        ),
    )


def _bin_trials(
    log_df: DataFrame, param_cols: Sequence[str], num_bins: int
) -> DataFrame:
    unpivoted_df = unpivot_numeric(
        log_df.dropna(subset=METRIC), param_cols, [SEARCH, LINE, METRIC]
    )
    ranked_df = with_position(unpivoted_df, ["value", LINE], [SEARCH, "column_no"])
    return ranked_df.withColumn(
        "bin_no", tile(F.col("position"), F.col("n_rows"), num_bins)
    )


def compute_parameter_effects(
    log_df: DataFrame, param_cols: Sequence[str], num_bins: int = 5
) -> DataFrame:
    """Return the mean metric per equal-frequency bin of each parameter, and the share of variance the bins explain."""
    bin_stats_df = (
        _bin_trials(log_df, param_cols, num_bins)
        .groupBy(SEARCH, "column_no", "bin_no")
        .agg(
            F.count("*").alias("trials"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.avg(METRIC).alias("mean_metrica"),
            F.var_pop(METRIC).alias("variance"),
            F.min(METRIC).alias("worst"),
            F.max(METRIC).alias("best"),
        )
    )
    param_window = Window.partitionBy(SEARCH, "column_no")
    num_trials = F.col("trials")
    bin_mean = F.col("mean_metrica")
    centred_df = bin_stats_df.withColumn(
        "offset",
        bin_mean
        - F.sum(num_trials * bin_mean).over(param_window)
        / F.sum(num_trials).over(param_window),
    )
    ss_between = F.sum(num_trials * F.col("offset") * F.col("offset")).over(
        param_window
    )
    ss_within = F.sum(num_trials * F.col("variance")).over(param_window)
    has_variance = F.min("worst").over(param_window) < F.max("best").over(param_window)
    variance_share = F.when(
        has_variance, F.try_divide(ss_between, ss_between + ss_within)
    ).alias("variance_share")
    param_name = column_name(param_cols).alias("parameter_name")
    return centred_df.select(
        SEARCH,
        param_name,
        "bin_no",
        num_trials,
        "low",
        "high",
        bin_mean,
        variance_share,
    )


def compute_parameter_pair_effects(
    log_df: DataFrame, param_cols: Sequence[str], num_bins: int = 5
) -> DataFrame:
    """Return the mean and best metric per non-empty 2D bin of each parameter pair, as data for a contour plot."""
    ordered_bins = F.sort_array(F.collect_list(F.struct("column_no", "bin_no")))[
        "bin_no"
    ]
    trials_df = (
        _bin_trials(log_df, param_cols, num_bins)
        .groupBy(SEARCH, LINE, METRIC)
        .agg(ordered_bins.alias("bins"))
    )
    pair_exprs = [
        f"struct('{a}' AS parameter_a, '{b}' AS parameter_b, bins[{i}] AS bin_a, bins[{j}] AS bin_b)"
        for (i, a), (j, b) in combinations(enumerate(param_cols), 2)
    ]
    pairs_df = trials_df.selectExpr(
        SEARCH, METRIC, f"inline(array({', '.join(pair_exprs)}))"
    )
    return pairs_df.groupBy(SEARCH, "parameter_a", "parameter_b", "bin_a", "bin_b").agg(
        F.count("*").alias("trials"),
        F.avg(METRIC).alias("mean_metrica"),
        F.max(METRIC).alias("best_metrica"),
    )


def get_best_trials(log_df: DataFrame, param_cols: Sequence[str]) -> DataFrame:
    """Return each search's best trial, with its minimum leaf size rescaled for training without undersampling."""
    leaf_size = F.rint(F.col("min_data_in_leaf") / F.col("undersampling")).cast("long")
    trial = F.struct(
        LINE, METRIC, *param_cols, leaf_size.alias("final_min_data_in_leaf")
    )
    best_trial = F.min_by(trial, F.struct(-F.col(METRIC), LINE))
    return (
        log_df.dropna(subset=METRIC)
        .groupBy(SEARCH)
        .agg(best_trial.alias("best"))
        .select(SEARCH, "best.*")
    )
