"""Jobs that analyse the logs of earlier model comparisons and hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.draws import DEFAULT_SEED
from panelkit.learning.proposals import propose_trials
from panelkit.learning.spaces import Integer, Real, Space
from panelkit.operators import significance, trial_logs
from panelkit.runtime import materialize
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace

_GRID_PARAMETERS = ("cp", "maxdepth", "minsplit", "minbucket")
_LOGGED_SEARCH_SPACE = Space(
    {
        "num_iterations": Integer(1, 2195, log=True),
        "learning_rate": Real(1 / 256, 1 / 2, log=True),
        "feature_fraction": Real(0.05, 1.0),
        "min_data_in_leaf": Integer(1, 4096, log=True),
        "num_leaves": Integer(2, 1024, log=True),
    }
)
_LOGGED_PARAMETERS = tuple(_LOGGED_SEARCH_SPACE.parameters)


def _read_deduplicated_log(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_table(spark, data_dir, table_name).distinct()


def paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two models on the same splits, reporting their means, the win rate and the signed-rank test."""
    return significance.signed_rank_test(
        _read_deduplicated_log(spark, data_dir, "paired_runs"), ["comparison_id"]
    )


def sequential_comparison(
    spark: SparkSession, data_dir: str, *, budget: int = 50, alpha: float = 0.05
) -> DataFrame:
    """Replay each comparison run by run, stop at the first significant difference and report the winner."""
    tests_df = significance.sequential_test(
        _read_deduplicated_log(spark, data_dir, "paired_runs"),
        ["comparison_id"],
        budget,
        alpha,
    )
    results_df = tests_df.dropna(subset="winner")
    return results_df.select(
        "comparison_id",
        F.col("pairs").alias("runs_used"),
        "winner",
        "p_value",
        "mean1",
        "mean2",
    )


def grid_ranking(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank tree configurations by mean profit across all logged grid searches."""
    ranking_df = materialize(
        trial_logs.rank_settings(
            _read_deduplicated_log(spark, data_dir, "grid_log"), _GRID_PARAMETERS
        )
    )
    Workspace.open(spark, "grid_ranking", output_dir).export(
        "ranking.tsv", ranking_df.orderBy("position")
    )
    return ranking_df


def selection_optimism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate selection bias (winner's curse): how much less each search's best configuration earns on other seeds."""
    return trial_logs.estimate_selection_bias(
        _read_deduplicated_log(spark, data_dir, "grid_log"), _GRID_PARAMETERS
    )


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best metric so far, rank, elapsed time and restart flag for each trial of each search."""
    return trial_logs.compute_search_progress(
        _read_deduplicated_log(spark, data_dir, "search_log")
    )


def parameter_importance(
    spark: SparkSession, data_dir: str, *, bins: int = 5
) -> DataFrame:
    """Report each hyperparameter's importance in each search, and the mean metric for each range of its values."""
    return trial_logs.compute_parameter_effects(
        _read_deduplicated_log(spark, data_dir, "search_log"), _LOGGED_PARAMETERS, bins
    )


def parameter_interactions(
    spark: SparkSession, data_dir: str, *, bins: int = 5
) -> DataFrame:
    """Report pairwise hyperparameter interactions in each search, such as many trees with a low learning rate."""
    return trial_logs.compute_parameter_pair_effects(
        _read_deduplicated_log(spark, data_dir, "search_log"), _LOGGED_PARAMETERS, bins
    )


def refit_parameters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Convert each search's best trial into hyperparameters for the final fit, saved as one JSON line per search."""
    best_trials_df = materialize(
        trial_logs.get_best_trials(
            read_table(spark, data_dir, "search_log"), _LOGGED_PARAMETERS
        )
    )
    params_df = best_trials_df.select(
        trial_logs.SEARCH,
        F.struct(
            F.col("num_iterations").alias("rounds"),
            "learning_rate",
            F.col("num_leaves").alias("max_leaves"),
            F.col("final_min_data_in_leaf").alias("min_leaf"),
            F.col("feature_fraction").alias("feature_share"),
        ).alias("boosting"),
    )
    Workspace.open(spark, "refit_parameters", output_dir).export_json(
        "settings.json", params_df
    )
    return best_trials_df


def propose_next_trials(
    spark: SparkSession,
    data_dir: str,
    *,
    proposals: int = 5,
    space: Space = _LOGGED_SEARCH_SPACE,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Propose the most promising untried configurations for each stopped search, based on its logged trials.

    Each proposal includes its predicted metric, uncertainty and expected improvement.
    """
    return propose_trials(
        _read_deduplicated_log(spark, data_dir, "search_log"), space, proposals, seed
    )
