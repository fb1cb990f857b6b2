"""Jobs that import, inspect and score with tree ensembles saved as text.

Models are read from the ``model_files`` table, or from the ``.txt`` files under ``model_dir`` if it is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.campaign import DEFAULT_CUTOFF
from panelkit.learning.imported import score_panel, unknown_features
from panelkit.operators.contacts import predict_by_budget, mean_score
from panelkit.operators.drift import compute_cdf_at_thresholds
from panelkit.operators.labels import get_latest_month
from panelkit.operators.model_reports import feature_importance, tree_sizes
from panelkit.plans.outputs import deliver_contact_list
from panelkit.runtime import materialize
from panelkit.schema import KEYS, get_feature_columns
from panelkit.sources import model_text
from panelkit.sources.tables import read_panel, read_table
from panelkit.sources.workspace import Workspace


def _read_model_files(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    return (
        model_text.read_model_folder(spark, model_dir)
        if model_dir
        else read_table(spark, data_dir, "model_files")
    )


def _load_scoring_nodes(
    workspace: Workspace, model_files: DataFrame, panel: DataFrame
) -> DataFrame:
    nodes = materialize(model_text.parse_nodes(model_files))
    workspace.export("unusable_files.tsv", model_text.unusable_files(model_files))
    workspace.export("unknown_features.tsv", unknown_features(nodes, panel))
    return nodes


def import_tree_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Parse the saved models into a single table of tree nodes and export a list of unusable files."""
    workspace = Workspace.open(spark, "import_tree_models", output_dir)
    model_files = _read_model_files(spark, data_dir, model_dir)
    workspace.export("unusable_files.tsv", model_text.unusable_files(model_files))
    return workspace.save("nodes", model_text.parse_nodes(model_files)).drop("averaged")


def saved_model_importance(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank each saved model's features by gain, and report their cover and split count."""
    return feature_importance(
        model_text.parse_nodes(_read_model_files(spark, data_dir, model_dir)),
        by=["file_name"],
    )


def saved_model_report(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Report each saved model's file status, tree sizes and splits on noise features."""
    model_files = _read_model_files(spark, data_dir, model_dir)
    sizes_df = tree_sizes(model_text.parse_trees(model_files), by=["file_name"])
    return model_files.select(
        "file_name", model_text.file_status().alias("status")
    ).join(sizes_df, "file_name", "left")


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the full panel with every usable model, returning probabilities and leaf indices."""
    workspace = Workspace.open(spark, "score_saved_models", output_dir)
    panel = read_panel(spark, data_dir)
    nodes = _load_scoring_nodes(
        workspace, _read_model_files(spark, data_dir, model_dir), panel
    )
    return score_panel(panel, nodes, with_leaves=True)


def saved_ensemble_contact_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    experiment: str = "boost",
    cut: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Run production scoring: average an experiment's model scores for the latest month and write the contact list."""
    workspace = Workspace.open(spark, "saved_ensemble_contact_list", output_dir)
    panel = read_panel(spark, data_dir)
    model_files = _read_model_files(spark, data_dir, model_dir).where(
        F.col("experimento") == experiment
    )
    scores = score_panel(
        panel,
        _load_scoring_nodes(workspace, model_files, panel),
        month=get_latest_month(panel),
    )
    ensemble_scores = scores.groupBy(*KEYS).agg(
        F.count("*").cast("int").alias("models"), mean_score()
    )
    return deliver_contact_list(workspace, predict_by_budget(ensemble_scores, cut))


def drift_at_split_points(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    base_month: int = 202102,
) -> DataFrame:
    """Measure drift at the saved models' split points: the monthly share of customers at or below each threshold."""
    panel = read_panel(spark, data_dir)
    feature = F.lower("feature").alias("feature")
    splits = model_text.parse_nodes(
        _read_model_files(spark, data_dir, model_dir)
    ).where(feature.isin(get_feature_columns(panel)))
    cdf_df = compute_cdf_at_thresholds(
        panel,
        splits.groupBy(feature, "threshold").agg(F.count("*").alias("splits")),
        base_month,
    )
    return cdf_df.select(
        "feature",
        "threshold",
        "foto_mes",
        "splits",
        "n_values",
        "n_left",
        "share_left",
        "shift",
    )
