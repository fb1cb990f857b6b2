"""Jobs that label the panel with churn classes and prepare it for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.campaign import is_target_churner, is_churner
from panelkit.functions.columns import double_array
from panelkit.functions.months import month_range
from panelkit.operators import labels
from panelkit.schema import (
    CLASS,
    KEYS,
    LEAVES_IN_ONE,
    LEAVES_IN_TWO,
    MONTH,
    get_feature_columns,
)
from panelkit.sources.tables import read_panel
from panelkit.sources.workspace import Workspace

# These weights are close enough to 1 not to affect training, but identify the class in tools that only expose weights.
_CLASS_WEIGHTS = {LEAVES_IN_TWO: 1.00002, LEAVES_IN_ONE: 1.00001}


def churn_labels(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Label each snapshot by whether the customer churns in one month, churns in two months, or is retained.

    Fails on null or duplicate keys. Writes the labelled panel as a table and as gzipped CSV, plus its class counts.
    """
    workspace = Workspace.open(spark, "churn_labels", output_dir)
    panel = read_panel(spark, data_dir)
    labels.require_unique_keys(panel)
    labelled_df = workspace.save("labelled", labels.with_class(panel))
    workspace.export("labelled.csv.gz", labelled_df)
    workspace.export(
        "class_counts.tsv", labels.class_counts(labelled_df).orderBy(MONTH)
    )
    return labelled_df.select(*KEYS, CLASS)


def label_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class and month to check the class balance."""
    return labels.class_counts(
        labels.with_class(read_panel(spark, data_dir).select(*KEYS))
    )


def presence_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full customer-by-month grid, showing gaps, reactivations and the resulting class."""
    return labels.build_presence_grid(read_panel(spark, data_dir))


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    train: Sequence[int] = month_range(201901, 202104),
    test: Sequence[int] = (202106,),
    future: Sequence[int] = (202108,),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Build model-agnostic training input: each month's split, both binary targets, sample weights and features."""
    panel = read_panel(spark, data_dir)
    matrix_df = labels.with_class(panel).select(
        *KEYS,
        labels.month_role({"train": train, "test": test, "future": future}).alias(
            "month_role"
        ),
        is_target_churner().cast("int").alias("target_baja2"),
        is_churner().cast("int").alias("target_any"),
        labels.lookup_weight(CLASS, _CLASS_WEIGHTS).alias("class_weight"),
        double_array(get_feature_columns(panel, exclude)).alias("features"),
    )
    weight = labels.balanced_weight(
        matrix_df, F.when(F.col("month_role") == "train", F.col("target_any") == 1)
    )
    null_count = F.size(F.filter("features", lambda value: value.isNull()))
    return matrix_df.select(
        *matrix_df.columns[:-1],
        weight.alias("balanced_weight"),
        "features",
        null_count.alias("n_missing"),
    )
