"""Scoring the panel with models imported from text files."""

import re
from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import double_array, quoted
from panelkit.learning.arrays import to_list_array, to_matrix
from panelkit.learning.matrix import MISSING_SENTINEL, FEATURES_COL, FeatureMatrix
from panelkit.learning.scoring import can_broadcast, passes, can_score_in_sql
from panelkit.learning.tree_sql import leaves_sql, score_sql
from panelkit.learning.tree_table import TreeTable
from panelkit.learning.trees import NODE_DTYPE, TreeModel
from panelkit.operators.history import delta_sql, lag_sql, select_with_lookback
from panelkit.runtime import materialize, union_by_name
from panelkit.schema import CUSTOMER, KEYS, MONTH

_LAG_DELTA_PATTERN = re.compile(r"(.+)_(lag|delta)([12])")
_SCORE_SCHEMA = (
    f"file_name string, {CUSTOMER} bigint, {MONTH} int, prob double, leaves array<int>"
)
_ROWS_PER_BATCH = 1024


def _feature_sql(name: str, columns: Collection[str]) -> str | None:
    """Return SQL for a feature (case-insensitive), or None if it is neither a panel column nor derivable from one."""
    name = name.lower()
    if name in columns:
        return quoted(name)
    match = _LAG_DELTA_PATTERN.fullmatch(name)
    if match and match[1] in columns:
        return (lag_sql if match[2] == "lag" else delta_sql)(match[1], int(match[3]))
    return None


def unknown_features(nodes: DataFrame, panel: DataFrame) -> DataFrame:
    """Return each model file's split features that the panel cannot provide. They are scored as missing values."""
    columns = [column.lower() for column in panel.columns]
    name = F.lower("feature")
    base_name = F.regexp_extract(name, f"^{_LAG_DELTA_PATTERN.pattern}$", 1)
    return (
        nodes.where(~name.isin(columns) & ~base_name.isin(columns))
        .select("file_name", "feature")
        .distinct()
    )


def _to_tree_model(nodes_pdf: pd.DataFrame) -> TreeModel:
    """Build a ``TreeModel`` from one model file's node table."""
    nodes_pdf = nodes_pdf.assign(
        is_leaf=nodes_pdf["node"] < 0, number=nodes_pdf["node"].abs()
    )
    nodes_pdf = nodes_pdf.sort_values(["tree_no", "is_leaf", "number"])
    node_index = pd.MultiIndex.from_frame(nodes_pdf[["tree_no", "node"]])
    nodes = np.zeros(len(nodes_pdf), NODE_DTYPE)
    nodes["feature"], feature_names = pd.factorize(nodes_pdf["feature"].str.lower())
    for field in ("tree_no", "depth", "threshold", "n_rows"):
        nodes[field] = nodes_pdf[field]
    for side in ("left", "right"):
        nodes[side] = node_index.get_indexer(
            pd.MultiIndex.from_frame(nodes_pdf[["tree_no", f"{side}_child"]])
        )
    missing_rule = nodes_pdf["missing_rule"]
    nodes["missing_left"] = (missing_rule == "left") | (
        (missing_rule == "zero") & (nodes_pdf["threshold"] >= 0)
    )
    nodes["gain"], nodes["value"] = (
        nodes_pdf["gain"].fillna(0.0),
        nodes_pdf["node_value"],
    )
    return TreeModel(
        tuple(feature_names),
        nodes,
        averaged=bool(nodes_pdf["averaged"].iloc[0]),
        logistic=True,
    )


def _build_model_inputs(
    panel: DataFrame, feature_names: Sequence[str], month: int | None
) -> DataFrame:
    """Select the key columns and a ``values`` array containing only the given features."""
    columns = {column.lower() for column in panel.columns}
    aliases = [f"input_{index}" for index in range(len(feature_names))]
    input_exprs = [
        f"{_feature_sql(name, columns) or 'NULL'} AS {alias}"
        for name, alias in zip(feature_names, aliases)
    ]
    if month is None:
        df = panel.selectExpr(*KEYS, *input_exprs)
    else:
        df = (
            select_with_lookback(panel, month, month)
            .selectExpr(*KEYS, *input_exprs)
            .where(F.col(MONTH) == month)
        )
    return df.select(*KEYS, double_array(aliases, MISSING_SENTINEL).alias("values"))


def _score(
    panel: DataFrame,
    models: Mapping[str, TreeModel],
    month: int | None,
    with_leaves: bool,
) -> DataFrame:
    feature_names = sorted(
        set().union(*(model.used_names for model in models.values()))
    )
    aligned_models = {
        file_name: model.reading(feature_names) for file_name, model in models.items()
    }
    score_fn = (
        _score_in_sql
        if aligned_models and can_score_in_sql(list(aligned_models.values()))
        else _score_in_arrow
    )
    scores_df = score_fn(
        _build_model_inputs(panel, feature_names, month), aligned_models, with_leaves
    )
    return scores_df if with_leaves else scores_df.drop("leaves")


def _score_in_sql(
    inputs: DataFrame, readers: Mapping[str, TreeModel], with_leaves: bool
) -> DataFrame:
    sql_builders = (
        {"prob": score_sql, "leaves": leaves_sql}
        if with_leaves
        else {"prob": score_sql}
    )

    def build_score_struct(file_name: str) -> Column:
        output_cols = (
            F.expr(build_sql(readers[file_name], "`values`")).alias(name)
            for name, build_sql in sql_builders.items()
        )
        return F.struct(F.lit(file_name).alias("file_name"), *output_cols)

    return inputs.select(
        *KEYS, F.inline(F.array(*map(build_score_struct, readers)))
    ).select("file_name", *KEYS, *sql_builders)


def _score_in_arrow(
    inputs: DataFrame, readers: Mapping[str, TreeModel], with_leaves: bool
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                values = to_matrix(chunk["values"])
                for file_name, model in readers.items():
                    leaf_nodes = model.reach(values)
                    leaves = (
                        model.leaf_numbers(leaf_nodes)
                        if with_leaves
                        else leaf_nodes[:, :0]
                    )
                    yield pa.record_batch(
                        {
                            "file_name": pa.repeat(file_name, len(chunk)),
                            **{key: chunk[key] for key in KEYS},
                            "prob": model.running_scores(
                                model.nodes["value"][leaf_nodes]
                            )[:, -1],
                            "leaves": to_list_array(leaves.astype(np.int32)),
                        }
                    )

    return inputs.mapInArrow(score_batches, _SCORE_SCHEMA)


def _to_tree_table(nodes: DataFrame) -> TreeTable:
    """Convert one model file's nodes to a ``TreeTable``, with even IDs for splits and odd IDs for leaves."""
    node_id_cols = {"node": "node", "left_child": "`left`", "right_child": "`right`"}
    renamed_df = nodes.selectExpr(
        "tree_no",
        *(
            f"if({old} < 0, -2 * {old} - 1, 2 * {old}) AS {new}"
            for old, new in node_id_cols.items()
        ),
        "lower(feature) AS feature",
        "threshold",
        "CAST(NULL AS array<int>) AS categories",
        "missing_rule = 'left' OR missing_rule = 'zero' AND threshold >= 0 AS missing_left",
        "gain",
        "n_rows",
        "node_value AS value",
    )
    feature_names, averaged = nodes.agg(
        F.sort_array(F.collect_set(F.lower("feature"))), F.bool_or("averaged")
    ).first()
    return TreeTable(
        tuple(feature_names) or ("",),
        materialize(renamed_df),
        {"averaged": averaged, "logistic": True},
    )


def _score_with_joins(
    panel: DataFrame, trees: TreeTable, month: int | None, with_leaves: bool
) -> DataFrame:
    df = _build_model_inputs(panel, trees.names, month).select(
        *KEYS, array_to_vector(F.col("values")).alias(FEATURES_COL)
    )
    df = trees.with_leaves(FeatureMatrix(df, trees.names)) if with_leaves else df
    return trees.scores(FeatureMatrix(df, trees.names)).select(
        *KEYS, "prob", *(["leaves"] if with_leaves else [])
    )


def score_panel(
    panel: DataFrame,
    nodes: DataFrame,
    month: int | None = None,
    with_leaves: bool = False,
) -> DataFrame:
    """Return ``prob``, and optionally ``leaves``, for each model file and panel row, limited to ``month`` if given.

    Lags and deltas are computed only for features used in a split. Files are batched by node count into as few
    passes as the broadcast limit allows; a file that exceeds the limit is scored with joins. A pass of small
    models runs as SQL expressions, without a Python worker.
    """
    node_counts = dict(sorted(nodes.groupBy("file_name").count().collect()))
    file_batches = [
        list(node_counts)[span.start : span.stop]
        for span in passes(list(node_counts.values()))
    ]
    results = []
    for file_names in file_batches:
        batch_nodes_df = nodes.where(F.col("file_name").isin(file_names))
        if can_broadcast(sum(node_counts[name] for name in file_names)):
            models = {
                name: _to_tree_model(pdf)
                for name, pdf in batch_nodes_df.toArrow()
                .to_pandas()
                .groupby("file_name")
            }
            scores_df = _score(panel, models, month, with_leaves)
        else:
            scores_df = _score_with_joins(
                panel, _to_tree_table(batch_nodes_df), month, with_leaves
            )
            scores_df = scores_df.select(F.lit(file_names[0]).alias("file_name"), "*")
        results.append(materialize(scores_df) if len(file_batches) > 1 else scores_df)
    return union_by_name(results)
