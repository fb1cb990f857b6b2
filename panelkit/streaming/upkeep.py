"""Incremental maintenance of the snapshot, class label and data quality tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelkit.functions.months import in_months, shift_month
from panelkit.operators.labels import (
    HORIZON,
    get_distinct_months,
    with_class,
    expand_months_by_horizon,
)
from panelkit.operators.quality import null_and_zero_counts
from panelkit.runtime import materialize
from panelkit.schema import CLASS, CUSTOMER, FEATURES, KEYS, MONTH, PANEL_SCHEMA
from panelkit.sources.extracts import (
    accepted_rows,
    latest_versions,
    parse_lines,
    rejected_lines,
)
from panelkit.sources.versions import MonthlyTable
from panelkit.sources.workspace import AppendOnlyLog, Workspace
from panelkit.streaming.batches import build_monthly_table_writer

_LINE_KEY = ["file_id", "line_no"]


def _table(workspace: Workspace, name: str, schema_ddl: str) -> MonthlyTable:
    return MonthlyTable(
        workspace.spark, workspace.path(name), StructType.fromDDL(schema_ddl)
    )


def snapshot_table(workspace: Workspace) -> MonthlyTable:
    """Return the table holding the latest version of each customer-month and a reference to its source line."""
    lineage_ddl = "delivered_at timestamp, file_id bigint, line_no int, versions bigint"
    return _table(workspace, "snapshots", f"{PANEL_SCHEMA.toDDL()}, {lineage_ddl}")


def class_table(workspace: Workspace) -> MonthlyTable:
    """Return the table holding the class label of each ingested row."""
    return _table(
        workspace, "classes", f"{CUSTOMER} bigint, {MONTH} int, {CLASS} string"
    )


def quality_table(workspace: Workspace) -> MonthlyTable:
    """Return the table holding null and zero counts per month and feature."""
    metrics_ddl = "n_rows bigint, n_null bigint, n_zero bigint, null_pct double, zero_pct double, broken boolean"
    return _table(workspace, "quality", f"{MONTH} int, feature string, {metrics_ddl}")


def _drop_seen_lines(
    log: AppendOnlyLog, lines_df: DataFrame, entry_id: str
) -> DataFrame:
    """Drop lines already logged by other batches, ignoring any entry left by a failed attempt at this batch."""
    seen_df = log.read(without=entry_id)
    if seen_df is None:
        return lines_df
    # Filter to the batch's file ID range so that Parquet statistics can skip most of the log.
    min_id, max_id = lines_df.agg(F.min("file_id"), F.max("file_id")).first()
    return lines_df.join(
        seen_df.where(F.col("file_id").between(min_id, max_id)), _LINE_KEY, "left_anti"
    )


def upsert_extracts(lines_df: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Upsert raw extract lines into ``snapshot_table``, appending rejected lines to the ``quarantine`` log.

    A line can be redelivered at any time, so the deduplication keys are stored in a table, where they can grow
    without bound, rather than in the streaming state store.
    """
    table = snapshot_table(workspace)
    seen_log = workspace.log("seen_lines")
    quarantine = workspace.log("quarantine")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        entry_id = f"batch_{batch_id}"
        parsed_df = materialize(
            parse_lines(_drop_seen_lines(seen_log, batch_df.distinct(), entry_id))
        )
        seen_log.append(parsed_df.select(*_LINE_KEY), entry_id)
        quarantine.append(rejected_lines(parsed_df), entry_id)
        existing_df = table.read(get_distinct_months(parsed_df.dropna(subset=MONTH)))
        return latest_versions(
            existing_df.unionByName(accepted_rows(parsed_df), allowMissingColumns=True)
        )

    return build_monthly_table_writer(lines_df, table, merge_batch)


def upsert_classes(snapshots_df: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Incrementally update ``class_table`` from a stream of snapshots.

    A new row can change labels in its own month and the two preceding months. A new latest month also resolves
    labels in months that were too recent to label, including for customers with no new rows. Only the affected
    months are recomputed and rewritten.
    """
    table = class_table(workspace)

    def relabel_batch(batch_df: DataFrame, _: int) -> DataFrame:
        batch_months = get_distinct_months(batch_df)
        stored_months = table.months()
        latest_month = max(batch_months + stored_months, default=0)
        affected_months = {
            shift_month(month, -lag)
            for month in batch_months
            for lag in range(HORIZON + 1)
        }
        if stored_months and latest_month > stored_months[-1]:
            affected_months |= {
                shift_month(stored_months[-1], -lag) for lag in range(HORIZON)
            }
        keys_df = (
            table.read(expand_months_by_horizon(affected_months))
            .select(*KEYS)
            .union(batch_df)
            .distinct()
        )
        return with_class(keys_df, latest_month).where(in_months(*affected_months))

    return build_monthly_table_writer(snapshots_df.select(*KEYS), table, relabel_batch)


def monitor_quality(snapshots_df: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Update ``quality_table``. The state is only three counters per month and feature, so no watermark is needed."""
    counts_df = null_and_zero_counts(snapshots_df, FEATURES)
    return build_monthly_table_writer(
        counts_df, quality_table(workspace), lambda batch_df, _: batch_df, mode="update"
    )
