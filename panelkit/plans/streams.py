"""Streaming jobs that incrementally update a stored table from an input stream and return that table.

Rerunning a job with the same ``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from panelkit.schema import KEYS
from panelkit.sources.tables import stream_table
from panelkit.sources.workspace import Workspace
from panelkit.streaming import upkeep
from panelkit.streaming.batches import run_available_now


def stream_extract_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None
) -> DataFrame:
    """Upsert the latest delivered version of each customer-month, even if extracts arrive out of order."""
    workspace = Workspace.open(spark, "stream_extract_upsert", output_dir)
    run_available_now(
        upkeep.upsert_extracts(
            stream_table(spark, data_dir, "extract_lines", files_per_batch), workspace
        )
    )
    snapshots = upkeep.snapshot_table(workspace).read()
    return snapshots.select(
        *KEYS, "file_id", "line_no", "ctrx_quarter", "mcuentas_saldo", "versions"
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None
) -> DataFrame:
    """Count nulls and zeros per month and feature as snapshots arrive, to detect bad loads before scoring."""
    workspace = Workspace.open(spark, "stream_quality_monitor", output_dir)
    run_available_now(
        upkeep.monitor_quality(
            stream_table(spark, data_dir, "customer_months", files_per_batch), workspace
        )
    )
    return upkeep.quality_table(workspace).read()


def stream_churn_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None
) -> DataFrame:
    """Assign churn labels as new months arrive, and update them when a late-arriving row fills a gap."""
    workspace = Workspace.open(spark, "stream_churn_labels", output_dir)
    run_available_now(
        upkeep.upsert_classes(
            stream_table(spark, data_dir, "customer_months", files_per_batch), workspace
        )
    )
    return upkeep.class_table(workspace).read()
