"""Tests for writing wide tables directly from Arrow batches."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from panelkit.operators.history import with_history
from panelkit.sources import arrow_parts, files
from panelkit.sources.workspace import Workspace
from tests.helpers import KEY_DDL, rows, settings


def save_unchanged(workspace, df):
    return workspace.save_batches(
        "table", df, lambda batches: batches, df.schema.toNullable()
    )


@pytest.mark.parametrize("batch_rows", ["1", "1000"])
def test_stored_history_equals_computed_history_on_extreme_values(
    spark, folder, batch_rows
):
    counts = (-(2**31), 2**31 - 1, None, 0, 7, 7)
    totals = (2**63 - 1, -(2**63), 2**53 + 1, None, 3, 1)
    amounts = (0.1, float("nan"), -0.0, float("inf"), float("inf"), None)
    months = list(
        zip((202011, 202012, 202103, 202104, 202105, 202106), counts, totals, amounts)
    )
    records = [(customer, *month) for customer in (1, 2, 2) for month in months]
    panel_df = spark.createDataFrame(records, f"{KEY_DDL}, a int, b bigint, c double")
    columns = ["a", "b", "c"]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        stored_df = with_history(
            panel_df, columns, store=partial(folder.save_batches, "table")
        )
        computed_df = with_history(panel_df, columns)
        assert stored_df.schema == computed_df.schema
        assert sorted(map(repr, stored_df.collect())) == sorted(
            map(repr, computed_df.collect())
        )


def test_empty_dataframe_overwrites_existing_table(spark, tmp_path):
    workspace = Workspace(spark, f"file://{tmp_path}/50% of #1")
    assert rows(save_unchanged(workspace, spark.range(3))) == [(0,), (1,), (2,)]
    assert rows(save_unchanged(workspace, spark.range(0))) == []
    assert spark.read.parquet(workspace.path("table")).dtypes == [("id", "bigint")]
    assert files.is_complete(spark, workspace.path("table"))


def test_does_not_overwrite_directory_not_written_by_job(spark, folder):
    files.write_text(spark, folder.path("table/notes.txt"), "mine")
    with pytest.raises(FileExistsError):
        save_unchanged(folder, spark.range(3))
    assert files.children(spark, folder.path("table")) == ["notes.txt"]


def test_failed_write_leaves_no_rows_or_success_marker(spark, folder):
    def fail_on_last_row(batches):
        for batch in batches:
            yield batch
            if 9 in batch["id"].to_pylist():
                raise ValueError("unreadable row")

    df = spark.range(10, numPartitions=2)
    with pytest.raises(PythonException, match="unreadable row"):
        folder.save_batches("table", df, fail_on_last_row, df.schema)
    assert (
        not files.is_complete(spark, folder.path("table"))
        and spark.read.parquet(folder.path("table")).isEmpty()
    )


@pytest.mark.parametrize(
    "codec, by_arrow", [("zstd", True), ("uncompressed", True), ("lz4_raw", False)]
)
def test_uses_session_compression_codec(spark, tmp_path, codec, by_arrow):
    with settings(spark, {"spark.sql.parquet.compression.codec": codec}):
        assert rows(
            save_unchanged(Workspace(spark, str(tmp_path)), spark.range(1))
        ) == [(0,)]
    (metadata,) = [
        part
        for part in map(pq.read_metadata, (tmp_path / "table").glob("*.parquet"))
        if part.num_rows
    ]
    assert codec.upper().startswith(metadata.row_group(0).column(0).compression)
    assert ("arrow" in metadata.created_by) == by_arrow


def test_writes_to_filesystem_only_spark_can_open(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.batches.link./out", tmp_path.as_uri()
    )
    assert rows(
        save_unchanged(Workspace(spark, "viewfs://batches/out"), spark.range(2))
    ) == [(0,), (1,)]
    assert (tmp_path / "table" / "_SUCCESS").exists()


def test_row_groups_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"id": range(10)})
    groups = list(
        arrow_parts._iter_row_groups(
            (batch[start : start + 2] for start in range(0, 14, 2)), size=32
        )
    )
    assert [group["id"].to_pylist() for group in groups] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]
