"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import os

import pandas as pd

from panelkit.plans import streams
from panelkit.schema import CUSTOMER, MONTH
from panelkit.sources.workspace import Workspace
from tests.helpers import assert_same_rows, make_extract_line, local, run_statement


def _write_input_file(data_dir, table: str, batch_id: int, pdf: pd.DataFrame) -> None:
    path = data_dir / f"{table}.parquet" / f"{batch_id}.parquet"
    path.parent.mkdir(exist_ok=True)
    pdf.to_parquet(path, index=False, coerce_timestamps="us")
    arrival_time = path.stat().st_mtime + batch_id
    os.utime(path, (arrival_time, arrival_time))


def _delete_last_commit(table_dir) -> None:
    """Simulate a crash after a micro-batch writes its table version but before its checkpoint commit."""
    commits_dir = table_dir / "_stream" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def test_churn_labels_update_on_other_customers_rows_and_late_data(spark, tmp_path):
    batches = [
        [(1, 202011), (1, 202012), (2, 202011), (3, 202012)],
        [(2, 202106), (2, 202101)],
        [(2, 202012), (1, 202011)],
    ]
    for batch_id, keys in enumerate(batches):
        pdf = pd.DataFrame(keys, columns=[CUSTOMER, MONTH]).astype({MONTH: "int32"})
        _write_input_file(tmp_path, "customer_months", batch_id, pdf)
        result = streams.stream_churn_labels(
            spark, str(tmp_path), output_dir=tmp_path / "out"
        )
        assert_same_rows(
            local(result), run_statement("churn_labels", tmp_path).drop_duplicates()
        )


def test_upsert_keeps_latest_record_and_ignores_duplicates(
    spark, small_tables, tmp_path
):
    (tmp_path / "customer_months.parquet").symlink_to(
        f"{small_tables}/customer_months.parquet"
    )
    # Synthetic deliveries as (file, line, day, text); the truncated line is deliberately malformed.
    latest = (2, 1, 9, make_extract_line(ctrx_quarter="NA"))
    truncated = (2, 2, 9, "7,2021")
    batches = [
        [latest, truncated, (2, 3, 9, make_extract_line(8, 202105))],
        [(3, 1, 5, make_extract_line(ctrx_quarter=5)), latest, truncated],
        [(1, 9, 9, make_extract_line(ctrx_quarter=6))],
    ]
    for batch_id, lines in enumerate(batches):
        pdf = pd.DataFrame(
            lines, columns=["file_id", "line_no", "delivered_at", "raw_line"]
        )
        pdf = pdf.assign(
            file_name="x.csv",
            delivered_at=pd.to_datetime(pdf["delivered_at"], unit="D", utc=True),
        )
        _write_input_file(
            tmp_path, "extract_lines", batch_id, pdf.astype({"line_no": "int32"})
        )
        if batch_id:
            options = {"output_dir": tmp_path / "out", "files_per_batch": 1}
            result = local(
                streams.stream_extract_upsert(spark, str(tmp_path), **options)
            )
            _delete_last_commit(tmp_path / "out" / "snapshots")
    assert_same_rows(result, run_statement("stream_extract_upsert", tmp_path))
    assert sorted(result["versions"]) == [1, 3]
    assert Workspace(spark, str(tmp_path / "out")).log("quarantine").read().count() == 1


def test_late_rows_are_counted_once_in_event_month(spark, small_tables, tmp_path):
    panel = pd.read_parquet(
        f"{small_tables}/customer_months.parquet", dtype_backend="pyarrow"
    )
    is_late = (panel[MONTH] >= 202104) & (panel.index % 2 == 0)
    for batch_id, pdf in enumerate([panel[~is_late], panel[is_late]]):
        _write_input_file(tmp_path, "customer_months", batch_id, pdf)
        result = local(
            streams.stream_quality_monitor(
                spark, str(tmp_path), output_dir=tmp_path / "out"
            )
        )
        _delete_last_commit(tmp_path / "out" / "quality")
    assert_same_rows(result, run_statement("stream_quality_monitor", small_tables))
