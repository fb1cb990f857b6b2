"""Tests that logs stay complete and cheap to read as they grow, and that catalog tables are overwritten safely."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelkit.sources import workspace
from tests.helpers import rows


@pytest.fixture
def log(folder, monkeypatch):
    monkeypatch.setattr(workspace, "ENTRIES_PER_GENERATION", 3)
    return folder.log("log")


def _make_single_row_df(spark, value: int):
    return spark.range(value, value + 1, numPartitions=1)


def test_long_log_is_read_from_compacted_data_and_recent_entries(spark, log):
    for i in range(10):
        log.append(_make_single_row_df(spark, i), f"entry_{i}")
    assert rows(log.read(), "id") == [
        (i,) for i in range(10)
    ] and log.read().columns == ["id", "logged_at"]
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 5

    log.append(_make_single_row_df(spark, 100), "entry_0")
    assert rows(log.read(without="entry_1"), "id") == [
        (i,) for i in (*range(2, 10), 100)
    ]


def test_concurrent_appends_during_compaction_are_not_lost_or_duplicated(spark, log):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: log.append(_make_single_row_df(spark, i)), range(16)))
    assert rows(log.read(), "id") == [(i,) for i in range(16)]


def test_does_not_overwrite_managed_table(spark, folder):
    _make_single_row_df(spark, 1).write.saveAsTable("someone_elses")
    with pytest.raises(FileExistsError):
        folder.save_as_table("someone_elses", _make_single_row_df(spark, 2))
    assert rows(spark.table("someone_elses")) == [(1,)]


def test_wide_catalog_table_uses_dictionary_encoding_and_zstd(spark, folder):
    folder.save_as_table(
        "wide",
        spark.range(100)
        .coalesce(1)
        .selectExpr(*(f"id % 3 AS c{i}" for i in range(101))),
    )
    column = (
        pq.read_metadata(next(Path(folder.path("wide")).glob("part-*")))
        .row_group(0)
        .column(0)
    )
    assert column.has_dictionary_page and column.compression == "ZSTD"
