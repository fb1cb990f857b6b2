"""Tests for listing and running corpus jobs from the CLI."""

from panelkit.cli import main
from panelkit.llm.__main__ import JOBS
from tests.helpers import rows
from tests.llm.corpora import documents


def test_lists_all_jobs(capsys):
    main([], JOBS)
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_job_applies_settings_and_writes_result(spark, tmp_path):
    documents(spark, [(1, "a b c"), (2, "x a b c")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_path = str(tmp_path / "result")
    main(
        [
            "repeated_passages",
            "--data",
            str(tmp_path),
            "--set",
            "window=3",
            "--result",
            result_path,
        ],
        JOBS,
    )
    assert rows(spark.read.parquet(result_path), "doc_id", "n_removed") == [
        (1, 0),
        (2, 3),
    ]
