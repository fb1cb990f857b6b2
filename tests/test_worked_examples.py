"""Tests for jobs on small synthetic inputs with hand-computed results: ties, nulls, gaps and empty groups."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelkit.operators.history import with_snapshot_features
from panelkit.plans import experiments
from panelkit.schema import CUSTOMER, MONTH
from panelkit.sources.tables import read_panel
from tests.helpers import read_exported, rows

HIT, MISS = 780_000, -20_000
JAN, FEB, MAR, APR, MAY, JUN = range(202101, 202107)


@pytest.fixture
def tables(tmp_path, many_tasks):
    """Provide a function that writes a Parquet table from column names and rows and returns the data directory."""

    def write(name: str, columns: str, records: list[tuple]) -> str:
        table = pa.table(
            dict(zip(columns.split(), map(list, zip(*records)), strict=True))
        )
        schema = pa.schema(
            field.with_type(pa.int32()) if field.name == MONTH else field
            for field in table.schema
        )
        pq.write_table(table.cast(schema), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write


@pytest.fixture
def panel(tables):
    return lambda columns, records: tables(
        "customer_months", f"{CUSTOMER} {MONTH} {columns}", records
    )


@pytest.fixture
def january(panel):
    """Provide a function that writes customers 1, 2, ... with constant values from January to March.

    Customers in ``hits`` are churners and have no March row.
    """

    def write(columns: str, values: list[tuple], hits: set[int]) -> str:
        records = [
            (customer, month, *row)
            for customer, row in enumerate(values, 1)
            for month in (JAN, FEB, MAR)
        ]
        return panel(
            columns,
            [record for record in records if record[1] != MAR or record[0] not in hits],
        )

    return write


def near(*records: tuple) -> list:
    return [pytest.approx(record) for record in records]


def test_new_customer_activity_is_scaled_up(spark, panel):
    records = [
        (1, JAN, 1, 10, 50.0, 25),
        (2, FEB, 2, 10, 50.0, 0),
        (3, MAR, 3, 10, None, 9),
    ]
    records += [(4, 202112, None, 10, 0.0, 9)]
    data_dir = panel("cliente_antiguedad ctrx_quarter mpayroll cliente_edad", records)
    actual = [
        record[-3:]
        for record in rows(with_snapshot_features(read_panel(spark, data_dir)))
    ]
    assert actual == [(1, 50, 2), (2, 20, None), (3, 12, None), (12, 10, 0)]


def test_grid_ranking_breaks_ties_by_smaller_parameter_and_counts_failures_as_pending(
    spark, tables, tmp_path
):
    results = [
        (1, 4, 10.0),
        (1, 4, 10.0),
        (1, 6, 10.0),
        (2, 4, 30.0),
        (2, 8, 20.0),
        (3, 4, None),
        (4, 9, 5.0),
    ]
    log = [(seed, -1.0, depth, 20, 5, profit) for seed, depth, profit in results]
    data_dir = tables(
        "grid_log", "semilla cp maxdepth minsplit minbucket ganancia_test", log
    )
    ranking_df = experiments.grid_ranking(spark, data_dir, output_dir=tmp_path / "out")
    assert rows(
        ranking_df,
        "position",
        "maxdepth",
        "runs",
        "mean_profit",
        "sd_profit",
        "pending",
    ) == near(
        (1, 4, 2, 20, math.sqrt(200), 2),
        (2, 8, 1, 20, None, 3),
        (3, 6, 1, 10, None, 3),
        (4, 9, 1, 5, None, 3),
    )
    assert list(read_exported(tmp_path / "out/ranking.tsv", "\t")["maxdepth"]) == [
        4,
        8,
        6,
        9,
    ]
    optimism = rows(
        experiments.selection_optimism(spark, data_dir),
        "semilla",
        "maxdepth",
        "other_runs",
        "optimism",
    )
    assert optimism == [(1, 4, 1, -20), (2, 4, 1, 20), (4, 9, 0, None)]


@pytest.fixture
def search_log(tables):
    """Write a log of one search: trial 1 fails, two trials tie for best, and the counter restarts at trial 4."""
    times = [
        "20240101.235950",
        "20240102 000000",
        "20240102.000100",
        "20240102.010000",
        "20240102.010001",
    ]
    trials = zip(
        range(1, 6),
        times,
        [1, 2, 3, 3, 4],
        [None, 2.0, 6.0, 6.0, 4.0],
        [9, 10, 20, 20, 30],
        [1, 1, 5, 7, 1],
    )
    parameters = "num_iterations min_data_in_leaf undersampling learning_rate feature_fraction num_leaves"
    log = [(1, *trial, 0.4, 0.1, 0.5, 8) for trial in trials]
    return tables(
        "search_log",
        f"search_id line_no fecha iter metrica {parameters}",
        [*log, log[1]],
    )


def test_tie_is_not_an_improvement_and_earlier_trial_is_refitted(spark, search_log):
    assert [
        record[2:] for record in rows(experiments.search_progress(spark, search_log))
    ] == [
        (0, None, False, None, False),
        (10, 2, True, 4, False),
        (70, 6, True, 1, False),
        (3610, 6, False, 2, True),
        (3611, 6, False, 3, False),
    ]
    # 5 / 0.4 is 12.5, which becomes 12 with half-even rounding.
    assert rows(experiments.refit_parameters(spark, search_log)) == [
        (1, 3, 6, 20, 0.1, 0.5, 5, 8, 12)
    ]


def test_tied_parameter_values_are_binned_in_log_order(spark, search_log):
    effects_df = experiments.parameter_importance(spark, search_log, bins=2).where(
        "parameter_name = 'num_iterations'"
    )
    assert [record[2:] for record in rows(effects_df)] == near(
        (1, 2, 10, 20, 4, 1 / 11), (2, 2, 20, 30, 5, 1 / 11)
    )
    interactions_df = experiments.parameter_interactions(spark, search_log, bins=2)
    interactions_df = interactions_df.where(
        "parameter_a = 'num_iterations' AND parameter_b = 'min_data_in_leaf'"
    )
    assert rows(interactions_df, "bin_a", "bin_b", "mean_metrica") == [
        (1, 1, 2),
        (1, 2, 6),
        (2, 1, 4),
        (2, 2, 6),
    ]
