"""Test data builders and assertion helpers."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from panelkit.functions.months import month_range, shift_month
from panelkit.plans.plain_sql import load_statement
from panelkit.schema import CUSTOMER, FEATURES, MONTH

KEY_DDL = f"{CUSTOMER} bigint, {MONTH} int"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def local(df, *sort_columns) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def rows(df, *columns) -> list[tuple]:
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def read_exported(path, sep=",") -> pd.DataFrame:
    """Read a directory of delimited part files with header rows into a pandas DataFrame."""
    parts = [pd.read_csv(part, sep=sep) for part in sorted(Path(path).rglob("part-*"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def run_statement(name: str, data_dir: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(load_statement(name)).to_arrow_table().to_pandas()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, check_exact=False, rtol=1e-9, atol=1e-7
    )


def assert_same_model(actual, expected) -> None:
    assert (actual.names, actual.combination) == (expected.names, expected.combination)
    pd.testing.assert_frame_equal(
        pd.DataFrame(actual.nodes), pd.DataFrame(expected.nodes), check_exact=True
    )


def pairwise_auc(scores, is_positive) -> float:
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, bool)
    return float(
        (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2
    )


def make_synthetic_panel(num_customers: int = 900) -> pd.DataFrame:
    """Generate a ten-month panel. Transactions drop in a churner's last three months, and fees spike in two months."""
    rng = np.random.default_rng(7)
    months = month_range(202011, 202108)
    lifetimes = 1 + rng.geometric(0.035, num_customers)
    ids, month_idx = np.nonzero(np.arange(len(months)) < lifetimes[:, None])
    is_churning = lifetimes[ids] - month_idx <= 3
    num_rows = len(ids)
    panel = pd.DataFrame(
        {
            CUSTOMER: ids * 1_000_003 + 2**33,
            MONTH: np.array(months, np.int32)[month_idx],
            "cliente_edad": rng.integers(0, 80, num_customers, np.int32)[ids],
            "cliente_antiguedad": (
                rng.integers(1, 100, num_customers)[ids] + month_idx
            ).astype(np.int32),
            "ctrx_quarter": rng.poisson(np.where(is_churning, 14, 30)).astype(np.int32),
            "mpayroll": np.where(
                rng.random(num_rows) < 0.2,
                np.nan,
                rng.gamma(2, 5000, num_rows).round(2),
            ),
            "mcomisiones": rng.normal(500, 50, num_rows).round(2),
        }
    )
    panel.loc[panel[MONTH].isin([202104, 202106]), "mcomisiones"] += 150
    return panel


def get_true_labels(result: pd.DataFrame) -> np.ndarray:
    """Return ground-truth labels for rows of the synthetic panel, computed without the library's labelling code."""
    panel_keys = set(
        make_synthetic_panel()[[CUSTOMER, MONTH]].itertuples(index=False, name=None)
    )
    keys = zip(result[CUSTOMER], result[MONTH])
    return np.array(
        [
            (c, shift_month(m, 1)) in panel_keys
            and (c, shift_month(m, 2)) not in panel_keys
            for c, m in keys
        ]
    )


def make_extract_line(customer="7", month="202109", sep=",", **features) -> str:
    """Build a synthetic extract line in which unspecified features default to 1."""
    return sep.join(
        [str(customer), str(month), *(str(features.get(name, 1)) for name in FEATURES)]
    )
