"""Lag, delta and trend features per customer. Offsets count rows, not months, so they skip over missing months.

All feature families share one shuffle by customer. A customer has at most one row per month, so groups stay small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import quoted, with_expressions
from panelkit.functions.months import shift_month
from panelkit.functions.periods import MONTHLY_SPEC, PanelSpec
from panelkit.operators.labels import HORIZON, get_latest_month, with_class
from panelkit.operators.trends import with_trends
from panelkit.runtime import BatchStore, broadcast_if_small
from panelkit.schema import CUSTOMER, MONTH, get_feature_columns

CUSTOMER_WINDOW_SQL = MONTHLY_SPEC.history_sql
LAG_ORDERS = (1, 2)
TREND_ROWS = 6

# Quarterly transaction counts are scaled up for customers in their first three months.
_SHORT_TENURE_FACTORS = {1: 5.0, 2: 2.0, 3: 1.2}


def lag_sql(column: str, order: int, spec: PanelSpec = MONTHLY_SPEC) -> str:
    """Return SQL for the value ``order`` rows earlier."""
    return f"lag({quoted(column)}, {order}) OVER ({spec.history_sql})"


def delta_sql(column: str, order: int) -> str:
    """Return SQL for the difference from ``order`` rows earlier, computed as a double to avoid overflow."""
    return f"(double({quoted(column)}) - {lag_sql(column, order)})"


def with_snapshot_features(panel: DataFrame) -> DataFrame:
    """Add the month of the year, the tenure-adjusted transaction count and the payroll-to-age ratio."""
    tenure = F.col("cliente_antiguedad")
    factors = [
        F.when(tenure == months, factor)
        for months, factor in _SHORT_TENURE_FACTORS.items()
    ]
    return panel.withColumns(
        {
            "kmes": F.col(MONTH) % 100,
            "ctrx_quarter_normalizado": F.col("ctrx_quarter")
            * F.coalesce(*factors, F.lit(1.0)),
            "mpayroll_sobre_edad": F.try_divide("mpayroll", "cliente_edad"),
        }
    )


def select_with_lookback(
    panel: DataFrame, first_month: int, last_month: int, lookback: int = max(LAG_ORDERS)
) -> DataFrame:
    """Select a range of months, plus enough history to compute lags of up to ``lookback`` rows.

    The preceding ``lookback`` months cover most customers. Older rows are kept only for those with a gap there.
    """
    month = F.col(MONTH)
    lookback_start = shift_month(first_month, -lookback)
    recent_df = panel.where(month.between(lookback_start, last_month))
    lacks_history = (F.count_if(month < first_month) < lookback) & (
        F.max(month) >= first_month
    )
    gap_customers = (
        recent_df.groupBy(CUSTOMER)
        .agg(lacks_history.alias("lacks_history"))
        .where("lacks_history")
    )
    return recent_df.unionByName(
        panel.where(month < lookback_start).join(
            broadcast_if_small(gap_customers), CUSTOMER, "left_semi"
        )
    )


def select_labelled_history(
    panel: DataFrame, months: Sequence[int], lookback: int = max(LAG_ORDERS)
) -> DataFrame:
    """Select and label the rows needed for the labels and lags of ``months``. Filter to ``months`` afterwards."""
    required_df = select_with_lookback(
        panel, min(months), shift_month(max(months), HORIZON), lookback
    )
    return with_class(required_df, get_latest_month(panel))


def with_lags_and_deltas(
    panel: DataFrame,
    columns: Sequence[str],
    orders: Sequence[int] = LAG_ORDERS,
    spec: PanelSpec = MONTHLY_SPEC,
) -> DataFrame:
    """Add ``X_lagK``, the value K rows earlier, and ``X_deltaK``, the difference from that value."""
    # Lag a single struct so that its fields are extracted only for rows that pass downstream filters.
    struct_sql = f"struct({', '.join(map(quoted, dict.fromkeys(columns)))})"
    struct_lags = {
        f"_row_lag{k}": f"lag({struct_sql}, {k}) OVER ({spec.history_sql})"
        for k in orders
    }
    lag_exprs = {
        f"{name}_lag{k}": f"`_row_lag{k}`.{quoted(name)}"
        for name in columns
        for k in orders
    }
    return with_deltas(
        with_expressions(with_expressions(panel, struct_lags), lag_exprs).drop(
            *struct_lags
        ),
        columns,
        orders,
    )


def with_deltas(
    lagged_df: DataFrame, columns: Sequence[str], orders: Sequence[int] = LAG_ORDERS
) -> DataFrame:
    """Add ``X_deltaK`` to a DataFrame that already has ``X_lagK``."""
    pairs = [(name, order) for name in columns for order in orders]
    delta_exprs = {
        f"{name}_delta{k}": f"double({quoted(name)}) - {quoted(f'{name}_lag{k}')}"
        for name, k in pairs
    }
    return with_expressions(lagged_df, delta_exprs)


def with_history(
    panel: DataFrame,
    columns: Sequence[str],
    spec: PanelSpec = MONTHLY_SPEC,
    keep: Column | None = None,
    store: BatchStore | None = None,
) -> DataFrame:
    """Add two lags, two deltas and a trend for each column. Rows that do not match ``keep`` are used only as history.

    With a ``store``, the table is written as it is computed, including the deltas. Otherwise Spark computes the deltas
    afterwards, so fewer columns have to be converted to row format.
    """
    if store:
        return with_trends(
            panel,
            columns,
            TREND_ROWS,
            ["tend"],
            LAG_ORDERS,
            spec,
            keep,
            deltas=True,
            store=store,
        )
    return with_deltas(
        with_trends(panel, columns, TREND_ROWS, ["tend"], LAG_ORDERS, spec, keep),
        columns,
    )


def with_production_features(
    panel: DataFrame,
    drop_cols: Sequence[str] = (),
    keep: Column | None = None,
    store: BatchStore | None = None,
) -> DataFrame:
    """Add snapshot and history features, excluding ``drop_cols``, and return the rows that match ``keep``."""
    base_df = with_snapshot_features(panel).drop(*drop_cols)
    return with_history(base_df, get_feature_columns(base_df), keep=keep, store=store)


def with_changes_and_extremes(
    panel: DataFrame,
    delta_cols: Sequence[str],
    delta_sum_cols: Sequence[str],
    min_max_cols: Sequence[str],
) -> DataFrame:
    """Add ``delta_K_X``, ``sum_deltas_X`` and the running ``max_X`` and ``min_X`` for their respective columns."""
    running_window = f"{CUSTOMER_WINDOW_SQL} ROWS UNBOUNDED PRECEDING"
    exprs = {
        f"delta_{k}_{name}": delta_sql(name, k)
        for name in delta_cols
        for k in LAG_ORDERS
    }
    exprs |= {
        f"sum_deltas_{name}": " + ".join(delta_sql(name, k) for k in LAG_ORDERS)
        for name in delta_sum_cols
    }
    for name in min_max_cols:
        exprs |= {
            f"{agg}_{name}": f"{agg}({quoted(name)}) OVER ({running_window})"
            for agg in ("max", "min")
        }
    return with_expressions(panel, exprs)
