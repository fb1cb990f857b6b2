"""Aggregate an event log into a panel with one row per entity and period that has events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from panelkit.functions.columns import quoted
from panelkit.functions.periods import PanelSpec

_SECONDS_PER_DAY = 86_400


def to_event_date(events: DataFrame, time_col: str) -> Column:
    """Convert a time column to a date, independent of the session time zone. Timestamps are stored in UTC."""
    if isinstance(events.schema[time_col].dataType, TimestampType):
        return F.date_from_unix_date(
            F.floor(F.unix_seconds(quoted(time_col)) / _SECONDS_PER_DAY).cast("int")
        )
    return F.col(quoted(time_col)).cast("date")


def build_event_panel(
    events: DataFrame, spec: PanelSpec, time_col: str, measures: Mapping[str, str]
) -> DataFrame:
    """Group events by the entity and period keys of ``spec`` and compute the SQL aggregates in ``measures``.

    Exact duplicates and events with a null entity or time are dropped. Both deduplication and grouping use partial
    aggregation before the shuffle, so they tolerate skewed entities.
    """
    valid_df = events.where(
        F.col(spec.keys[0]).isNotNull() & F.col(quoted(time_col)).isNotNull()
    ).distinct()
    grouped = valid_df.groupBy(
        spec.keys[0], spec.period_of(to_event_date(events, time_col)).alias(spec.period)
    )
    return grouped.agg(*(F.expr(sql).alias(name) for name, sql in measures.items()))
