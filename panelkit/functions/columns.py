"""Helpers for building expressions over many columns.

Expressions are SQL strings in a single ``select``, which Spark plans much faster than a thousand ``Column`` objects.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def finite_or_null_sql(name: str) -> str:
    """Return SQL that replaces NaN and infinite values in a column with null."""
    return f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)"


def array_sql(values: Sequence[float] | np.ndarray, element_type: str) -> str:
    """Return SQL for a constant numeric array. The parser sees a single string literal regardless of array length."""
    items = ",".join(map(repr, np.asarray(values).tolist()))
    string_array = f"split('{items}', ',')" if items else "array()"
    return f"CAST({string_array} AS array<{element_type}>)"


def double_array(columns: Sequence[str], fill_value: float | None = None) -> Column:
    """Combine columns into an ``array<double>``, replacing nulls with ``fill_value`` if it is given."""
    template = (
        "double({})"
        if fill_value is None
        else f"coalesce(double({{}}), {float(fill_value)!r}D)"
    )
    items = ", ".join(template.format(quoted(name)) for name in columns)
    return F.expr(f"CAST(array({items}) AS array<double>)")


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace existing columns in place and append new ones."""
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr(
            "*", *(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
        )
    columns = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(*(f"{sql} AS {quoted(name)}" for name, sql in columns.items()))
