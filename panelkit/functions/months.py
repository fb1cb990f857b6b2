"""Calendar arithmetic on months encoded as YYYYMM integers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.schema import MONTH


def shift_month(month: int, num_months: int) -> int:
    """Add ``num_months`` calendar months to ``month``. Negative values shift backward."""
    year, offset = divmod(month // 100 * 12 + month % 100 - 1 + num_months, 12)
    return year * 100 + offset + 1


def month_range(start: int, end: int) -> tuple[int, ...]:
    """Return all calendar months from ``start`` to ``end``, inclusive."""
    return tuple(month for month in range(start, end + 1) if 1 <= month % 100 <= 12)


def in_months_sql(months: Iterable[int]) -> str:
    """Return a SQL predicate that matches rows in the given months and supports predicate pushdown."""
    in_list = ", ".join(str(int(month)) for month in months)
    return f"{MONTH} IN ({in_list})" if in_list else "false"


def in_months(*months: int) -> Column:
    """Return ``in_months_sql`` as a Column."""
    return F.expr(in_months_sql(months))
