"""Panel specification: the entity column, the period column and the time grain."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from panelkit.functions.columns import quoted
from panelkit.schema import CUSTOMER, MONTH

GRAINS = ("month", "week", "day")

Period = int | date


@dataclass(frozen=True)
class PanelSpec:
    """Key columns and time grain of a panel with one row per ``entity`` and ``period``.

    Months are YYYYMM integers, weeks are identified by the date of their Monday, and days are dates.
    """

    entity: str = CUSTOMER
    period: str = MONTH
    grain: str = "month"

    def __post_init__(self):
        if self.grain not in GRAINS:
            raise ValueError(f"Unknown grain {self.grain!r}; choose among {GRAINS}")

    @property
    def keys(self) -> tuple[str, str]:
        """The entity and period columns as quoted SQL identifiers."""
        return quoted(self.entity), quoted(self.period)

    @property
    def history(self) -> WindowSpec:
        """A window partitioned by entity and ordered by period. Partition size is bounded by the number of periods."""
        return Window.partitionBy(self.keys[0]).orderBy(self.keys[1])

    @property
    def history_sql(self) -> str:
        """The ``history`` window specification as SQL."""
        return "PARTITION BY {} ORDER BY {}".format(*self.keys)

    def among_sql(self, periods: Iterable[Period]) -> str:
        """Return a SQL predicate that matches rows in the given periods."""
        in_list = ", ".join(
            f"{period:d}" if self.grain == "month" else f"DATE '{period}'"
            for period in periods
        )
        return f"({self.keys[1]} IN ({in_list}))" if in_list else "false"

    def period_of(self, date_col: Column) -> Column:
        """Return the period that contains the given date."""
        if self.grain == "month":
            return F.year(date_col) * 100 + F.month(date_col)
        return F.trunc(date_col, "week") if self.grain == "week" else date_col

    def index(self, period: Column | None = None) -> Column:
        """Convert a period (by default the row's) to an index that is consecutive across year boundaries."""
        period = F.col(self.keys[1]) if period is None else period
        if self.grain == "month":
            return F.floor(period / 100) * 12 + period % 100
        return F.floor(F.unix_date(period) / (7 if self.grain == "week" else 1))


MONTHLY_SPEC = PanelSpec()
