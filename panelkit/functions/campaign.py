"""Retention campaign economics: churn targets, profit per contact and contact budgets."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import ceil_div
from panelkit.schema import CLASS, LEAVES_IN_TWO, STAYS

# Budgets (cutoffs) are expressed as contacts per this many customers, so they scale to a bank of any size.
BUDGET_POPULATION = 162_000
DEFAULT_CUTOFF = 11_000


@dataclass(frozen=True)
class Payoff:
    """Profit from contacting one customer: ``hit`` if they would churn in two months, otherwise ``miss``."""

    hit: int = 780_000
    miss: int = -20_000

    @property
    def break_even(self) -> float:
        """The hit probability above which a contact has positive expected profit."""
        return -self.miss / (self.hit - self.miss)

    def profit(self, hits: Column, contacts: Column) -> Column:
        """Compute the total profit from the number of hits and the total number of contacts."""
        return (
            hits.cast("long") * (self.hit - self.miss)
            + contacts.cast("long") * self.miss
        )


DEFAULT_PAYOFF = Payoff()


def is_target_churner() -> Column:
    """Return whether the customer churns in exactly two months, or null if the class is unknown."""
    return F.col(CLASS) == LEAVES_IN_TWO


def is_churner() -> Column:
    """Return whether the customer churns within two months, or null if the class is unknown."""
    return F.col(CLASS) != STAYS


def contact_budget(cutoff: Column | int, num_customers: Column) -> Column:
    """Scale ``cutoff`` to a number of contacts, rounded up and capped at ``num_customers``."""
    return F.least(
        ceil_div(num_customers.cast("long") * cutoff, BUDGET_POPULATION), num_customers
    )
