"""Derive churn labels from each customer's presence in the next two months."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.months import in_months, shift_month
from panelkit.functions.periods import MONTHLY_SPEC, PanelSpec, Period
from panelkit.schema import (
    CLASS,
    CUSTOMER,
    KEYS,
    LEAVES_IN_ONE,
    LEAVES_IN_TWO,
    MONTH,
    STAYS,
)

HORIZON = 2


def require_unique_keys(panel: DataFrame) -> None:
    """Raise ``ValueError``, with examples, if any (customer, month) key is null or duplicated."""
    key_counts = panel.groupBy(*KEYS).count()
    invalid_keys = key_counts.where(
        (F.col("count") > 1) | F.col(CUSTOMER).isNull() | F.col(MONTH).isNull()
    ).take(5)
    if invalid_keys:
        examples = "; ".join(
            f"customer {key}, month {month}: {count} row(s)"
            for key, month, count in invalid_keys
        )
        raise ValueError(f"The panel has null or repeated keys, for example {examples}")


def get_latest_month(panel: DataFrame) -> int:
    """Return the latest month in the panel, or 0 if it is empty."""
    return panel.agg(F.max(MONTH)).first()[0] or 0


def get_distinct_months(df: DataFrame) -> list[int]:
    """Return the distinct months in ascending order. The list is small enough to collect regardless of row count."""
    return sorted(row[0] for row in df.select(MONTH).distinct().collect())


def _class_from_presence(present_in_one: Column, present_in_two: Column) -> Column:
    """Derive the class label from presence flags for the next two months. A null flag means not yet known."""
    return (
        F.when(~present_in_one, LEAVES_IN_ONE)
        .when(~present_in_two, LEAVES_IN_TWO)
        .when(present_in_two, STAYS)
    )


def with_class(
    panel: DataFrame,
    latest_period: Period | None = None,
    spec: PanelSpec = MONTHLY_SPEC,
) -> DataFrame:
    """Add the class label, or null if it is not yet known. A gap counts as churn even if the customer returns.

    If ``panel`` is a subset, pass the last period of the full panel as ``latest_period``.
    """
    latest_period = (
        panel.agg(F.max(spec.keys[1])).first()[0]
        if latest_period is None
        else latest_period
    )
    index = spec.index()
    last_index = spec.index(F.lit(latest_period))

    def is_present(offset: int) -> Column:
        return F.when(
            index + offset <= last_index,
            F.lead(index, offset).over(spec.history).eqNullSafe(index + offset),
        )

    return panel.withColumn(CLASS, _class_from_presence(is_present(1), is_present(2)))


def expand_months_by_horizon(months: Iterable[int]) -> set[int]:
    """Return ``months`` plus the later months that their labels depend on."""
    return {
        shift_month(month, offset) for month in months for offset in range(HORIZON + 1)
    }


def compute_classes(
    panel: DataFrame, months: Sequence[int], latest_month: int | None = None
) -> DataFrame:
    """Return the keys and class labels for ``months``, using only the keys of those months and the next two."""
    keys_df = panel.where(in_months(*expand_months_by_horizon(months))).select(*KEYS)
    return with_class(
        keys_df, get_latest_month(panel) if latest_month is None else latest_month
    ).where(in_months(*months))


def select_labelled_months(panel: DataFrame, *months: int) -> DataFrame:
    """Return the rows for ``months`` with their class labels."""
    return panel.where(in_months(*months)).join(
        compute_classes(panel, months), list(KEYS)
    )


def is_label_mature(latest_month: int) -> Column:
    """Return whether a row's month is old enough for all of its labels to be known."""
    return F.col(MONTH) <= shift_month(latest_month, -HORIZON)


def select_mature_rows(panel: DataFrame, spec: PanelSpec = MONTHLY_SPEC) -> DataFrame:
    """Return labelled rows for the periods whose outcomes are fully known."""
    latest_period = panel.agg(F.max(spec.keys[1])).first()[0]
    return with_class(panel, latest_period, spec).where(
        spec.index() + HORIZON <= spec.index(F.lit(latest_period))
    )


def class_counts(labelled_df: DataFrame, spec: PanelSpec = MONTHLY_SPEC) -> DataFrame:
    """Count rows per period, with one column per class."""
    labels = {
        "continua": STAYS,
        "baja_1": LEAVES_IN_ONE,
        "baja_2": LEAVES_IN_TWO,
        "unlabelled": None,
    }
    count_exprs = [
        F.count_if(F.col(CLASS).eqNullSafe(label)).alias(name)
        for name, label in labels.items()
    ]
    return labelled_df.groupBy(spec.keys[1]).agg(
        *count_exprs, F.count("*").alias("n_rows")
    )


def build_presence_grid(panel: DataFrame) -> DataFrame:
    """Build the customer-by-month grid with the class label and presence flags for each month and the next two.

    Collecting each customer's months once and exploding the calendar avoids a cross join.
    """
    calendar = F.lit(get_distinct_months(panel)).cast("array<int>")
    customer_months = panel.groupBy(CUSTOMER).agg(F.collect_set(MONTH).alias("seen"))
    grid = customer_months.select(
        CUSTOMER, "seen", F.posexplode(calendar).alias("step", MONTH)
    )
    flags = [
        F.array_contains("seen", F.get(calendar, F.col("step") + offset))
        for offset in range(HORIZON + 1)
    ]
    return grid.select(
        *KEYS,
        *(flag.cast("int").alias(f"mes_{offset}") for offset, flag in enumerate(flags)),
        F.when(flags[0], _class_from_presence(*flags[1:])).alias(CLASS),
    )


def month_role(splits: Mapping[str, Sequence[int]], default: str = "unused") -> Column:
    """Return the first split, such as train or test, that contains the row's month, or ``default`` if none does."""
    return F.coalesce(
        *(F.when(in_months(*months), split) for split, months in splits.items()),
        F.lit(default),
    )


def lookup_weight(column: str, weights: Mapping[object, float]) -> Column:
    """Look up a sample weight by class, month or any other column. Unlisted values default to 1."""
    return F.coalesce(
        *(F.when(F.col(column) == key, weight) for key, weight in weights.items()),
        F.lit(1.0),
    )


def balanced_weight(df: DataFrame, is_positive: Column) -> Column:
    """Return sample weights that give both classes equal total weight in ``df``; null where ``is_positive`` is null."""
    n_positive, n_negative = df.agg(
        F.count_if(is_positive), F.count_if(~is_positive)
    ).first()
    class_size = F.when(is_positive, n_positive).when(~is_positive, n_negative)
    return F.try_divide(F.lit((n_positive + n_negative) / 2), class_size)
