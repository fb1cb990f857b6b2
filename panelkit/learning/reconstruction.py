"""Impute corrupted feature-months from each row's other features using ridge regression.

All regressions share a single pass that sums the feature cross-products over each target's valid rows. Coefficients are
then solved separately for each month in which the target is corrupted, excluding all features corrupted in that month.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import double_array, quoted, with_expressions
from panelkit.functions.months import in_months_sql
from panelkit.learning.arrays import map_rows, to_list_array, to_matrix
from panelkit.operators.cells import unpivot_numeric
from panelkit.operators.quality import null_out
from panelkit.schema import MONTH

# The ridge penalty on standardised features is PRIOR_ROWS + PRIOR_SHARE * row count.
PRIOR_ROWS, PRIOR_SHARE = 10, 1e-4


@dataclass(frozen=True, eq=False)
class _Scale:
    """Per-feature mean, standard deviation and range of the valid values; NaN if there are none."""

    mean: np.ndarray
    sd: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, valid_df: DataFrame, features: Sequence[str]) -> "_Scale":
        stats = np.full((len(features), 4), np.nan)
        aggregates = (agg_fn("value") for agg_fn in (F.avg, F.stddev_pop, F.min, F.max))
        for feature_idx, *feature_stats in (
            unpivot_numeric(valid_df, features)
            .groupBy("column_no")
            .agg(*aggregates)
            .collect()
        ):
            stats[feature_idx] = feature_stats
        mean, sd, low, high = stats.T
        return cls(mean, np.where(low < high, sd, 1.0), low, high)

    def terms(self, values: np.ndarray) -> np.ndarray:
        """Build the design matrix: standardised, mean-imputed values followed by an intercept column."""
        return np.column_stack(
            [np.nan_to_num((values - self.mean) / self.sd), np.ones(len(values))]
        )


def _compute_cross_products(
    valid_df: DataFrame, features: Sequence[str], targets: Sequence[int], scale: _Scale
) -> DataFrame:
    """For each ``target``, compute the flattened Gram matrix (``sums``) over the rows where it is not missing."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrices = np.zeros((len(targets), len(features) + 1, len(features) + 1))
        for batch in batches:
            values = to_matrix(batch[0])
            design_matrix = scale.terms(values)
            gram_matrices += design_matrix.T @ design_matrix
            for gram, target in zip(gram_matrices, targets):
                missing_rows = design_matrix[np.isnan(values[:, target])]
                gram -= missing_rows.T @ missing_rows
        yield pa.record_batch(
            {
                "target": targets,
                "sums": to_list_array(gram_matrices.reshape(len(targets), -1)),
            }
        )

    partial_sums_df = valid_df.select(double_array(features)).mapInArrow(
        aggregate_partition, "target long, sums array<double>"
    )
    return partial_sums_df.groupBy("target").agg(
        vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias("sums")
    )


def _solve_coefficients(
    gram_df: DataFrame, targets_by_month: Mapping[int, Sequence[int]], n_terms: int
) -> dict[int, np.ndarray]:
    """Return a ridge coefficient matrix per month, with one column for each feature corrupted in that month."""

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for target, gram in zip(
                batch["target"].to_pylist(),
                to_matrix(batch["sums"]).reshape(-1, n_terms, n_terms),
            ):
                penalty = np.append(
                    np.full(n_terms - 1, PRIOR_ROWS + PRIOR_SHARE * gram[-1, -1]), 1e-9
                )
                for month in (
                    month
                    for month in targets_by_month
                    if target in targets_by_month[month]
                ):
                    predictors = np.setdiff1d(
                        np.arange(n_terms), targets_by_month[month]
                    )
                    weights = np.zeros(n_terms)
                    penalised_gram = (gram + np.diag(penalty))[
                        np.ix_(predictors, predictors)
                    ]
                    weights[predictors] = np.linalg.solve(
                        penalised_gram, gram[predictors, target]
                    )
                    yield pa.record_batch(
                        {"month": [month], "target": [target], "weights": [weights]}
                    )

    weights_pdf = (
        gram_df.mapInArrow(solve, "month long, target long, weights array<double>")
        .toArrow()
        .to_pandas()
    )
    return {
        month: np.column_stack(list(group["weights"]))
        for month, group in weights_pdf.sort_values("target").groupby("month")
    }


def impute_corrupted_cells(
    panel: DataFrame,
    features: Sequence[str],
    corrupted_months: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Impute the zeros in corrupted feature-months and add their per-row count as ``repaired_cells``.

    Each feature's regression is fitted on all rows where it is neither null nor corrupted, and estimates are clipped to
    its range in those rows. If there are no such rows, its zeros become null. Corrupted values are never used as inputs,
    and existing nulls are preserved. Features listed in ``corrupted_months`` become doubles.
    """
    if not corrupted_months:
        return panel.withColumn("repaired_cells", F.lit(0))
    valid_df = null_out(panel, corrupted_months)
    feature_indices = {name: features.index(name) for name in corrupted_months}
    targets_by_month = {}
    for name in sorted(corrupted_months, key=feature_indices.get):
        for month in corrupted_months[name]:
            targets_by_month.setdefault(month, []).append(feature_indices[name])
    scale = _Scale.of(valid_df, features)
    weights = _solve_coefficients(
        _compute_cross_products(
            valid_df, features, list(feature_indices.values()), scale
        ),
        targets_by_month,
        len(features) + 1,
    )

    def estimate(values: np.ndarray, months: np.ndarray) -> np.ndarray:
        design_matrix = scale.terms(values)
        standardised = np.zeros_like(values)
        for month in targets_by_month.keys() & months[:, 0].tolist():
            row_indices = np.flatnonzero(months[:, 0] == month)
            standardised[np.ix_(row_indices, targets_by_month[month])] = (
                design_matrix[row_indices] @ weights[month]
            )
        return (standardised * scale.sd + scale.mean).clip(scale.low, scale.high)

    estimated_df = panel.withColumn(
        "_estimates",
        map_rows(estimate, "double", double_array(features), F.array(MONTH)),
    )
    is_corrupted_sql = {
        name: f"({in_months_sql(months)} AND {quoted(name)} <=> 0)"
        for name, months in corrupted_months.items()
    }
    imputed_sql = {
        name: f"if({is_corrupted_sql[name]}, nanvl(_estimates[{feature_indices[name]}], NULL), {quoted(name)})"
        for name in corrupted_months
    }
    count_sql = f"size(filter(array({', '.join(is_corrupted_sql.values())}), is_lost -> is_lost))"
    return with_expressions(
        estimated_df, imputed_sql | {"repaired_cells": count_sql}
    ).drop("_estimates")
