"""Compute approximately equal-frequency bins for each feature from exact counts, without exploding the vectors.

Value counts are pre-aggregated per batch, then shuffled by feature and value range (slice), so each task merges a
bounded number at a time. Only a few totals per slice and the bin boundaries are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from panelkit.learning.arrays import to_matrix
from panelkit.learning.matrix import MISSING_SENTINEL, FEATURES_COL, FeatureMatrix

ROWS_PER_SLICE = 1_000_000
# Rows sampled per slice to choose slice boundaries. The sample only balances the load and does not affect the bins.
_PROBES_PER_SLICE = 32
_VALUES_PER_TASK = 8_000_000


def _compute_value_counts(
    matrix: FeatureMatrix, num_slices: int
) -> RDD[tuple[int, int, np.ndarray, np.ndarray]]:
    """Return ``(column_no, slice_no, sorted distinct values, counts)`` for each feature and slice."""
    vectors_df, boundaries = matrix.frame.select(
        vector_to_array(F.col(FEATURES_COL))
    ), np.empty((len(matrix.names), 0))
    if num_slices > 1 and len(
        sample := vectors_df.sample(
            min(1.0, _PROBES_PER_SLICE * num_slices / matrix.rows), 0
        ).toArrow()
    ):
        boundaries = np.sort(to_matrix(sample[0]).T)[
            :, np.arange(1, num_slices) * len(sample) // num_slices
        ]

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            records = []
            for column_no, column in enumerate(to_matrix(batch[0]).T):
                values, counts = np.unique(column + 0.0, return_counts=True)
                offsets = [
                    0,
                    *np.searchsorted(values, boundaries[column_no]),
                    len(values),
                ]
                for slice_no, span in enumerate(map(slice, offsets, offsets[1:])):
                    if span.start < span.stop:
                        records.append(
                            (
                                column_no,
                                slice_no,
                                values[span].tobytes(),
                                counts[span].astype("i4").tobytes(),
                            )
                        )
            yield pa.record_batch(
                list(map(pa.array, zip(*records))),
                ["column_no", "slice_no", "values", "counts"],
            )

    def merge_counts(
        records: Iterable[tuple],
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for key, group in groupby(records, itemgetter(0, 1)):
            *_, values, counts = zip(*group)
            distinct, inverse = np.unique(
                np.frombuffer(b"".join(values)), return_inverse=True
            )
            yield *key, distinct, np.bincount(
                inverse, np.frombuffer(b"".join(counts), "i4")
            )

    counts_df = vectors_df.mapInArrow(
        count_values, "column_no long, slice_no long, `values` binary, counts binary"
    )
    num_partitions = math.ceil(matrix.rows * len(matrix.names) / _VALUES_PER_TASK)
    keys = ["column_no", "slice_no"]
    return (
        counts_df.repartition(max(num_partitions, 2), *keys)
        .sortWithinPartitions(*keys)
        .rdd.mapPartitions(merge_counts)
    )


def compute_bin_ranges(matrix: FeatureMatrix, bins: int) -> pd.DataFrame:
    """Return ``low``, ``high`` and ``n_rows`` for each bin, sorted by ``column_no`` and ``bin_no``."""
    num_slices = max(1, math.ceil(matrix.rows / ROWS_PER_SLICE))
    max_weight = math.ceil(matrix.rows / bins)
    counts_rdd = _compute_value_counts(matrix, num_slices)
    totals = np.zeros((len(matrix.names), num_slices, 3))

    def compute_stats(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        is_missing = values <= MISSING_SENTINEL
        # A value cannot span bins, so cap its weight at one bin's worth to leave the other bins for rarer values.
        return np.stack(
            [~is_missing, ~is_missing * np.minimum(counts, max_weight), is_missing]
        )

    def compute_slice_ranges(
        column_no: int, slice_no: int, values: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        stats = compute_stats(values, counts)
        rank, cumulative_weight, _ = (
            stats.cumsum(axis=1) + totals[column_no, :slice_no].sum(axis=0)[:, None]
        )
        n_distinct, total_weight, n_missing = (
            totals[column_no].sum(axis=0) if num_slices > 1 else stats.sum(axis=1)
        )
        bin_no, available_bins = rank, bins - n_missing
        if n_distinct > available_bins:
            bin_no = np.where(
                stats[2],
                rank,
                1
                + np.floor(
                    (cumulative_weight - stats[1] / 2) * available_bins / total_weight
                ),
            )
        bin_indices, starts = np.unique(bin_no, return_index=True)
        bounds = values[starts], np.maximum.reduceat(values, starts)
        return np.column_stack(
            [
                np.full(len(starts), column_no),
                bin_indices,
                *bounds,
                np.add.reduceat(counts, starts),
            ]
        )

    if num_slices > 1:
        for key, sums in counts_rdd.map(
            lambda record: (record[:2], compute_stats(*record[2:]).sum(axis=1))
        ).collect():
            totals[key] = sums
    slice_ranges = np.vstack(
        [
            np.empty((0, 5)),
            *counts_rdd.map(lambda record: compute_slice_ranges(*record)).collect(),
        ]
    )
    counts_rdd.cleanShuffleDependencies()
    ranges_pdf = pd.DataFrame(
        slice_ranges, columns=["column_no", "bin_no", "low", "high", "n_rows"]
    ).astype({"column_no": int})
    return ranges_pdf.groupby(["column_no", "bin_no"], as_index=False).agg(
        {"low": "min", "high": "max", "n_rows": "sum"}
    )
