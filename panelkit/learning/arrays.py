"""Convert fixed-length array columns to and from NumPy, one Arrow batch at a time."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays have one element per row and tree, so process rows in chunks that fit in the CPU cache.
_ROWS_PER_BATCH = 512
_ELEMENT_TYPES = {"double": np.float64, "int": np.int32, "smallint": np.int16}


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Null elements become NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def apply_in_batches(
    function: Callable[..., np.ndarray], element_type: str, *matrices: np.ndarray
) -> pa.Array:
    """Apply ``function`` to batches of rows from each matrix and return one list per row.

    The function must process each row independently.
    """
    starts = range(0, max(len(matrices[0]), 1), _ROWS_PER_BATCH)
    results = [
        function(*(matrix[start : start + _ROWS_PER_BATCH] for matrix in matrices))
        for start in starts
    ]
    return to_list_array(
        np.concatenate(results).astype(_ELEMENT_TYPES[element_type], copy=False)
    )


def map_rows(
    function: Callable[..., np.ndarray], element_type: str, *columns: Column
) -> Column:
    """Build an array column by running a row-wise ``function`` as an Arrow UDF, with one matrix per input column."""

    def apply(*batches: pa.Array) -> pa.Array:
        return apply_in_batches(function, element_type, *map(to_matrix, batches))

    # Mark the UDF as nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(apply, f"array<{element_type}>").asNondeterministic()(*columns)
