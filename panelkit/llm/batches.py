"""Helpers for processing Arrow batches on executors, with memory use independent of partition size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTES_PER_BATCH = 1 << 20

Held = TypeVar("Held")


def text_bytes(text: Column | str = "text") -> Column:
    """Encode the text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def runs(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows with identical keys."""
    boundaries = (
        np.flatnonzero(np.logical_or.reduce([key[1:] != key[:-1] for key in keys])) + 1
    )
    return (
        [slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(keys[0])])]
        if len(keys[0])
        else []
    )


def steps(values: pa.Array, target_bytes: int = _BYTES_PER_BATCH) -> list[slice]:
    """Return slices of consecutive rows of about ``target_bytes`` each. Individual values are never split."""
    return runs(
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy()) // target_bytes
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = _BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``column``."""
    for batch in batches:
        yield from (batch[rows] for rows in steps(batch[column], target_bytes))


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func``, which returns one value per text, as an Arrow UDF."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in steps(texts)])

    # Mark as nondeterministic so the optimizer never inlines the UDF into a filter or another column and runs it twice.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()(text)


def unpack_arrays(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat numeric array and each value's start offset, followed by the end offset."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack_arrays(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``unpack_arrays``. Spark transfers binary values far faster than arrays or one row per number."""
    buffers = [
        None,
        pa.py_buffer((offsets * flat_values.itemsize).astype(np.int64)),
        pa.py_buffer(flat_values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in ``sorted_values``, and their positions in that array."""
    if not len(sorted_values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    matched = np.flatnonzero(sorted_values[positions] == queries)
    return matched, positions[matched]


def probe_groups(
    build_df: DataFrame,
    probe_df: DataFrame,
    build_fn: Callable[[pa.RecordBatch], Held],
    probe_fn: Callable[[Held, pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """For each ``key``, index its ``build_df`` rows once with ``build_fn`` and stream its probes through ``probe_fn``.

    Unlike a cogroup, this keeps only the build side in memory, so a key may have any number of ``probe_df`` rows.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, build_batches, index = None, [], None
        for batch in batches:
            keys = batch["key"].to_numpy()
            is_probe = batch["probing"].to_numpy(zero_copy_only=False)
            for rows in runs(keys, is_probe):
                if keys[rows.start] != current_key:
                    current_key = keys[rows.start]
                    build_batches = []
                    index = None
                if not is_probe[rows.start]:
                    build_batches.append(batch[rows])
                elif build_batches:
                    index = (
                        build_fn(pa.concat_batches(build_batches))
                        if index is None
                        else index
                    )
                    yield from probe_fn(index, batch[rows])

    combined_df = build_df.withColumn("probing", F.lit(False)).unionByName(
        probe_df.withColumn("probing", F.lit(True)), allowMissingColumns=True
    )
    return (
        combined_df.repartition("key")
        .sortWithinPartitions("key", "probing")
        .mapInArrow(process_partition, schema)
    )
