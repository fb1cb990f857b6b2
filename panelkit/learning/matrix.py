"""Learner input: one feature vector per row, alongside the key, class and auxiliary columns."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from threading import RLock

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import double_array
from panelkit.runtime import Item, Result, run_in_parallel, materialize
from panelkit.schema import CLASS, KEYS, get_feature_columns

FEATURES_COL = "features"

# MLlib rejects nulls. This sentinel is below every real value, so missing values go left and can be isolated by a split.
MISSING_SENTINEL = -1e300

# MLlib samples per partition, so partitioning must depend only on the data and never on the cluster.
_VALUES_PER_PARTITION = 16_000_000
# Every task sends one histogram per node regardless of its row count, so limit the partitions of small matrices.
_ROWS_WORTH_A_TASK = 5_000
_MOST_SMALL_PARTITIONS = 8


def with_vector_slice(
    df: DataFrame,
    indices: Sequence[int],
    output_col: str,
    input_col: str = FEATURES_COL,
) -> DataFrame:
    """Add a vector column containing the entries of ``input_col`` at the given indices."""
    slicer = VectorSlicer(inputCol=input_col, outputCol=output_col)
    # Pass the indices as JSON, since a Python list would take one JVM call per element.
    slicer._java_obj.setIndices(
        slicer._java_obj.indices().jsonDecode(json.dumps(indices))
    )
    return slicer.transform(df)


class FeatureMatrix:
    """A DataFrame with a ``features`` vector column, together with the feature names."""

    def __init__(self, df: DataFrame, names: Sequence[str], rows: int | None = None):
        self.frame = df
        self.names = tuple(names)
        self.spark = df.sparkSession
        self._rows = rows
        self._fingerprint = None
        self._derived = {}
        self._lock = RLock()

    @classmethod
    def from_table(
        cls,
        df: DataFrame,
        features: Sequence[str] | None = None,
        keep: Sequence[str] = (),
    ) -> FeatureMatrix:
        """Assemble ``features`` (all by default) into a vector, retaining the other columns and those in ``keep``."""
        features = get_feature_columns(df) if features is None else features
        if leaked_cols := {*KEYS, CLASS} & set(features):
            raise ValueError(f"{sorted(leaked_cols)} cannot be features")
        passthrough_cols = [
            name for name in df.columns if name not in features or name in keep
        ]
        return cls(
            df.select(
                *passthrough_cols,
                array_to_vector(double_array(features, MISSING_SENTINEL)).alias(
                    FEATURES_COL
                ),
            ),
            features,
        )

    @property
    def rows(self) -> int:
        """The row count, cached after the first access."""
        with self._lock:
            if self._rows is None:
                self._rows = self.frame.count()
            return self._rows

    @property
    def fingerprint(self) -> str:
        """A content hash that is independent of row order, so that saved results are reused only for the same data."""
        with self._lock:
            if self._fingerprint is None:
                # Single precision masks floating-point noise, such as from an imputed mean summed in a different order.
                float32_df = self.frame.withColumn(
                    FEATURES_COL, vector_to_array(F.col(FEATURES_COL), "float32")
                )
                self._rows, digest = float32_df.agg(
                    F.count("*"), F.bit_xor(F.xxhash64(*float32_df.columns))
                ).first()
                self._fingerprint = f"{self._rows}:{digest}"
            return self._fingerprint

    @property
    def has_categories(self) -> bool:
        """Whether the vector's metadata marks any feature as nominal (unordered categorical)."""
        return "nominal" in self.frame.schema[FEATURES_COL].metadata.get(
            "ml_attr", {}
        ).get("attrs", {})

    @property
    def tasks(self) -> int:
        """The approximate number of concurrent tasks used by a fit on this matrix."""
        return max(1, math.ceil(self.rows * len(self.names) / _VALUES_PER_PARTITION))

    def once(self, key: Hashable, compute_fn: Callable[[], Result]) -> Result:
        """Return the memoized value for ``key``, computing it on first use, so that fits can share data such as bins."""
        with self._lock:
            if key not in self._derived:
                self._derived[key] = compute_fn()
            return self._derived[key]

    def fit_each(
        self, fit_fn: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Run ``fit_fn`` on each item in parallel, limiting concurrency according to the matrix size."""
        return run_in_parallel(self.spark, fit_fn, items, tasks_each=self.tasks)

    def where(self, condition: Column) -> FeatureMatrix:
        """Return a matrix of the rows that satisfy ``condition``."""
        return FeatureMatrix(self.frame.where(condition), self.names)

    def with_slice(self, names: Sequence[str], output_col: str) -> DataFrame:
        """Return the DataFrame with an additional vector column containing only the named features."""
        index_by_name = {name: index for index, name in enumerate(self.names)}
        return with_vector_slice(
            self.frame, [index_by_name[name] for name in names], output_col
        )

    def select(self, names: Sequence[str]) -> FeatureMatrix:
        """Return a matrix with the same rows and only the named features."""
        sliced_df = (
            self.with_slice(names, "_slice")
            .drop(FEATURES_COL)
            .withColumnRenamed("_slice", FEATURES_COL)
        )
        return FeatureMatrix(sliced_df, names, self.rows)

    def laid_out(
        self, keys: Sequence[str] = KEYS, rows_worth_a_task: int = _ROWS_WORTH_A_TASK
    ) -> DataFrame:
        """Repartition by key and sort within partitions, so that MLlib sees the same row order on any cluster."""
        num_partitions = max(
            self.tasks,
            min(math.ceil(self.rows / rows_worth_a_task), _MOST_SMALL_PARTITIONS),
        )
        return self.frame.repartition(num_partitions, *keys).sortWithinPartitions(*keys)

    @contextmanager
    def cached(self, keys: Sequence[str] = KEYS) -> Iterator[FeatureMatrix]:
        """Checkpoint this matrix, partition it with ``laid_out``, and cache it for the duration of a ``with`` block.

        Derived DataFrames remain valid after the block exits; they then read from the checkpoint.
        """
        cached_df = (
            FeatureMatrix(materialize(self.frame), self.names).laid_out(keys).persist()
        )
        try:
            yield FeatureMatrix(cached_df, self.names, cached_df.count())
        finally:
            cached_df.unpersist()


def cached_matrix(
    df: DataFrame, features: Sequence[str] | None = None
) -> AbstractContextManager[FeatureMatrix]:
    """Build a ``FeatureMatrix`` from ``df`` and cache it for the duration of a ``with`` block."""
    return FeatureMatrix.from_table(df, features).cached()
