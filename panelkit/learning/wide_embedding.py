"""Block Krylov iteration for forests with too many leaves to broadcast a block of direction vectors.

The basis is a DataFrame with one row per leaf reached by the data. Matrix products use joins and aggregations, and
new directions are orthonormalised by a distributed QR factorisation (Demmel et al., "Communication-optimal parallel
and sequential QR and LU factorizations", 2012). Only square matrices as wide as the basis are collected to the driver.
"""

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.learning.arrays import map_rows, to_list_array, to_matrix
from panelkit.operators.joins import look_up
from panelkit.runtime import materialize

OVERSAMPLING_DIMS = 12
MAX_PASSES = 30
TOLERANCE = 1e-4
VARIANCE_EPSILON = 1e-12
NORM_EPSILON = 1e-9

_QR_FAN_IN = 32


def _compute_r_factor(df: DataFrame, row_col: Column) -> np.ndarray:
    """Compute the R factor of a distributed matrix by stacking and refactorising per-partition R factors (TSQR)."""

    def factorize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = []
        for batch in batches:
            acc = [np.linalg.qr(np.vstack([*acc, to_matrix(batch["row"])]), mode="r")]
        yield from (
            pa.record_batch({"row": to_list_array(r_factor)}) for r_factor in acc
        )

    num_partitions = df.rdd.getNumPartitions()
    factors = df.select(row_col.alias("row")).mapInArrow(
        factorize_partition, "row array<double>"
    )
    while (num_partitions := num_partitions // _QR_FAN_IN) > 0:
        factors = factors.repartition(num_partitions).mapInArrow(
            factorize_partition, factors.schema
        )
    return np.linalg.qr(to_matrix(factors.toArrow()["row"]), mode="r")


def _matmul_rows(row_col: Column, matrix: np.ndarray) -> Column:
    return map_rows(lambda rows: rows @ matrix, "double", row_col)


def _aggregate_elementwise(agg_name: str, column: str, width: int) -> Column:
    return F.expr(
        f"array({', '.join(f'{agg_name}({column}[{i}])' for i in range(width))})"
    )


def _explode_leaf_indicators(df: DataFrame, *keep_cols: str) -> DataFrame:
    return df.select(*keep_cols, F.posexplode("leaves")).selectExpr(
        *keep_cols, "shiftleft(bigint(pos), 32) + col AS flag"
    )


def _with_projection(df: DataFrame, directions: DataFrame, width: int) -> DataFrame:
    """Add ``point``, the projection of the row's mean-centred leaf indicators onto ``directions``."""
    terms = look_up(
        _explode_leaf_indicators(df, "_row"),
        directions.select("flag", "direction"),
        "flag",
        "_row",
    )
    points = materialize(
        terms.groupBy("_row").agg(
            _aggregate_elementwise("sum", "direction", width).alias("point")
        )
    )
    centroid = F.lit(
        points.agg(_aggregate_elementwise("avg", "point", width)).first()[0]
    )
    return df.join(points, "_row").withColumn(
        "point", F.zip_with("point", centroid, lambda x, mean: x - mean)
    )


def with_wide_embedding(
    df: DataFrame, num_rows: int, seed: int, dimensions: int
) -> DataFrame:
    """Compute ``with_embedding`` for any number of trees and leaves. ``num_rows`` must be at least one."""
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    augmented = F.concat("basis", "image")
    random_init_sql = f"transform(sequence(1, {dimensions + OVERSAMPLING_DIMS}), no -> xxhash64({seed}L, flag, no) / {2**63}D)"
    basis_df = (
        _explode_leaf_indicators(indexed_df)
        .distinct()
        .selectExpr(
            "flag",
            "CAST(array() AS array<double>) AS basis",
            f"{random_init_sql} AS image",
        )
    )
    # ``projected_cov`` is the covariance projected onto the basis; ``image`` is the covariance times the latest block.
    basis_df = materialize(basis_df)
    projected_cov = np.empty((0, 0))
    basis_size = 0
    block_size = 0
    top_variances = np.empty(0)
    for iteration in range(MAX_PASSES + 1):
        r_factor = _compute_r_factor(basis_df, augmented)
        overlap = r_factor[:, :basis_size].T @ r_factor[:, basis_size:]
        if basis_size:
            projected_cov = np.pad(projected_cov, (0, block_size))
            projected_cov[:, -block_size:] = overlap
            variances, eigenvectors = np.linalg.eigh(projected_cov, UPLO="U")
            prev_variances = top_variances
            top_variances = variances[::-1][:dimensions]
            if len(prev_variances) == len(top_variances) and np.allclose(
                prev_variances, top_variances, rtol=TOLERANCE, atol=0
            ):
                break
        _, singular_values, vt = np.linalg.svd(
            r_factor[basis_size:, basis_size:], full_matrices=False
        )
        if not (block_size := int((singular_values > NORM_EPSILON).sum())):
            break
        if iteration == MAX_PASSES:
            logging.getLogger(__name__).warning(
                "The components had not converged after %d passes", MAX_PASSES
            )
            break
        orthogonalizer = np.vstack([-overlap, np.eye(vt.shape[1])])
        direction = _matmul_rows(
            augmented, orthogonalizer @ vt[:block_size].T / singular_values[:block_size]
        ).alias("direction")
        extended_df = materialize(basis_df.select("flag", "basis", direction))
        points = _explode_leaf_indicators(
            _with_projection(
                indexed_df.select("_row", "leaves"), extended_df, block_size
            ),
            "point",
        )
        images = points.groupBy("flag").agg(
            F.transform(
                _aggregate_elementwise("sum", "point", block_size),
                lambda total: total / num_rows,
            )
        )
        basis_df = extended_df.join(images.toDF("flag", "image"), "flag").withColumn(
            "basis", F.concat("basis", "direction")
        )
        basis_df = materialize(basis_df.drop("direction"))
        basis_size = basis_size + block_size
    weights = np.zeros((basis_size, dimensions))
    weights[:, : len(top_variances)] = eigenvectors[:, ::-1][:, :dimensions] * (
        top_variances > VARIANCE_EPSILON
    )
    components = materialize(
        basis_df.select(
            "flag", _matmul_rows(F.col("basis"), weights).alias("direction")
        )
    )
    return _with_projection(indexed_df, components, dimensions).drop("_row")
