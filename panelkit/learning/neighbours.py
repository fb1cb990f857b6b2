"""Approximate nearest-neighbour search by random forest proximity, scaling linearly with the row count.

Sorting rows by their leaf IDs under a random permutation of the trees puts similar rows close together (Bawa, Condie
and Ganesan, "LSH Forest", 2005). Each ordering is split into blocks of equal, bounded size, regardless of leaf skew.
Each block emits only the top matches per row, and these are merged to keep the best across all orderings.
"""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import ceil_div, tile
from panelkit.learning.arrays import to_list_array, to_matrix
from panelkit.operators.ordering import with_position
from panelkit.schema import CUSTOMER


def _count_shared_leaves(leaves: np.ndarray) -> np.ndarray:
    """For each pair of rows in a block, count the trees in which both reach the same leaf."""
    leaf_keys = leaves.astype(np.int64) * leaves.shape[1] + np.arange(leaves.shape[1])
    unique_keys, key_indices = np.unique(leaf_keys, return_inverse=True)
    one_hot = np.zeros((len(leaves), len(unique_keys)), np.float32)
    np.put_along_axis(one_hot, key_indices.reshape(leaves.shape), 1.0, axis=1)
    return (one_hot @ one_hot.T).astype(np.int32)


def nearest_neighbours(
    df: DataFrame,
    n_neighbours: int,
    seed: int,
    n_orderings: int = 8,
    block_size: int = 1024,
) -> DataFrame:
    """Find each customer's nearest neighbours from ``leaves``. The search is approximate, but proximities are exact."""
    if block_size < 2 * (n_neighbours + 1):
        raise ValueError(
            "A block must hold at least twice a customer and their neighbours"
        )
    n_trees = df.agg(F.max(F.size("leaves"))).first()[0] or 1
    permutations = [
        random.Random(seed + i).sample(range(n_trees), n_trees)
        for i in range(n_orderings)
    ]
    permutations_sql = ", ".join(
        f"array({', '.join(map(str, permutation))})" for permutation in permutations
    )

    def find_block_neighbours(block: pa.Table) -> pa.Table:
        block = block.sort_by(CUSTOMER)
        customers = block[CUSTOMER].to_numpy()
        shared_counts = _count_shared_leaves(to_matrix(block["leaves"]))
        np.fill_diagonal(shared_counts, -1)
        k = min(n_neighbours, len(block) - 1)
        nearest = np.argpartition(
            np.arange(len(block)) - shared_counts * len(block), k, axis=1
        )[:, :k]
        distances = n_trees - np.take_along_axis(shared_counts, nearest, axis=1)
        return pa.table(
            {
                CUSTOMER: customers,
                "apart": to_list_array(distances),
                "neighbour": to_list_array(customers[nearest]),
            }
        )

    permuted_df = df.select(
        CUSTOMER,
        "leaves",
        F.posexplode(F.expr(f"array({permutations_sql})")).alias("ordering", "order"),
    )
    permuted_df = permuted_df.selectExpr(
        CUSTOMER, "ordering", "transform(order, tree -> leaves[tree]) AS leaves"
    )
    n_rows = F.col("n_rows")
    blocks_df = with_position(
        permuted_df, ["leaves", CUSTOMER], ["ordering"]
    ).withColumn("block", tile(F.col("position"), n_rows, ceil_div(n_rows, block_size)))
    schema = f"{CUSTOMER} bigint, apart array<int>, neighbour array<bigint>"
    candidates_df = blocks_df.groupBy("ordering", "block").applyInArrow(
        find_block_neighbours, schema
    )

    matches = F.flatten(F.collect_list(F.arrays_zip("apart", "neighbour")))
    top_k_df = candidates_df.groupBy(CUSTOMER).agg(
        F.slice(F.sort_array(F.array_distinct(matches)), 1, n_neighbours).alias("best")
    )
    return top_k_df.select(
        CUSTOMER, F.posexplode("best").alias("index", "match")
    ).select(
        CUSTOMER,
        (F.col("index") + 1).alias("position"),
        F.col("match.neighbour"),
        ((n_trees - F.col("match.apart")) / n_trees).alias("proximity"),
        (F.col("match.apart") / n_trees).alias("distance"),
    )
