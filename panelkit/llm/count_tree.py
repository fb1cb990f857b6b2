"""An R-tree index over sets represented as count vectors.

Tokens are hashed into buckets, and each set is represented by its per-bucket token counts. The sum of the element-wise
minimum of two vectors is an upper bound on the overlap of their sets. Computing the same sum against the upper corner
of a bounding box gives an upper bound for every set in that box.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

_LEAF_SIZE = 16
_FANOUT = 4
_PROBES_PER_BATCH = 1024


class CountVectorRTree:
    """An R-tree bulk-loaded top-down by splitting each bounding box along its widest dimension.

    ``max_overlaps`` holds an additional upper bound on each set's overlap. Pass the set sizes if no tighter bound
    is known.
    """

    def __init__(
        self,
        points: np.ndarray,
        max_overlaps: np.ndarray,
        indices: np.ndarray | None = None,
    ):
        indices = np.arange(len(points)) if indices is None else indices
        sizes = points.sum(axis=1, dtype=np.int64)
        self._corner = points.max(axis=0)
        self._least_size = sizes.min()
        self._reach = max_overlaps.max()
        self._children: list[CountVectorRTree] = []
        if len(points) <= _LEAF_SIZE:
            self._entries = points, sizes, max_overlaps, indices
        else:
            order = np.argsort(
                points[:, (self._corner - points.min(axis=0)).argmax()], kind="stable"
            )
            splits = np.array_split(order, min(_FANOUT, -(-len(points) // _LEAF_SIZE)))
            self._children = [
                CountVectorRTree(points[split], max_overlaps[split], indices[split])
                for split in splits
            ]

    def search(
        self, points: np.ndarray, max_overlaps: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (probe, member) index arrays for candidate pairs whose Jaccard similarity could meet ``threshold``."""
        sizes = points.sum(axis=1, dtype=np.int64)
        min_ratio = threshold / (1 + threshold)

        def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
            return overlap * min_ratio.denominator >= size_sums * min_ratio.numerator

        all_probes = np.arange(len(points))
        stack = [
            (self, all_probes[start : start + _PROBES_PER_BATCH])
            for start in all_probes[::_PROBES_PER_BATCH]
        ]
        while stack:
            node, probes = stack.pop()
            probes = probes[
                meets_threshold(
                    np.minimum(max_overlaps[probes], node._reach),
                    sizes[probes] + node._least_size,
                )
            ]
            overlap = np.minimum(points[probes], node._corner).sum(
                axis=1, dtype=np.int64
            )
            probes = probes[meets_threshold(overlap, sizes[probes] + node._least_size)]
            if len(probes) and node._children:
                stack += [(child, probes) for child in node._children]
            elif len(probes):
                leaf_points, leaf_sizes, leaf_max_overlaps, leaf_indices = node._entries
                size_sums = sizes[probes, None] + leaf_sizes
                probe_idx, entry_idx = np.nonzero(
                    meets_threshold(
                        np.minimum(max_overlaps[probes, None], leaf_max_overlaps),
                        size_sums,
                    )
                )
                overlap = np.minimum(
                    points[probes[probe_idx]], leaf_points[entry_idx]
                ).sum(axis=1, dtype=np.int64)
                is_candidate = meets_threshold(overlap, size_sums[probe_idx, entry_idx])
                yield probes[probe_idx[is_candidate]], leaf_indices[
                    entry_idx[is_candidate]
                ]
