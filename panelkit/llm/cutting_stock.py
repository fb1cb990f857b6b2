"""Solve the cutting-stock problem for a histogram of sizes using column generation (Gilmore and Gomory, 1961).

A pattern gives the number of items of each size packed into one bin. Runtime depends on the number of distinct sizes
and the bin capacity, not on the number of items.
"""

import logging

import numpy as np

_OPTIMALITY_GAP = 5e-4
_EPSILON = 1e-6
_MAX_ROUNDS = 200


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and their usage counts, which together satisfy ``demand`` exactly.

    The solution of the LP relaxation is rounded down. This leaves less than one bin's worth of items per size, and
    those are packed with best-fit decreasing.
    """
    patterns, lp_counts = solve_lp_relaxation(sizes, demand, capacity)
    counts = np.zeros(len(lp_counts), np.int64)
    remaining = demand.copy()
    for i, pattern in enumerate(patterns):
        counts[i] = min(
            int(lp_counts[i] + 1e-6),
            (remaining[pattern > 0] // pattern[pattern > 0]).min(),
        )
        remaining -= counts[i] * pattern
    extra_bins = _pack_best_fit(sizes, remaining, capacity)
    return np.vstack([patterns[counts > 0], *extra_bins]), np.append(
        counts[counts > 0], np.ones(len(extra_bins), np.int64)
    )


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the number of bins with fractional pattern usage, returning one pattern per size and its usage count.

    Each iteration prices new patterns at the current duals and pivots them into the basis by the steepest-edge rule.
    The solver converges when a lower bound proves that the solution is within 0.05% of optimal.
    """
    basis = _SimplexBasis(demand)
    lower_bound = sizes @ demand / capacity
    basis.start_by_first_fit(sizes, capacity)
    for _ in range(_MAX_ROUNDS):
        duals = basis.inverse.sum(axis=1)
        candidates = find_best_patterns(sizes, duals, capacity)
        lower_bound = max(
            lower_bound, basis.uses.sum() / (candidates @ duals).max(initial=1)
        )
        if basis.uses.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        basis.improve(candidates)
    else:
        logging.getLogger(__name__).warning(
            "Stopped at %.0f bins; %.0f may suffice", basis.uses.sum(), lower_bound
        )
    return basis.patterns, basis.uses


class _SimplexBasis:
    """The basis of patterns for the revised simplex method, initialized with one item per bin."""

    def __init__(self, demand: np.ndarray):
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.inverse = np.eye(len(demand))
        self.uses = demand.astype(float)

    def start_by_first_fit(self, sizes: np.ndarray, capacity: int) -> None:
        """Warm-start the basis with first-fit decreasing, using each pattern until one of its sizes is exhausted."""
        has_demand = np.ones(len(sizes), bool)
        while has_demand.any():
            pattern = np.zeros(len(sizes), np.int64)
            while len(
                feasible := np.flatnonzero(
                    has_demand & (sizes <= capacity - pattern @ sizes)
                )
            ):
                pattern[feasible[-1]] = (capacity - pattern @ sizes) // sizes[
                    feasible[-1]
                ]
            has_demand[self._pivot(pattern)] = False

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot candidate patterns into the basis while doing so reduces the bin count."""
        # Each row gives the usage of each basis pattern that one use of the candidate replaces.
        tableau = candidates @ self.inverse
        for _ in candidates:
            savings = tableau.sum(axis=1) - 1
            entering = (
                savings / np.sqrt(1 + np.einsum("ij,ij->i", tableau, tableau))
            ).argmax()
            if savings[entering] <= _EPSILON:
                return
            self._pivot(candidates[entering], tableau)

    def _pivot(self, pattern: np.ndarray, *tableaus: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis using the minimum ratio test and return the index of the leaving pattern."""
        direction = pattern[pattern > 0] @ self.inverse[pattern > 0]
        limiting = np.flatnonzero(direction > _EPSILON)
        leaving = limiting[
            ((self.uses[limiting] + _EPSILON**2) / direction[limiting]).argmin()
        ]
        for tableau in (self.inverse, *tableaus):
            rows = np.flatnonzero(tableau[:, leaving])
            multipliers = tableau[rows, leaving] / direction[leaving]
            tableau[rows] -= np.outer(multipliers, direction)
            tableau[rows, leaving] = multipliers
        step_size = self.uses[leaving] / direction[leaving]
        self.uses = (self.uses - step_size * direction).clip(min=0)
        self.patterns[leaving], self.uses[leaving] = pattern, step_size
        return leaving


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size. ``sizes`` must be ascending."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    for space, num_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        values = best_values[space - sizes[:num_feasible]] + prices[:num_feasible]
        if num_feasible and values[best_idx := values.argmax()] > 0:
            best_values[space], best_patterns[space] = (
                values[best_idx],
                best_patterns[space - sizes[best_idx]],
            )
            best_patterns[space, best_idx] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def _pack_best_fit(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[np.ndarray]:
    bins = []
    free_space = np.full(demand.sum() + 1, capacity)
    for size_idx in np.repeat(np.arange(len(sizes)), demand)[::-1]:
        feasible = np.flatnonzero(free_space[: len(bins) + 1] >= sizes[size_idx])
        best_bin = feasible[free_space[feasible].argmin()]
        if best_bin == len(bins):
            bins.append(np.zeros(len(sizes), np.int64))
        bins[best_bin][size_idx] += 1
        free_space[best_bin] -= sizes[size_idx]
    return bins
