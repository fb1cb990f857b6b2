"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range of positions from ``first`` to ``last``, with the sum of their scores."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before (``low``) and after (``high``) it.

    ``lower`` is the stack index of the nearest earlier candidate with a smaller ``low``, or -1 if there is none.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those to its left and right, ordered by position.

    The input contains only the positive scores, each as (position, cumulative score before, cumulative score after).
    """
    stack: list[_Candidate] = []
    for last, low, high in positive_scores:
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx].low >= low:
                prev_idx = stack[prev_idx].lower
            if prev_idx < 0 or stack[prev_idx].high >= high:
                break
            to_merge = stack[prev_idx]
            del stack[prev_idx:]
            first, low, prev_idx = to_merge.first, to_merge.low, to_merge.lower
        stack.append(_Candidate(first, last, low, high, prev_idx))
    return [Segment(first, last, high - low) for first, last, low, high, _ in stack]
