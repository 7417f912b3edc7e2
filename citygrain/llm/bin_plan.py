"""Plan bin packing from a histogram of item lengths using large-item matching, then best-fit decreasing.

Items of equal length are interchangeable, so the planner operates on groups of bins with identical contents. The
result is the same as placing items individually, but the plan's size depends only on the bin capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class BinAssignment(NamedTuple):
    """An assignment of equal-length items, starting at ``first_item``, to ``bins`` consecutive bins.

    Each bin receives ``per_bin`` items, starting at ``offset`` within the bin.
    """

    length: int
    first_item: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    gap: int
    first: int
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinAssignment]:
    """Assign ``histogram[length]`` items of each length to zero-indexed bins. Lengths must be in ``[1, capacity]``."""
    planner = _BinPlanner(histogram, capacity)
    planner.match_large(
        sorted(
            length
            for length, count in histogram.items()
            if count and 3 * length > capacity
        )
    )
    for length in sorted(histogram, reverse=True):
        planner.best_fit(length)
    return planner.fills


class _BinPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.fills: list[BinAssignment] = []
        self._histogram = histogram
        self._waiting = dict(histogram)
        self._capacity = capacity
        self._open: list[_BinRange] = []
        self._bins_used = 0

    def match_large(self, lengths: list[int]) -> None:
        """Repeatedly pair the longest unassigned item with the longest item that fits in the same bin.

        A bin holds at most two large items. This greedy strategy maximizes the number of pairs.
        """
        while lengths:
            longest = lengths[-1]
            candidates = lengths[: bisect_right(lengths, self._capacity - longest)]
            if candidates and candidates[-1] == longest and self._waiting[longest] == 1:
                candidates.pop()
            pair = [longest, *candidates[-1:]]
            bins = self._new_bins(
                min(self._waiting[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                bins = self._fill(bins, length, 1)
            self._leave_open(bins)
            lengths = [length for length in lengths if self._waiting[length]]

    def best_fit(self, length: int) -> None:
        """Assign each remaining item of this length to the fullest bin it fits in, opening a new bin if needed."""
        while remaining := self._waiting[length]:
            best_fit_idx = bisect_left(self._open, (length,))
            if best_fit_idx == len(self._open):
                bins = self._new_bins(max(1, remaining // (self._capacity // length)))
            else:
                bins = self._open.pop(best_fit_idx)
            per_bin = min(bins.gap // length, remaining)
            count = min(bins.count, remaining // per_bin)
            self._leave_open(self._fill(bins._replace(count=count), length, per_bin))
            self._leave_open(
                _BinRange(bins.gap, bins.first + count, bins.count - count)
            )

    def _new_bins(self, count: int) -> _BinRange:
        self._bins_used += count
        return _BinRange(self._capacity, self._bins_used - count, count)

    def _fill(self, bins: _BinRange, length: int, per_bin: int) -> _BinRange:
        assigned_count = self._histogram[length] - self._waiting[length]
        self.fills.append(
            BinAssignment(
                length,
                assigned_count,
                bins.first,
                bins.count,
                per_bin,
                self._capacity - bins.gap,
            )
        )
        self._waiting[length] -= bins.count * per_bin
        return bins._replace(gap=bins.gap - length * per_bin)

    def _leave_open(self, bins: _BinRange) -> None:
        if bins.gap and bins.count:
            insort(self._open, bins)
