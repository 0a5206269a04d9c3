"""Bin packing by linear grouping (Fernandez de la Vega and Lueker 1981), on a histogram of lengths.

Sequences with the same layout are handled as a single run, so the running time and plan size depend on the
capacity rather than the number of pieces.
"""

import bisect
import math
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
_PIVOTS_PER_SIZE = 40


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length pieces to sequences, starting at rank ``first_rank``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Run(NamedTuple):
    free: int
    first_sequence: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int, large_fraction: float
) -> list[Placement]:
    """Compute placements for ``histogram[length]`` pieces of each length.

    Pieces longer than ``large_fraction`` of the capacity are split into ``n_groups`` equal-count groups and
    rounded up to their group's maximum length. The configuration LP is solved for these few sizes, and the
    resulting slots are filled with actual pieces. Small pieces, and any left over from fractional
    configurations, are packed by best-fit decreasing.
    """
    large_counts = {
        length: n
        for length, n in histogram.items()
        if large_fraction * capacity < length < capacity
    }
    groups = _linear_groups(large_counts, n_groups)
    sizes = np.array(list(groups), np.int64)
    demand = np.array(
        [sum(n for _, n in queue) for queue in groups.values()], np.float64
    )

    layout = _Layout(capacity)
    for configuration, n_sequences in _solve_configuration_lp(sizes, demand, capacity):
        runs = [layout.open(n_sequences)]
        for size in np.repeat(sizes, configuration).tolist():
            runs = [
                sub_run
                for run in runs
                for sub_run in layout.substitute(run, groups[size])
            ]
        layout.offer(runs)
    for length in sorted(histogram, reverse=True):
        layout.best_fit(length, histogram[length] - layout.placed.get(length, 0))
    return layout.placements


def _linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Return each group's ``(length, count)`` pairs, keyed by the group's maximum length."""
    group_size = math.ceil(sum(histogram.values()) / n_groups)
    groups, free_slots = {}, 0
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            if not free_slots:
                queue = groups.setdefault(length, deque())
                free_slots = group_size
            n_assigned = min(remaining, free_slots)
            queue.append((length, n_assigned))
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the configuration LP by column generation (Gilmore and Gomory 1961) and round the solution down.

    Every basis meets the demand exactly, so the packing is valid even if degenerate pivots exhaust the pivot limit.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-4:
            break
        direction = inverse @ entering
        rows = np.flatnonzero(direction > 1e-6)
        leaving = rows[np.argmin((inverse[rows] @ demand + _EPSILON) / direction[rows])]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering

    remaining_demand = demand.astype(np.int64)
    for configuration, fractional_count in zip(basis, inverse @ demand):
        used = configuration > 0
        n_sequences = min(
            int(fractional_count + 1e-6),
            int((remaining_demand[used] // configuration[used]).min()),
        )
        if n_sequences > 0:
            remaining_demand -= n_sequences * configuration
            yield configuration, n_sequences


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the count of each size in the highest-value configuration."""
    best = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    last_item = np.full(capacity + 1, -1)
    step = int(sizes.min())
    for start in range(step, capacity + 1, step):
        width = min(step, capacity + 1 - start)
        values = (
            np.lib.stride_tricks.sliding_window_view(best, width)[
                capacity + start - sizes
            ]
            + prices[:, None]
        )
        best[capacity + start : capacity + start + width] = max_values = values.max(
            axis=0, initial=0
        )
        last_item[start : start + width] = np.where(
            max_values > 0, values.argmax(axis=0), -1
        )

    configuration = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while (item := last_item[remaining_capacity]) >= 0:
        configuration[item] += 1
        remaining_capacity -= sizes[item]
    return configuration


class _Layout:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.placed: dict[int, int] = {}
        self._capacity = capacity
        self._n_sequences = 0
        self._by_free_space: list[_Run] = []

    def open(self, count: int) -> _Run:
        self._n_sequences += count
        return _Run(self._capacity, self._n_sequences - count, count)

    def offer(self, runs: list[_Run]) -> None:
        """Make sequences with free space available to ``best_fit``."""
        for run in runs:
            if run.free and run.count:
                bisect.insort(self._by_free_space, run)

    def substitute(self, run: _Run, queue: deque[tuple[int, int]]) -> Iterator[_Run]:
        """Assign the next actual piece from a group's queue to each sequence in the run."""
        while run.count:
            length, available = queue.popleft()
            if available > run.count:
                queue.appendleft((length, available - run.count))
            filled, run = self._fill(run, length, min(available, run.count), 1)
            yield filled

    def best_fit(self, length: int, count: int) -> None:
        """Place each piece in the fullest sequence it fits, which remains the best fit until it runs out of space."""
        while count:
            index = bisect.bisect_left(self._by_free_space, (length,))
            if index < len(self._by_free_space):
                run = self._by_free_space.pop(index)
            else:
                run = self.open(-(-count // (self._capacity // length)))
            per_sequence = min(run.free // length, count)
            n_sequences = min(run.count, count // per_sequence)
            self.offer(self._fill(run, length, n_sequences, per_sequence))
            count -= n_sequences * per_sequence

    def _fill(
        self, run: _Run, length: int, n_sequences: int, per_sequence: int
    ) -> list[_Run]:
        """Add pieces to the first ``n_sequences`` of a run, and return the updated and untouched sub-runs."""
        rank = self.placed.get(length, 0)
        count = n_sequences * per_sequence
        offset = self._capacity - run.free
        self.placements.append(
            Placement(length, rank, count, run.first_sequence, per_sequence, offset)
        )
        self.placed[length] = rank + count
        return [
            _Run(run.free - per_sequence * length, run.first_sequence, n_sequences),
            _Run(run.free, run.first_sequence + n_sequences, run.count - n_sequences),
        ]
