"""Packing plan for counted lengths by linear grouping (de la Vega and Lueker, 1981).

The plan is made from how many pieces there are of each length, at most ``capacity``
numbers however large the corpus is:

1. pieces longer than a quarter of the capacity are put in groups of equal cardinality and
   rounded up to the longest of their group, which leaves few sizes;
2. a linear programme over configurations (what rounded sizes share a sequence) is solved
   by column generation, and its whole multiples are used;
3. actual pieces take the places of the rounded ones, the last one of a sequence being the
   longest that fits, so that what rounding added isn't lost;
4. what is left over and the small pieces go by best fit, longest first.

Pieces of one length are interchangeable, so a plan names runs of them, not each one.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

GROUPS = 64
SMALL_SHARE = 0.25
#: improvements of the linear programme; any number of them gives a valid plan
MAX_STEPS = 2000


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of size counts and how often to use each, so that ``demand`` is met with
    about as few sequences as possible (fractions allowed)."""
    columns = np.diag(capacity // sizes).astype(float)
    for _ in range(MAX_STEPS):
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for k, size in enumerate(sizes):
            for _ in range(capacity // size if prices[k] > 1e-12 else 0):
                better = value[:-size] + prices[k] > value[size:] + 1e-12
                if not better.any():
                    break
                at = np.flatnonzero(better) + size
                value[at], last[at] = value[at - size] + prices[k], k
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        while last[room] >= 0:
            column[last[room]] += 1
            room -= sizes[last[room]]
        use, change = np.linalg.solve(columns, np.stack([demand, column], axis=1)).T
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, ratio.argmin()] = column
    return columns, np.maximum(np.linalg.solve(columns, demand), 0)


class PackingPlan:
    """Runs of pieces: numbers ``rank`` to ``rank + count - 1`` of a ``length`` go to as many
    sequences from ``sequence`` on, each at ``offset``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self._used: dict[int, int] = defaultdict(int)
        self._gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._runs: list[tuple[int, int, int, int, int]] = []
        left = {n: c for n, c in counts.items() if c}
        for length, rank_count in self._grouped({n: c for n, c in left.items() if n > capacity * SMALL_SHARE}):
            left[length] -= rank_count
        for length in sorted(left, reverse=True):
            self._best_fit(length, left[length])
        self.runs = np.array(sorted(self._runs), dtype=np.int64).reshape(-1, 5)

    def _place(self, length: int, count: int, sequence: int, gap: int) -> None:
        self._runs.append((length, self._used[length], count, sequence, self.capacity - gap))
        self._used[length] += count

    def _grouped(self, large: dict[int, int]) -> list[tuple[int, int]]:
        """Places large pieces by configurations; returns the runs placed."""
        if not large:
            return []
        lengths = np.array(sorted(large, reverse=True))
        ends = np.cumsum([large[n] for n in lengths])
        firsts = np.unique(np.arange(GROUPS) * int(ends[-1]) // GROUPS)  # the longest of each group
        sizes = lengths[np.searchsorted(ends, firsts, side="right")]
        demand = np.diff(np.append(firsts, ends[-1]))
        sizes, same = np.unique(sizes, return_inverse=True)
        demand = np.bincount(same, demand)
        columns, use = configurations(sizes, demand, self.capacity)
        supply = np.zeros(self.capacity + 1, dtype=np.int64)
        supply[lengths] = [large[int(n)] for n in lengths]
        shortest = np.append([lengths[-1]], sizes[:-1] + 1)  # of each group
        placed = []
        for column, times in zip(columns.T.astype(int), np.floor(use + 1e-9).astype(int)):
            slots = [k for k, n in enumerate(column) for _ in range(n)][::-1]
            while times > 0 and slots:
                chosen, gap = [], self.capacity
                for i, k in enumerate(slots, 1):
                    low, high = (lengths[-1], gap) if i == len(slots) else (shortest[k], sizes[k])
                    found = np.flatnonzero(supply[low:high + 1])
                    if len(found):
                        chosen.append(int(low + found[-1]))
                        supply[chosen[-1]] -= 1
                        gap -= chosen[-1]
                if not chosen:
                    break
                taken = {n: chosen.count(n) for n in chosen}
                run = int(min(times, *(supply[n] // c + 1 for n, c in taken.items())))
                gap = self.capacity
                for length in chosen:
                    self._place(length, run, self.sequences, gap)
                    placed.append((length, run))
                    supply[length] -= run - 1
                    gap -= length
                self._gaps[gap].append((self.sequences, run))
                self.sequences += run
                times -= run
        return placed

    def _best_fit(self, length: int, count: int) -> None:
        while count:
            gap = min((g for g, runs in self._gaps.items() if g >= length and runs), default=None)
            if gap is None:
                gap, start, free = self.capacity, self.sequences, -(-count // (self.capacity // length))
                self.sequences += free
            else:
                start, free = self._gaps[gap].pop()
            each = min(gap // length, count)
            run = min(free, count // each)
            if run < free:
                self._gaps[gap].append((start + run, free - run))
            for _ in range(each):
                self._place(length, run, start, gap)
                gap -= length
            self._gaps[gap].append((start, run))
            count -= each * run

    def look_up(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers among those of their length."""
        keys = (self.runs[:, 0] << 44) + self.runs[:, 1]
        run = self.runs[np.searchsorted(keys, (lengths << 44) + ranks, side="right") - 1]
        return run[:, 3] + ranks - run[:, 1], run[:, 4]
