"""Bin packing on a histogram of lengths: Martello and Toth's reduction, then best-fit decreasing.

Items of equal length are interchangeable, so they are assigned in runs. The plan's size and cost depend only on the
capacity, not on the number of items. See Martello and Toth, "Lower bounds and reduction procedures for the bin packing
problem" (1990).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """A run of ``n_items`` equal-length items, starting at rank ``first_rank``, assigned to consecutive bins.

    Each bin holds ``per_bin`` of the items contiguously, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    n_items: int
    first_bin: int
    per_bin: int
    first_offset: int


class UnpackedItems:
    """Length histogram of the items not yet assigned to a bin."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def add(self, length: int, n_items: int) -> None:
        """Add items of the given length, or remove them if ``n_items`` is negative."""
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += n_items
        if not self.counts[length]:
            self.lengths.remove(length)

    def longest(self, max_length: int) -> int:
        """Return the largest item length up to ``max_length``, or 0 if there is none."""
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else 0

    def can_fit(self, n_items: int, free_space: int, longer_than: int = 0) -> bool:
        """Return whether some ``n_items`` items, all longer than ``longer_than``, fit together in ``free_space``."""
        start = bisect_right(self.lengths, longer_than)
        items = (
            length
            for length in self.lengths[start : start + n_items]
            for _ in range(self.counts[length])
        )
        shortest = list(islice(items, n_items))
        return len(shortest) == n_items and sum(shortest) <= free_space

    def fullest_pair(self, free_space: int) -> int:
        """Return the largest combined length of two items that fit in ``free_space``, or 0 if no pair fits."""
        best = 0
        for shorter in self.lengths[: bisect_right(self.lengths, free_space // 2)]:
            longer = self.longest(free_space - shorter)
            if longer > shorter or self.counts[shorter] > 1:
                best = max(best, shorter + longer)
        return best


def _find_dominant_completion(
    unpacked: UnpackedItems, free_space: int
) -> tuple[int, ...] | None:
    """Return up to two items that dominate every other way to fill ``free_space``, or None if no such set is found.

    Completion A dominates B if B can be partitioned into subsets that are each no longer than a distinct item of A.
    Swapping B for A in an optimal packing then keeps it optimal.
    """
    longest = unpacked.longest(free_space)
    if not longest:
        return ()
    if longest == free_space or not unpacked.can_fit(2, free_space):
        return (longest,)
    if unpacked.can_fit(3, free_space):
        return None
    if unpacked.fullest_pair(free_space) <= longest:
        return (longest,)
    unpacked.add(longest, -1)
    second = unpacked.longest(free_space - longest)
    unpacked.add(longest, 1)
    return (
        (longest, second)
        if second and not unpacked.can_fit(2, free_space, longer_than=second)
        else None
    )


def extract_dominant_bins(
    unpacked: UnpackedItems, capacity: int
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield (item lengths, bin count) for bins in some optimal packing, removing their items from ``unpacked``.

    Removing items only eliminates alternatives, so a dominant set stays dominant while its items are available.
    A length with no dominant set is retried after other items have been removed.
    """
    changed = True
    while changed:
        changed = False
        for length in unpacked.lengths[::-1]:
            while unpacked.counts[length]:
                unpacked.add(length, -1)
                completion = _find_dominant_completion(unpacked, capacity - length)
                unpacked.add(length, 1)
                if completion is None:
                    break
                required = Counter((length, *completion))
                n_bins = min(
                    unpacked.counts[item_length] // per_bin
                    for item_length, per_bin in required.items()
                )
                for item_length, per_bin in required.items():
                    unpacked.add(item_length, -per_bin * n_bins)
                changed = True
                yield (length, *completion), n_bins


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Pack ``counts[length]`` items of each length from 1 to ``capacity`` into few bins, numbered from 0."""
    unpacked = UnpackedItems(counts)
    runs = []
    placed_counts = Counter()
    n_opened = 0

    def add_run(
        length: int, first_bin: int, n_bins: int, per_bin: int, offset: int
    ) -> None:
        runs.append(
            PlacementRun(
                length,
                placed_counts[length],
                n_bins * per_bin,
                first_bin,
                per_bin,
                offset,
            )
        )
        placed_counts[length] += n_bins * per_bin

    for item_lengths, n_bins in extract_dominant_bins(unpacked, capacity):
        for index, length in enumerate(item_lengths):
            add_run(length, n_opened, n_bins, 1, sum(item_lengths[:index]))
        n_opened += n_bins

    # Bins with identical contents are grouped as (free space, first bin, bin count). The empty bins sort last.
    bin_groups = [(capacity, n_opened, unpacked.counts.total())]
    for length in unpacked.lengths[::-1]:
        n_remaining = unpacked.counts[length]
        while n_remaining:
            free_space, first_bin, n_available = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            per_bin = min(free_space // length, n_remaining)
            n_bins = min(n_available, n_remaining // per_bin)
            add_run(length, first_bin, n_bins, per_bin, capacity - free_space)
            n_remaining -= n_bins * per_bin
            insort(bin_groups, (free_space - per_bin * length, first_bin, n_bins))
            if n_bins < n_available:
                insort(
                    bin_groups, (free_space, first_bin + n_bins, n_available - n_bins)
                )
    return runs
