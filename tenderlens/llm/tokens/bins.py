"""Plan a bin packing from a histogram of item lengths.

Items of equal length are interchangeable, as are identically filled bins. The plan works on
ranges of both, so its size and cost depend on the bin capacity rather than the corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``items`` items of one ``length``, starting at ``first_rank``, to bins.

    Starting at ``first_bin``, each bin holds ``per_bin`` consecutive items from ``first_offset``.
    """

    length: int
    first_rank: int
    items: int
    first_bin: int
    per_bin: int
    first_offset: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pair up the large items, then place the small ones using best-fit decreasing.

    An item is large if it takes more than a third of a bin, so a bin holds at most two.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    bins = _Bins(counts, capacity)
    lengths = sorted(counts, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for i, length in enumerate(large_lengths):
        bins.match(length, large_lengths[i:])
    for length in lengths[len(large_lengths) :]:
        bins.best_fit(length)
    return bins.placements


class _Bins:
    """Open bins, stored as ranges of consecutive bin numbers keyed by their free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._counts, self._left = counts, Counter(counts)
        self._capacity = capacity
        self._by_gap: dict[int, list[range]] = defaultdict(list)
        self._opened = 0

    def match(self, length: int, candidate_lengths: list[int]) -> None:
        """Open a bin for each item of ``length`` and pair it with the longest item that fits."""
        free_space = self._capacity - length
        for candidate in (
            candidate for candidate in candidate_lengths if candidate <= free_space
        ):
            available = (
                self._left[length] // 2
                if candidate == length
                else self._left[candidate]
            )
            paired_bins = self._open(min(self._left[length], available))
            self._put(length, paired_bins, self._capacity, 1)
            self._file(paired_bins, self._put(candidate, paired_bins, free_space, 1))
        unpaired_bins = self._open(self._left[length])
        self._file(unpaired_bins, self._put(length, unpaired_bins, self._capacity, 1))

    def best_fit(self, length: int) -> None:
        """Place each item of ``length`` in the fullest bin with enough space, or in a new bin.

        That bin remains the best fit until it runs out of space, so it takes as many items as fit.
        """
        for free_space in range(length, self._capacity + 1):
            max_per_bin = free_space // length
            if free_space == self._capacity:
                self._file(
                    self._open(-(-self._left[length] // max_per_bin)), free_space
                )
            while self._left[length] and self._by_gap[free_space]:
                bins = self._by_gap[free_space].pop()
                per_bin = min(max_per_bin, self._left[length])
                filled_bins = bins[: self._left[length] // per_bin]
                self._file(
                    filled_bins, self._put(length, filled_bins, free_space, per_bin)
                )
                self._file(bins[len(filled_bins) :], free_space)

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _put(self, length: int, bins: range, free_space: int, per_bin: int) -> int:
        """Place ``per_bin`` items in each of ``bins`` and return the space remaining per bin."""
        if num_items := len(bins) * per_bin:
            rank = self._counts[length] - self._left[length]
            offset = self._capacity - free_space
            self.placements.append(
                Placement(length, rank, num_items, bins.start, per_bin, offset)
            )
            self._left[length] -= num_items
        return free_space - per_bin * length

    def _file(self, bins: range, free_space: int) -> None:
        if bins:
            self._by_gap[free_space].append(bins)
