"""Bin packing over a histogram of item sizes.

Items of the same size are interchangeable, as are bins that hold the same sizes. The planner therefore processes whole
ranges of bins at once. The result matches item-by-item packing, but planning cost and plan length depend only on the
number of distinct sizes.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple

from foldwise.llm.kernels.tree import BalancedTree


class Placement(NamedTuple):
    """Assignment of same-size items, numbered from ``first_item``, to ``bins`` consecutive bins, ``per_bin`` in each."""

    size: int
    first_item: int
    first_bin: int
    bins: int
    per_bin: int
    used_before: int


class Plan:
    """Bin assignments for the items of each size. Bins are numbered from 0 in the order they are opened."""

    def __init__(self, capacity: int):
        self.capacity, self.bins = capacity, 0
        self.placements: list[Placement] = []
        self._placed = Counter()

    def fix_dominant_bins(self, histogram: Mapping[int, int]) -> dict[int, int]:
        """Finalize bins that provably belong to an optimal packing and return the histogram of the remaining items.

        Implements the reduction procedure of Martello and Toth (1990). A dominant set for an item stays dominant as
        items are removed, so it is reused while enough items of its sizes remain. Repeats until a pass adds no bins.
        """
        unassigned = _UnassignedItems(histogram)
        prev_num_bins = None
        while prev_num_bins != self.bins:
            prev_num_bins = self.bins
            for size in reversed(unassigned.sizes.copy()):
                while unassigned.counts[size] and (
                    members := _find_dominant_set(unassigned, size, self.capacity)
                ):
                    num_bins = min(
                        unassigned.counts[member] // copies
                        for member, copies in members.items()
                    )
                    used = 0
                    for member, copies in members.items():
                        self._place(member, self.bins, num_bins, copies, used)
                        unassigned.take(member, num_bins * copies)
                        used += member * copies
                    self.bins += num_bins
        return dict(+unassigned.counts)

    def best_fit_decreasing(
        self, histogram: Mapping[int, int], fixed_bins: int = 0
    ) -> "Plan":
        """Assign each item, largest first, to the fullest bin with enough free space.

        An item that fits in no bin opens a new one. If ``fixed_bins`` is set, that many bins are opened up front and
        such an item goes into the least loaded one instead.
        """
        open_ranges = BalancedTree()
        if fixed_bins:
            open_ranges.add((self.capacity, self.bins, fixed_bins))
            self.bins += fixed_bins
        for size, remaining in sorted(histogram.items(), reverse=True):
            while remaining:
                best_fit = open_ranges.pop_ceiling(
                    (min(size, open_ranges.largest[0]) if fixed_bins else size,)
                )
                free_space, first_bin, num_bins = best_fit or (
                    self.capacity,
                    self.bins,
                    remaining,
                )
                # A bin remains the best fit as long as another item of this size fits.
                per_bin = min(max(free_space // size, 1), remaining)
                num_filled = min(num_bins, remaining // per_bin)
                self._place(
                    size, first_bin, num_filled, per_bin, self.capacity - free_space
                )
                remaining -= num_filled * per_bin
                open_ranges.add((free_space - per_bin * size, first_bin, num_filled))
                if not best_fit:
                    self.bins += num_filled
                elif num_filled < num_bins:
                    open_ranges.add(
                        (free_space, first_bin + num_filled, num_bins - num_filled)
                    )
        return self

    def _place(
        self, size: int, first_bin: int, num_bins: int, per_bin: int, used_before: int
    ) -> None:
        self.placements.append(
            Placement(
                size, self._placed[size], first_bin, num_bins, per_bin, used_before
            )
        )
        self._placed[size] += num_bins * per_bin


def plan_for_bin_count(histogram: Mapping[int, int], num_bins: int) -> Plan:
    """Build a best-fit plan for ``num_bins`` bins, using the mean load as the capacity.

    An item above the mean gets its own bin and is excluded from the mean. No bin is empty while another has two items.
    """
    total_size = sum(size * count for size, count in histogram.items())
    shared_bins = num_bins
    for size, count in sorted(histogram.items(), reverse=True):
        if size * shared_bins <= total_size:
            break
        total_size = total_size - size * count
        shared_bins = shared_bins - count
    return Plan(total_size // shared_bins).best_fit_decreasing(histogram, num_bins)


class _UnassignedItems:
    """Items not yet assigned to a bin. The iterators skip one item of ``excluded_size``."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def take(self, size: int, count: int) -> None:
        self.counts[size] -= count
        if not self.counts[size]:
            self.sizes.remove(size)

    def rising(self, excluded_size: int) -> Iterator[int]:
        return self._items(self.sizes, excluded_size)

    def falling(self, max_size: int, excluded_size: int) -> Iterator[int]:
        return self._items(
            reversed(self.sizes[: bisect_right(self.sizes, max_size)]), excluded_size
        )

    def _items(self, sizes: Iterator[int], excluded_size: int) -> Iterator[int]:
        """Yield each size once per unassigned item, capped at three because no dominance check needs more."""
        for size in sizes:
            yield from repeat(size, min(self.counts[size] - (size == excluded_size), 3))


def _find_dominant_set(
    unassigned: _UnassignedItems, size: int, capacity: int
) -> Counter | None:
    """Return the sizes in a dominant set of one item of ``size`` and up to two others, or None if none is found."""
    free_space = capacity - size
    largest = next(unassigned.falling(free_space, size), None)
    if largest is None:
        return Counter([size])
    smallest = list(islice(unassigned.rising(size), 3))
    if largest == free_space or len(smallest) < 2 or sum(smallest[:2]) > free_space:
        return Counter([size, largest])
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None
    candidates = list(unassigned.falling(free_space, size))
    first, second = _find_best_fit_pair(candidates, free_space)
    if largest >= first + second:
        return Counter([size, largest])
    # Any other pair is dominated unless both of its items are larger than ``second``.
    alternative_pair = [item for item in candidates if item > second][-2:]
    if first == largest and (
        len(alternative_pair) < 2 or sum(alternative_pair) > free_space
    ):
        return Counter([size, first, second])
    return None


def _find_best_fit_pair(sizes_desc: list[int], free_space: int) -> tuple[int, int]:
    best_pair = (0, 0)
    left = 0
    right = len(sizes_desc) - 1
    while left < right:
        if sizes_desc[left] + sizes_desc[right] > free_space:
            left += 1
        else:
            best_pair = max(best_pair, (sizes_desc[left], sizes_desc[right]), key=sum)
            right -= 1
    return best_pair
