"""Bin packing by bin completion (Korf, 2002 and 2003), a branch-and-bound search over whole bins.

Best-fit decreasing provides the initial incumbent. Each search level fills the bin containing the largest remaining
item, branching over its undominated completions, fullest first. A branch is pruned as soon as its wasted space shows
that it cannot use fewer bins than the incumbent.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from itertools import islice

Bin = list[int]


def complete_bins(
    sizes: Sequence[int], capacity: int, max_completions: int
) -> list[Bin]:
    """Pack all ``sizes`` into bins. Each size must be between 1 and ``capacity``.

    The result is optimal unless the search reaches ``max_completions``, and is never worse than best-fit decreasing.
    """
    incumbent, min_bins, total_size = (
        best_fit_decreasing(sizes, capacity),
        lower_bound(sizes, capacity),
        sum(sizes),
    )
    remaining, bins, waste = _RemainingItems(sizes, capacity, max_completions), [], 0

    def get_waste_budget() -> int:
        return (len(incumbent) - 1) * capacity - total_size - waste

    branches = [remaining.fillings(get_waste_budget())]
    while branches and len(incumbent) > min_bins:
        if len(bins) == len(branches):
            waste -= capacity - sum(bins[-1])
            remaining.put_back(bins.pop())
        completion = next(branches[-1], None)
        if completion is None or capacity - sum(completion) > get_waste_budget():
            branches.pop()
            continue
        remaining.take(completion)
        bins.append(completion)
        waste += capacity - sum(completion)
        if remaining.is_empty():
            incumbent = list(bins)
        else:
            branches.append(remaining.fillings(get_waste_budget()))
    return incumbent


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins: list[Bin] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit = bisect_left(residuals, (size, 0))
        if best_fit == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(best_fit)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins, as the larger of a volume bound and a count bound.

    The volume bound covers the total item size plus the space beside large items that smaller items cannot fill. The
    count bound follows from how many items of at least a given size fit in one bin.
    """
    items, waste, carry = deque(sorted(sizes)), 0, 0
    count_bound = max(
        (-(-n // (capacity // size)) for n, size in enumerate(reversed(items), 1)),
        default=0,
    )
    while items:
        residual = capacity - items.pop()
        while items and items[0] <= residual:
            carry += items.popleft()
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return max(-(-(sum(sizes) + waste) // capacity), count_bound)


class _RemainingItems:
    """A multiset of unassigned items, counted by size so that equal items never create separate branches."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_completions: int):
        self._capacity = capacity
        self._fillings_left = max_completions
        self._counts = Counter(sizes)
        self._sizes = sorted(self._counts)
        self._size_bits = sum(1 << size for size in self._sizes)

    def is_empty(self) -> bool:
        return not self._sizes

    def take(self, completion: Bin) -> None:
        for size in completion:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self._sizes[bisect_left(self._sizes, size)]
                self._size_bits ^= 1 << size

    def put_back(self, completion: Bin) -> None:
        for size in completion:
            if not self._counts[size]:
                insort(self._sizes, size)
                self._size_bits ^= 1 << size
            self._counts[size] += 1

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions for the largest item, least waste first. Restore the items before resuming."""
        # Most levels only use their first completion, so free the subset-sum tables and rebuild them on demand.
        if first := next(self._undominated(max_waste), None):
            yield first
            yield from islice(self._undominated(max_waste), 1, None)

    def _undominated(self, max_waste: int) -> Iterator[Bin]:
        if self._fillings_left <= 0:
            return
        largest = self._sizes[-1]
        residual = self._capacity - largest
        if self._counts[residual] > (residual == largest):
            yield [largest, residual]
            return
        subsets = _Subsets(
            self._sizes[: bisect_right(self._sizes, residual)],
            self._counts,
            largest,
            residual,
        )
        for total in subsets.totals_down_to(residual - max_waste):
            for subset in subsets.summing_to(total):
                self._fillings_left -= 1
                if not self._is_dominated(largest, subset, residual - total):
                    yield [largest, *subset]
                if self._fillings_left <= 0:
                    return

    def _is_dominated(self, largest: int, subset: Bin, waste: int) -> bool:
        """Check whether an excluded item could be added, or replace items in ``subset`` totalling at most its size."""
        exhausted_sizes = (
            size
            for size, n in Counter([largest, *subset]).items()
            if n == self._counts[size]
        )
        excluded_sizes = self._size_bits - sum(1 << size for size in exhausted_sizes)
        sums, multi_item_sums = 0, 0
        for size in subset:
            multi_item_sums |= sums << size
            sums |= multi_item_sums | 1 << size
        improving_sizes = (sums | 1) << 1 if waste else 0
        gain = 1
        while gain < waste:
            improving_sizes |= improving_sizes << min(gain, waste - gain)
            gain *= 2
        return bool(excluded_sizes & (multi_item_sums | improving_sizes))


class _Subsets:
    """Subset-sum search over the remaining items minus one of ``reserved_size``, pruned by reachable-sum bitsets."""

    def __init__(
        self,
        sizes: Sequence[int],
        counts: Counter[int],
        reserved_size: int,
        capacity: int,
    ):
        self._sizes = sizes
        self._counts = counts
        self._taken = reserved_size
        self._sums = [1]
        capacity_mask = (2 << capacity) - 1
        for size in sizes:
            sums = self._sums[-1]
            if sums >> size == capacity_mask >> size:
                break
            for _ in range(self._most(size, capacity)):
                sums |= sums << size & capacity_mask
            self._sums.append(sums)

    def totals_down_to(self, min_total: int) -> Iterator[int]:
        """Yield reachable subset sums of at least ``min_total`` in descending order."""
        sums = self._sums[-1]
        while sums and (total := sums.bit_length() - 1) >= min_total:
            yield total
            sums ^= 1 << total

    def summing_to(self, target: int, n_sizes: int | None = None) -> Iterator[Bin]:
        """Yield subsets that sum to ``target`` using the smallest ``n_sizes`` sizes, trying larger items first."""
        if not target:
            yield []
        for index in reversed(range(bisect_right(self._sizes, target, hi=n_sizes))):
            if not self._can_reach(target, index + 1):
                return
            size = self._sizes[index]
            for copies in range(self._most(size, target), 0, -1):
                if self._can_reach(remainder := target - copies * size, index):
                    yield from (
                        [size] * copies + subset
                        for subset in self.summing_to(remainder, index)
                    )

    def _most(self, size: int, capacity: int) -> int:
        return min(self._counts[size] - (size == self._taken), capacity // size)

    def _can_reach(self, target: int, n_sizes: int) -> bool:
        return bool(self._sums[min(n_sizes, len(self._sums) - 1)] >> target & 1)
