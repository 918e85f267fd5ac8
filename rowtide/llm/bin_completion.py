"""Bin packing using the bin completion branch-and-bound algorithm.

Based on Korf, "An improved algorithm for optimal bin packing", 2003. Items of equal size are
interchangeable, so the search tracks counts per size and represents a bin as a tuple of sizes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack the items into the fewest bins found within ``max_steps`` search steps.

    Best-fit decreasing provides the initial incumbent, so the result is never worse than that
    heuristic. The result is optimal unless the step budget is exhausted.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    if len(incumbent) > min_bins:
        for incumbent in _BinCompletionSearch(sizes, capacity, max_steps).improvements(
            len(incumbent)
        ):
            if len(incumbent) == min_bins:
                break
    return incumbent


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residuals: list[int] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(residuals, size)
        if idx == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        target_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(target_bin)
    return list(map(tuple, bins))


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from total size plus waste forced by large items."""
    sorted_sizes = sorted(sizes)
    waste = carry = idx = 0
    for size in reversed(sorted_sizes):
        if 2 * size <= capacity:
            break
        residual = capacity - size
        while sorted_sizes[idx] <= residual:
            carry, idx = carry + sorted_sizes[idx], idx + 1
        waste = waste + max(0, residual - carry)
        carry = max(0, carry - residual)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search in which each level completes the bin of the largest remaining item."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._total = sum(sizes)
        self._counts = Counter(sizes)
        self._sizes = sorted(self._counts)
        self._steps_left = max_steps

    def improvements(self, upper_bound: int) -> Iterator[list[Bin]]:
        """Yield successively better packings, pruning branches with too much waste to improve.

        If the step budget is exhausted, best-fit decreasing completes the current branch so that
        its partial packing is not discarded.
        """
        waste_budget = (upper_bound - 1) * self._capacity - self._total
        packing: list[Bin] = []
        stack = [self._completions(waste_budget)]
        while stack and self._steps_left > 0:
            if len(packing) == len(stack):
                waste_budget += self._capacity - sum(packing[-1])
                self._put_back(packing.pop())
            completion = next(stack[-1], None)
            if completion is None or self._capacity - sum(completion) > waste_budget:
                stack.pop()
                continue
            self._take(completion)
            packing.append(completion)
            waste_budget -= self._capacity - sum(completion)
            if self._sizes:
                stack.append(self._completions(waste_budget))
            else:
                yield list(packing)
                waste_budget -= (upper_bound - len(packing)) * self._capacity
                upper_bound = len(packing)
        fallback_packing = packing + best_fit_decreasing(
            self._counts.elements(), self._capacity
        )
        if len(fallback_packing) < upper_bound:
            yield fallback_packing

    def _completions(self, waste_budget: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, by least waste, then fewest items."""
        largest = self._sizes[-1]
        residual = self._capacity - largest
        for waste in range(min(waste_budget, residual) + 1):
            for num_items in range((residual - waste) // self._sizes[0] + 1):
                for completion in self._fillings(
                    (largest,), residual - waste, num_items
                ):
                    if not self._is_dominated(completion, waste):
                        yield completion

    def _fillings(
        self, partial_bin: Bin, residual: int, num_items: int
    ) -> Iterator[Bin]:
        """Yield extensions of ``partial_bin`` by ``num_items`` items that sum to ``residual``.

        Items are added in descending order. The most balanced combinations come first, which
        reserves the small items that the search needs to complete the last bins.
        """
        stack = [(partial_bin, residual, num_items, 0)]
        while stack and self._steps_left > 0:
            self._steps_left -= 1
            partial_bin, residual, num_items, min_size = stack.pop()
            if not num_items:
                if not residual:
                    yield partial_bin
                continue
            idx = bisect_left(self._sizes, max(min_size, -(-residual // num_items)))
            max_size = min(partial_bin[-1], residual - (num_items - 1) * self._sizes[0])
            if idx < len(self._sizes) and (size := self._sizes[idx]) <= max_size:
                stack.append((partial_bin, residual, num_items, size + 1))
                if self._counts[size] > partial_bin.count(size):
                    stack.append(
                        ((*partial_bin, size), residual - size, num_items - 1, 0)
                    )

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an excluded item can be added, or replace a subset no larger than it."""
        item_sizes: set[int] = set()
        subset_sums: set[int] = set()
        for size in completion[1:]:
            subset_sums |= {size + other for other in item_sizes | subset_sums}
            item_sizes.add(size)
        self._steps_left -= len(subset_sums)
        swap_ranges = [(size + 1, size + waste) for size in (0, *item_sizes)]
        swap_ranges += [(total, total + waste) for total in subset_sums]
        return any(
            self._counts[size] > completion.count(size)
            for low, high in swap_ranges
            for size in self._sizes[
                bisect_left(self._sizes, low) : bisect_right(self._sizes, high)
            ]
        )

    def _take(self, sizes: Bin) -> None:
        for size in sizes:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self._sizes[bisect_left(self._sizes, size)]

    def _put_back(self, sizes: Bin) -> None:
        for size in sizes:
            if not self._counts[size]:
                insort(self._sizes, size)
            self._counts[size] += 1
