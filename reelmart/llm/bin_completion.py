"""Bin packing for a single shard of item sizes, using the bin completion algorithm.

Based on Korf, "An improved algorithm for optimal bin packing" (2003). The branch-and-bound search
fills one bin at a time, starting with the largest remaining item, and tries only undominated
completions. A branch is pruned once its unavoidable waste rules out beating the best solution so
far, which is initialized by best-fit decreasing. Items of equal size are interchangeable, so only
their counts are tracked.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << residual - size
    return [tuple(items) for items in bins]


class _ItemInventory:
    """Remaining items, stored as a count per size and a bitset of the available sizes."""

    def __init__(self, sizes: Sequence[int], capacity: int):
        self.capacity = capacity
        self.counts = np.bincount(sizes, minlength=capacity + 1)
        self.sizes = sum(1 << size for size in set(sizes))

    def change(self, items: Bin, delta: int) -> None:
        for size in items:
            self.counts[size] += delta
            self.sizes = (
                self.sizes | 1 << size if self.counts[size] else self.sizes ^ 1 << size
            )

    def largest(self, max_size: int) -> int:
        """Return the largest available size that is at most ``max_size``, or 0 if none exists."""
        return (self.sizes & (2 << max_size) - 1 | 1).bit_length() - 1

    def least_waste(self) -> int:
        """Return a lower bound on wasted space.

        This is the residual capacity, in bins holding an item over half the bin size, that smaller
        items could not fill even if they could be split.
        """
        residuals = np.arange((self.capacity + 1) // 2)
        unfilled = residuals * (
            self.counts[: -len(residuals) - 1 : -1] - self.counts[: len(residuals)]
        )
        return int(unfilled.cumsum().max())

    def improves(self, completion: Bin, slack: int) -> bool:
        """Return whether ``completion`` is dominated.

        It is dominated if an available item could be added to it, or could replace a subset of its
        items without reducing the total size.
        """
        subset_sums, multi_item_sums = 0, 0
        for size in completion:
            multi_item_sums |= subset_sums << size
            subset_sums |= subset_sums << size | 1 << size
        larger_sizes = (subset_sums | 1) << 1 if slack else 0
        width = 1
        while width < slack:
            larger_sizes |= larger_sizes << min(width, slack - width)
            width *= 2
        return bool(self.sizes & (larger_sizes | multi_item_sums))


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity = capacity
        self.total = sum(sizes)
        self.steps = steps
        self.stock = _ItemInventory(sizes, capacity)
        self.best = best_fit_decreasing(sizes, capacity)

    def _allowed_waste(self) -> int:
        return (len(self.best) - 1) * self.capacity - self.total

    def _sums_to(self, target: int, max_size: int) -> Iterator[Bin]:
        """Yield the subsets of items that sum to ``target``, larger items first.

        A yielded subset stays removed from the inventory while the generator is suspended on it.
        """
        inventory, selected = self.stock, []
        while self.steps > 0:
            self.steps -= 1
            if not target:
                yield tuple(selected)
            if size := inventory.largest(min(max_size, target)):
                inventory.change((size,), -1)
                selected.append(size)
                target, max_size = target - size, size
            elif selected:
                size = selected.pop()
                inventory.change((size,), 1)
                target, max_size = target + size, size - 1
            else:
                return

    def _reachable(self, residual: int) -> int:
        """Return a bitset of the remaining items' subset sums, up to ``residual``."""
        subset_sums, size = 1, residual + 1
        while size := self.stock.largest(size - 1):
            for _ in range(min(self.stock.counts[size], residual // size)):
                subset_sums |= subset_sums << size & (2 << residual) - 1
        return subset_sums

    def _completions(self, waste: int) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, fullest first, within the waste bound."""
        inventory = self.stock
        largest = inventory.largest(self.capacity)
        residual = self.capacity - largest
        min_waste = inventory.least_waste()
        inventory.change((largest,), -1)
        largest_fit = inventory.largest(residual)
        # The largest item that fits dominates any subset with a smaller sum.
        subset_sums = (
            1 << residual if largest_fit == residual else self._reachable(residual)
        )
        while (target := subset_sums.bit_length() - 1) >= largest_fit:
            subset_sums ^= 1 << target
            if waste + max(min_waste, residual - target) > self._allowed_waste():
                break
            if target == largest_fit:
                completion = (target,) if target else ()
                inventory.change(completion, -1)
                if not inventory.improves(completion, residual - target):
                    yield largest, *completion
                inventory.change(completion, 1)
                continue
            for completion in self._sums_to(target, target):
                if not inventory.improves(completion, residual - target):
                    yield largest, *completion
        inventory.change((largest,), 1)

    def run(self) -> list[Bin]:
        bins, stack = [], [(self._completions(0), 0)]
        while stack and self.steps > 0:
            self.steps -= 1
            completions, waste = stack[-1]
            del bins[len(stack) - 1 :]
            if not (next_bin := next(completions, None)):
                stack.pop()
                continue
            bins.append(next_bin)
            waste += self.capacity - sum(next_bin)
            if self.stock.sizes:
                stack.append((self._completions(waste), waste))
            elif len(bins) < len(self.best):
                self.best = list(bins)
        return self.best


def pack_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity``, optimally unless the step budget is exhausted.

    The result is deterministic and never uses more bins than best-fit decreasing.
    """
    if sizes and not 1 <= min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"sizes must be from 1 to {capacity}")
    return _BinCompletionSearch(sizes, capacity, steps).run() if sizes else []
