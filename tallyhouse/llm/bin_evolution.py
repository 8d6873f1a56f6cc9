"""One island of a grouping genetic algorithm for bin packing (after Falkenauer, 1996).

A packing is an array mapping each item to its bin. Genes are whole bins, so the operators move bins, not items.
"""

from bisect import bisect_left, insort
from operator import itemgetter

import numpy as np

_UNPLACED = -1
_INJECTED_BINS, _DISSOLVED_BINS = 6, 3
_COST = itemgetter(0)


class Island:
    """Evolves packings of items with the given ``sizes``. Results are deterministic for a given ``seed``."""

    def __init__(self, sizes: list[int], capacity: int, seed: list[int]):
        self._sizes = np.array(sizes)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def evolve(
        self, packings: list[list[int]], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Produce one child per generation and return the best ``population_size`` packings, best first.

        An undersized population is first filled using best-fit decreasing, so that the result is never worse than
        that baseline, and best fit with slightly perturbed item orders. Stops early once the bin count reaches its
        lower bound.
        """
        population = [np.array(packing, np.int32) for packing in packings]
        population += [
            self._founder(disturbed=index > 0)
            for index in range(len(population), population_size)
        ]
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population), key=_COST
        )[:population_size]
        lower_bound = bin_count_lower_bound(self._sizes, self._capacity)
        for _ in range(generations):
            (bin_count, _), _ = ranked[0]
            if bin_count == lower_bound:
                break
            recipient = self._random.integers(population_size, size=2).min()
            donor = self._random.integers(population_size)
            child = self.cross(ranked[recipient][1], ranked[donor][1])
            if (cost := self.cost(child)) not in map(_COST, ranked):
                insort(ranked, (cost, child), key=_COST)
                ranked.pop()
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favoring fewer bins, then uneven loads, as a nearly empty bin is easiest to eliminate."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled ``donor`` bins and remove the ``recipient`` bins that share their items.

        Mutation also removes a few underfilled bins. All unassigned items are then reinserted.
        """
        is_injected = np.isin(
            donor,
            self._draw((self._loads(donor) / self._capacity) ** 32, _INJECTED_BINS),
        )
        mutated_bins = self._draw(
            self._capacity - self._loads(recipient), _DISSOLVED_BINS
        )
        child = np.where(
            np.isin(recipient, np.append(recipient[is_injected], mutated_bins)),
            _UNPLACED,
            recipient,
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        self._trade(child)
        return self._best_fit(child, self._sizes)

    def _founder(self, disturbed: bool) -> np.ndarray:
        priorities = (
            self._sizes * self._random.uniform(0.9, 1.1, len(self._sizes))
            if disturbed
            else self._sizes
        )
        return self._best_fit(np.full(len(self._sizes), _UNPLACED), priorities)

    def _trade(self, packing: np.ndarray) -> None:
        """Swap unassigned items with smaller packed ones, which fills bins and leaves easier items to reinsert."""
        free_space = self._capacity - self._loads(packing)
        for item in self._displaced(packing, self._sizes):
            while True:
                size_delta = self._sizes[item] - self._sizes
                candidates = np.flatnonzero(
                    (size_delta > 0)
                    & (size_delta <= free_space[packing])
                    & (packing != _UNPLACED)
                )
                if not len(candidates):
                    break
                evicted_item = candidates[
                    (free_space[packing[candidates]] - size_delta[candidates]).argmin()
                ]
                free_space[packing[evicted_item]] -= size_delta[evicted_item]
                packing[item], packing[evicted_item] = packing[evicted_item], _UNPLACED
                item = evicted_item

    def _best_fit(self, packing: np.ndarray, priorities: np.ndarray) -> np.ndarray:
        """Put each unassigned item into its best-fitting bin, or a new one, then renumber the bins from 0."""
        loads = self._loads(packing)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[open_bin_ids]).tolist(), open_bin_ids.tolist())
        )
        next_bin_id = len(loads)
        items = self._displaced(packing, priorities)
        for item, size in zip(items.tolist(), self._sizes[items].tolist()):
            best_index = bisect_left(open_bins, (size, 0))
            if best_index == len(open_bins):
                open_bins.append((self._capacity, next_bin_id))
                next_bin_id += 1
            free_space, bin_id = open_bins.pop(best_index)
            packing[item] = bin_id
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
        return ((np.bincount(packing) > 0).cumsum() - 1).astype(np.int32)[packing]

    def _displaced(self, packing: np.ndarray, priorities: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == _UNPLACED)
        return items[np.argsort(-priorities[items], kind="stable")]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self._sizes)[1:].astype(np.int64)

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Sample 1 to ``max_bins`` bins with replacement, with probability proportional to ``weights``."""
        cum_weights = weights.cumsum()
        return np.searchsorted(
            cum_weights,
            self._random.uniform(
                0, cum_weights[-1], self._random.integers(max_bins) + 1
            ),
        )


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth L2 lower bound on the number of bins.

    Items over half the capacity each need their own bin. For every size k, the remaining items of size at least k
    must go either into those bins with at least k free space or into additional bins.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    small_sizes = np.arange(1, capacity // 2 + 1)
    complement_counts = np.where(
        2 * small_sizes < capacity, counts[capacity - small_sizes], 0
    )
    overflow = (
        ((counts[small_sizes] - complement_counts) * small_sizes)[::-1]
        .cumsum()
        .max(initial=0)
    )
    return int(counts[capacity // 2 + 1 :].sum() + -(-overflow // capacity))
