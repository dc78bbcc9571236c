"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), for one island of an island model.

A packing is an array that maps each item to its bin. Genes are whole bins rather than individual items.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_BINS_PER_MUTATION = 16


class Island:
    """Evolves a population of packings for items with the given ``sizes``, sorted in ascending order."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.sizes = sizes
        self.capacity = capacity
        self.random = rng

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and variants with a perturbed item order."""
        empty_packing = np.full(len(self.sizes), _UNASSIGNED)
        items = np.arange(len(self.sizes))
        population = [self._best_fit(empty_packing, items[::-1])]
        while (
            len(population) < count
            and self.fitness(population[0])[0] < -self.fewest_bins()
        ):
            jittered_sizes = self.sizes * self.random.uniform(0.98, 1.02, len(items))
            population.append(
                self._best_fit(empty_packing, np.argsort(-jittered_sizes))
            )
        return population

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the fittest packings, best first. Stops early at a proven optimum."""
        population, lower_bound = {
            self.fitness(packing): packing for packing in packings
        }, self.fewest_bins()
        for _ in range(num_offspring):
            ranked = sorted(population, reverse=True)[:population_size]
            if ranked[0][0] == -lower_bound:
                break
            population = {fitness: population[fitness] for fitness in ranked}
            receiver, donor = np.sort(self.random.integers(len(ranked), size=2))
            child = self.mutate(
                self.crossover(population[ranked[receiver]], population[ranked[donor]])
            )
            population[self.fitness(child)] = child
        return [
            population[fitness]
            for fitness in sorted(population, reverse=True)[:population_size]
        ]

    def fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing by fewest bins, then by highest sum of squared loads, which consolidates free space."""
        loads = self._fills(packing)
        return -len(loads), int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
        prefix_sums = np.append(0, np.cumsum(self.sizes))
        thresholds = np.arange(self.capacity // 2 + 1)
        medium_start = np.searchsorted(self.sizes, thresholds)
        large_start = np.searchsorted(
            self.sizes, self.capacity - thresholds, side="right"
        )
        volume_bounds = (
            len(self.sizes)
            - large_start
            - (prefix_sums[medium_start] - prefix_sums[large_start]) // self.capacity
        )
        return max(
            int(volume_bounds.max()), int((2 * self.sizes > self.capacity).sum())
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject whole ``donor`` bins that are fuller than the ``receiver`` bins holding the same items.

        Those receiver bins would now contain duplicates, so they are removed and their other items reinserted.
        """
        gain = np.bincount(
            donor, self._fills(donor)[donor] - self._fills(receiver)[receiver]
        )
        is_injected = np.isin(
            donor, self.random.permutation(np.flatnonzero(gain > 0))[: self._some()]
        )
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._repaired(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a random sample of bins, weighted by free space, and reinsert their items."""
        free_space = self.capacity - self._fills(packing)
        open_bins = np.flatnonzero(free_space)
        sampling_keys = free_space[open_bins] / self.random.exponential(
            size=len(open_bins)
        )
        sampled_bins = open_bins[np.argsort(-sampling_keys)[: 1 + self._some()]]
        return self._repaired(
            np.where(np.isin(packing, sampled_bins), _UNASSIGNED, packing)
        )

    def _repaired(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with a smaller one where it fits most tightly, then best-fit the remainder."""
        packing = self._renumbered(packing)
        free_space = self.capacity - self._fills(packing)
        candidates = np.flatnonzero(packing != _UNASSIGNED)
        candidates = candidates[free_space[packing[candidates]] > 0]
        bins = packing[candidates]
        sizes = self.sizes[candidates]
        for item in self.random.permutation(np.flatnonzero(packing == _UNASSIGNED)):
            size_delta = self.sizes[item] - sizes
            if len(
                feasible := np.flatnonzero(
                    (size_delta > 0) & (size_delta <= free_space[bins])
                )
            ):
                best = feasible[
                    np.argmin(free_space[bins[feasible]] - size_delta[feasible])
                ]
                free_space[bins[best]] -= size_delta[best]
                packing[item], packing[candidates[best]] = bins[best], _UNASSIGNED
                candidates[best], sizes[best] = item, self.sizes[item]
        return self._best_fit(packing, np.flatnonzero(packing == _UNASSIGNED)[::-1])

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign ``items`` in order, each to the fullest bin it fits in, opening a new bin if there is none."""
        free_space = self.capacity - self._fills(packing)
        usable_bins = np.flatnonzero(
            free_space >= self.sizes[items].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        bin_count = len(free_space)
        assignments = []
        for size in self.sizes[items].tolist():
            if (index := bisect_left(open_bins, (size, 0))) < len(open_bins):
                remaining, target_bin = open_bins.pop(index)
            else:
                remaining = self.capacity
                target_bin = bin_count
                bin_count = bin_count + 1
            if remaining > size:
                insort(open_bins, (remaining - size, target_bin))
            assignments.append(target_bin)
        packing = packing.copy()
        packing[items] = assignments
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self.sizes)[1:].astype(np.int64)

    def _renumbered(self, packing: np.ndarray) -> np.ndarray:
        return np.append(np.cumsum(self._fills(packing) > 0) - 1, _UNASSIGNED)[packing]

    def _some(self) -> int:
        return int(self.random.integers(_BINS_PER_MUTATION)) + 1
