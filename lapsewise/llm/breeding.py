"""Per-island evolution for an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to its bin. Genes are whole bins rather than individual items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1
MAX_INJECTED_BINS = 8
MAX_EMPTIED_BINS = 6


@dataclass(frozen=True)
class Island:
    """Evolves a population of packings. Item ``lengths`` must be sorted in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing, with increasing noise in the sort order."""
        empty_packing = np.full(len(self.lengths), UNASSIGNED)
        noisy_lengths = (
            self.random.normal(self.lengths, self.capacity * i / population_size / 8)
            for i in range(population_size)
        )
        return [
            self.best_fit(empty_packing, np.argsort(-sort_keys, kind="stable"))
            for sort_keys in noisy_lengths
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the best ``population_size`` packings, lowest cost first.

        Each child replaces a packing of equal cost if there is one; otherwise the worst packing is dropped.
        """
        population = {
            self.cost(packing): packing
            for packing in sorted(packings, key=np.ndarray.tobytes)
        }
        for _ in range(n_children):
            costs = sorted(population)[:population_size]
            candidate_a, candidate_b, donor_idx = self.random.integers(
                len(costs), size=3
            )
            child = self.cross(
                population[costs[min(candidate_a, candidate_b)]],
                population[costs[donor_idx]],
            )
            population = {cost: population[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favouring fewer bins, then uneven loads, since a near-empty bin is easier to eliminate."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load of each bin, in tokens."""
        return np.bincount(packing - UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting random donor bins that are fuller than their items' bins in the recipient.

        Recipient bins containing an injected item are emptied. As a mutation step, a few underfilled bins are
        emptied too. Displaced items are reinserted using best fit.
        """
        recipient_loads = self.fills(recipient)
        fuller_bins = np.flatnonzero(
            np.bincount(donor, self.fills(donor)[donor] - recipient_loads[recipient])
            > 0
        )
        is_injected = _in_bins_mask(donor, self._some(fuller_bins, MAX_INJECTED_BINS))
        underfilled_bins = self._some(
            np.flatnonzero(recipient_loads < self.capacity), MAX_EMPTIED_BINS
        )
        is_evicted = _in_bins_mask(
            recipient,
            np.concatenate(
                [recipient[is_injected], underfilled_bins, [recipient_loads.argmin()]]
            ),
        )
        child = np.where(
            is_injected,
            donor + len(recipient_loads),
            np.where(is_evicted, UNASSIGNED, recipient),
        )
        displaced = np.flatnonzero(child == UNASSIGNED)
        return self.best_fit(
            child,
            (
                displaced
                if self.random.random() < 0.5
                else self.random.permutation(displaced)
            ),
        )

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Place each of the unassigned ``items``, in order, in the fullest bin it fits, opening a new bin if needed."""
        loads, n = self.fills(packing), len(packing)
        packing = np.append(np.cumsum(loads > 0) - 1, UNASSIGNED)[packing]
        loads = loads[loads > 0]
        open_bins = np.flatnonzero(
            loads + self.lengths[items].min(initial=self.capacity) <= self.capacity
        )
        bins_by_free_space = np.sort(
            (self.capacity - loads[open_bins]) * n + open_bins
        ).tolist()
        n_bins = len(loads)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            idx = bisect_left(bins_by_free_space, length * n)
            if idx < len(bins_by_free_space):
                free_space, bin_id = divmod(bins_by_free_space.pop(idx), n)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            insort(bins_by_free_space, (free_space - length) * n + bin_id)
        return packing

    def _some(self, bins: np.ndarray, max_samples: int) -> np.ndarray:
        return (
            bins[
                self.random.integers(
                    len(bins), size=self.random.integers(max_samples) + 1
                )
            ]
            if len(bins)
            else bins
        )


def _in_bins_mask(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    is_selected = np.zeros(len(packing), bool)
    is_selected[bins] = True
    return is_selected[packing]
