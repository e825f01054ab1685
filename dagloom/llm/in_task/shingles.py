"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dagloom.llm.in_task.arrays import (
    sizes_to_offsets,
    distinct,
    mix64,
    random_bits,
    offsets_to_row_indices,
)
from dagloom.llm.in_task.words import hash_words

_COLUMN_BATCH_SIZE = 4096
# Floating-point tolerances, so that a pair exactly at the threshold is still linked.
_BOUND_SLACK, _EXACT_SLACK = 1e-3, 1e-9


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle ``hashes`` and their relative frequencies (``shares``), delimited by ``bounds``."""

    hashes: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array, size: int) -> Shingles:
        """Build shingles of ``size`` words. A shorter text yields one shingle, and a text without words yields none."""
        words, offsets = hash_words(texts)
        text_indices = offsets_to_row_indices(offsets)
        remaining = offsets[1:][text_indices] - np.arange(len(words))
        hashes = np.zeros(len(words), np.uint64)
        for shift in range(size):
            hashes = mix64(hashes + np.roll(words, -shift) * (remaining > shift))
        is_start = (remaining >= size) | (remaining == np.diff(offsets)[text_indices])
        hashes = hashes[is_start]
        text_indices = text_indices[is_start]
        _, shingle_indices = distinct(hashes + text_indices.astype(np.uint64))
        counts = np.bincount(shingle_indices)
        positions = np.empty(len(counts), np.int64)
        positions[shingle_indices] = np.arange(len(shingle_indices))
        weights = counts / np.bincount(text_indices)[text_indices[positions]]
        return Shingles(
            hashes[positions],
            weights,
            sizes_to_offsets(
                np.bincount(text_indices[positions], minlength=len(texts))
            ),
        )

    def signatures(self, n_registers: int) -> np.ndarray:
        """Return one signature per text: the first shingle to arrive at each register, or zeros if it has none.

        Each shingle generates arrivals at random registers as a Poisson process, with its relative frequency
        as the rate and its hash as the only seed. The probability that two texts match in a register then
        equals their probability Jaccard similarity. Sampling stops for a shingle once its arrival time exceeds
        that of every register of its text, so most shingles of a long text need only one draw.
        """
        min_times = np.full((len(self.bounds) - 1) * n_registers, np.inf)
        registers = np.zeros(len(min_times), np.uint64)
        seeds = self.hashes
        rates = self.shares
        text_indices = offsets_to_row_indices(self.bounds)
        elapsed, n_drawn = np.zeros(len(seeds)), 0
        while len(seeds):
            n_draws = 1 + n_drawn // 3
            bits = random_bits(seeds, n_drawn, n_draws)
            intervals = -np.log(
                ((bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)
            )
            unscaled_times = elapsed[:, None] + (
                intervals.cumsum(axis=1) if n_draws > 1 else intervals
            )
            times = (unscaled_times / rates[:, None]).ravel()
            slots = ((bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24) + (
                text_indices * n_registers
            )[:, None]
            slots = slots.ravel()
            np.minimum.at(min_times, slots, times)
            min_indices = np.flatnonzero(min_times[slots] == times)
            registers[slots[min_indices]] = seeds[min_indices // n_draws]
            stop_times = min_times.reshape(-1, n_registers).max(axis=1)
            active = np.flatnonzero(
                times[n_draws - 1 :: n_draws] < stop_times[text_indices]
            )
            seeds = seeds[active]
            rates = rates[active]
            text_indices = text_indices[active]
            elapsed = unscaled_times[active, -1]
            n_drawn += n_draws
        return registers.reshape(-1, n_registers)

    def similarity(self, i: int, j: int) -> float:
        """Return two texts' probability Jaccard (Moulton and Jiang, 2018), or plain Jaccard if no shingle repeats."""
        left, right = (slice(*self.bounds[row : row + 2]) for row in (i, j))
        _, left_indices, right_indices = np.intersect1d(
            self.hashes[left], self.hashes[right], True, return_indices=True
        )
        p = self.shares[left][left_indices]
        q = self.shares[right][right_indices]
        order = np.argsort(p / q)
        p, q = p[order], q[order]
        # Relative to a shared shingle, those with a larger p / q ratio have more weight in p, and the rest in q.
        p_mass = 1 - np.cumsum(p)
        q_mass = 1 - q.sum() + np.cumsum(q)
        return float(np.sum(1 / (p_mass / p + q_mass / q)))

    def connect(self, labels: np.ndarray, threshold: float) -> np.ndarray:
        """Give each connected component of similar texts its minimum label. Equal ``labels`` are already connected."""
        labels = labels.copy()
        is_candidate = np.triu(self._upper_bounds() >= threshold - _BOUND_SLACK, 1)
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])):
                low, high = sorted((labels[i], labels[j]))
                if low != high and self.similarity(i, j) >= threshold - _EXACT_SLACK:
                    labels[labels == high] = low
        return labels

    def _upper_bounds(self) -> np.ndarray:
        """Bound pairwise similarity by PQ / (P + Q - PQ), where P and Q are the shared shingles' mass in each text."""
        n_texts = len(self.bounds) - 1
        _, shingle_indices = distinct(self.hashes)
        is_shared = np.bincount(shingle_indices) > 1
        columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[shingle_indices]
        text_indices = offsets_to_row_indices(self.bounds)
        n_columns = is_shared.sum()
        overlap = np.zeros((n_texts, n_texts))
        for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
            batch = np.flatnonzero(
                (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
            )
            weights = np.zeros(
                (n_texts, min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
            )
            weights[text_indices[batch], columns[batch] - start] = self.shares[batch]
            overlap += weights @ np.sign(weights).T
        product = overlap * overlap.T
        return product / np.maximum(overlap + overlap.T - product, 1e-30)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one row per signature with a hash key for each LSH band of its registers."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for registers in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys + registers)
    return keys.view(np.int64)
