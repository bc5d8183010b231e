"""Binary fuse filters (Graf and Lemire, 2022): static membership filters, about 18 bits per key."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from shelfmark.llm.tasks import fmix64


@dataclass(frozen=True)
class FuseFilter:
    """A filter that matches a key if its cells in three consecutive segments XOR to its fingerprint.

    There are no false negatives, and the false positive rate is 1 in 65,536.
    """

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from unsigned 64-bit keys, which may contain duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper for the 3-wise variant (three cells per key).
        segment_length = 2 ** min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_cells = segment_length * max(math.ceil(capacity / segment_length), 3)
        for seed in itertools.count():
            fuse_filter = cls(seed, segment_length, np.zeros(num_cells, np.uint16))
            cell_indices, fingerprints = fuse_filter._locate(keys)
            layers = _peel(cell_indices, num_cells)
            if sum(len(key_indices) for key_indices, _ in layers) == len(keys):
                for key_indices, assigned_cells in reversed(layers):
                    fuse_filter.cells[assigned_cells] = fingerprints[
                        key_indices
                    ] ^ fuse_filter._combine(cell_indices[key_indices])
                return fuse_filter

    def contains(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = self._locate(keys)
        return self._combine(cell_indices) == fingerprints

    def _combine(self, cell_indices: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment_length = self.segment_length
        hashes = fmix64(keys + np.uint64(self.seed))
        first_segment = (hashes >> 16) % (len(self.cells) // segment_length - 2)
        offset_bits = fmix64(hashes)
        cell_indices = [
            (first_segment + i) * segment_length
            + (offset_bits >> 20 * i) % segment_length
            for i in range(3)
        ]
        return np.stack(cell_indices, axis=1).astype(np.int64), hashes.astype(np.uint16)


def _peel(
    cell_indices: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively peel keys with a singleton cell; return ``(key indices, cells)`` per layer."""
    degrees = np.bincount(cell_indices.ravel(), minlength=num_cells)
    key_index_sums = np.zeros(num_cells, np.int64)
    np.add.at(
        key_index_sums, cell_indices.ravel(), np.arange(len(cell_indices)).repeat(3)
    )
    layers = []
    singleton_cells = np.flatnonzero(degrees == 1)
    while len(singleton_cells):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        layers.append((key_indices, singleton_cells[first_indices]))
        affected_cells = cell_indices[key_indices].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, key_indices.repeat(3))
        singleton_cells = affected_cells[degrees[affected_cells] == 1]
    return layers
