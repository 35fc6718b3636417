"""Improved consistent weighted sampling (Ioffe, 2010) and weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from larder.llm.kernels.batches import sizes_to_offsets, segment_sums
from larder.llm.kernels.terms import splitmix64

# Number of elements processed at a time, which bounds memory regardless of set size.
_CHUNK_SIZE = 256

# Two uniform draws for each of the gamma variates r and c, and one for the offset beta.
_DRAWS_PER_SAMPLE = 5


def compute_weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a signature of ``n_samples`` hashes for a set of 64-bit elements with positive weights.

    Two sets collide on a sample with probability equal to their weighted Jaccard similarity. Random
    variates are hashes of element and sample index, so all sets share them without a lookup table.
    """
    multipliers = (
        splitmix64(np.arange(_DRAWS_PER_SAMPLE * n_samples, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    multipliers = multipliers.reshape(_DRAWS_PER_SAMPLE, n_samples, 1)
    salts = splitmix64(np.arange(_DRAWS_PER_SAMPLE, dtype=np.uint64)).reshape(
        _DRAWS_PER_SAMPLE, 1, 1
    )
    sample_idx = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(elements), _CHUNK_SIZE):
        chunk = elements[start : start + _CHUNK_SIZE]
        uniform = _to_open_unit_interval(
            splitmix64(chunk ^ salts).astype(np.uint32) * multipliers
        )
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        level = np.floor(
            np.log(weights[start : start + _CHUNK_SIZE], dtype=np.float32) / r + beta
        )
        log_a = np.log(c) - r * (level - beta + 1)

        min_idx = log_a.argmin(axis=1)
        hashes = splitmix64(
            chunk[min_idx] + level[sample_idx, min_idx].astype(np.int64).view(np.uint64)
        )
        signature = np.where(log_a[sample_idx, min_idx] < min_log_a, hashes, signature)
        min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
    return signature


def hash_bands(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit hash per LSH band, salted by position so that bands hash differently."""
    salted = splitmix64(signature + np.arange(len(signature), dtype=np.uint64))
    return salted.reshape(n_bands, -1).sum(axis=1).view(np.int64)


class WeightedSet(NamedTuple):
    """Sorted ``elements`` and their ``weights``; ``total`` also includes elements unique to this set."""

    elements: np.ndarray
    weights: np.ndarray
    total: float

    def similarity(self, other: WeightedSet) -> float:
        """Return the weighted Jaccard similarity: sum of minimum weights / sum of maximum weights."""
        intersection = np.minimum(self.weights, other.weights_of(self.elements)).sum(
            dtype=np.float64
        )
        return intersection / (self.total + other.total - intersection)

    def weights_of(self, elements: np.ndarray) -> np.ndarray:
        """Look up the weight of each element, or 0 if it is not in this set."""
        indices = np.searchsorted(self.elements, elements).clip(
            max=len(self.elements) - 1
        )
        return self.weights[indices] * (self.elements[indices] == elements)


class WeightedSetIndex:
    """An index of weighted sets for vectorized one-to-many comparison."""

    def __init__(self, sets: Sequence[WeightedSet]):
        elements, weights, totals = zip(*sets)
        self._elements, self._places = np.unique(
            np.concatenate(elements), return_inverse=True
        )
        self._weights = np.concatenate(weights, dtype=np.float64)
        self._totals = np.array(totals)
        self._offsets = sizes_to_offsets(np.fromiter(map(len, elements), np.int64))

    def similarities(self, query: WeightedSet) -> np.ndarray:
        """Return the weighted Jaccard similarity of each indexed set to ``query``."""
        min_weights = np.minimum(
            self._weights, query.weights_of(self._elements)[self._places]
        )
        intersection = segment_sums(min_weights, self._offsets)
        return intersection / (self._totals + query.total - intersection)


def _to_open_unit_interval(bits: np.ndarray) -> np.ndarray:
    """Random 32-bit words as floats strictly between 0 and 1."""
    return ((bits >> np.uint32(8)) | 1).view(np.int32).astype(np.float32) * np.float32(
        2.0**-24
    )
