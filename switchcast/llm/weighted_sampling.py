"""Improved consistent weighted sampling (Ioffe, 2010) with LSH banding."""

from __future__ import annotations

import numpy as np

# Elements are processed in batches of this size to bound memory and fit in the CPU cache.
_SLAB_SIZE = 256


class WeightedSampler:
    """Weighted MinHash: two sets' samples collide with probability equal to their weighted Jaccard."""

    def __init__(self, bands: int, rows: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.bands, self.samples = bands, bands * rows
        self._masks = rng.integers(0, 2**32, (5, self.samples, 1), np.uint32)
        self._multipliers = rng.integers(0, 2**32, (5, self.samples, 1), np.uint32) | 1
        self._band_multipliers = rng.integers(0, 2**64, self.samples, np.uint64) | 1

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: one value per sample, encoding an element and its quantized weight.

        ``elements`` are 64-bit hashes, and ``weights`` are positive.
        """
        min_cost = np.full(self.samples, np.inf, np.float32)
        signature = np.zeros(self.samples, np.uint64)
        sample_indices = np.arange(self.samples)
        for start in range(0, len(elements), _SLAB_SIZE):
            batch = elements[start : start + _SLAB_SIZE]
            uniform = self._uniforms(batch)
            rate, scale = -np.log(uniform[0:2] * uniform[2:4])
            offset = uniform[4]
            step = np.floor(np.log(weights[start : start + _SLAB_SIZE]) / rate + offset)
            cost = np.log(scale) - rate * (step - offset + 1)
            min_indices = cost.argmin(axis=1)
            batch_min_cost = cost[sample_indices, min_indices]
            selected_steps = (
                step[sample_indices, min_indices].astype(np.int64).view(np.uint64)
            )
            signature = np.where(
                batch_min_cost < min_cost,
                batch[min_indices] + selected_steps,
                signature,
            )
            min_cost = np.minimum(batch_min_cost, min_cost)
        return signature

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key when all samples in the band match."""
        mixed = self.sample(elements, weights) * self._band_multipliers
        return mixed.reshape(self.bands, -1).sum(axis=1).view(np.int64)

    def _uniforms(self, elements: np.ndarray) -> np.ndarray:
        """Return five deterministic uniform values in the open interval (0, 1) per sample and element."""
        bits = (elements.astype(np.uint32) ^ self._masks) * self._multipliers
        bits >>= 9
        # Set the float32 exponent for [1, 2), and the lowest mantissa bit to exclude exactly 1.
        bits |= 0x3F800001
        return bits.view(np.float32) - 1
