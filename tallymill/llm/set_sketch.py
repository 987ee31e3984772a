"""SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

For each register, every set element is hashed to an exponentially distributed value. The register
stores the minimum, quantised to powers of ``BASE``, so it takes two bytes at any cardinality.
Sketches merge element-wise, and the fraction of equal registers in two sketches approximates the
Jaccard similarity of their sets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import substring, xxhash64

from tallymill.llm.batches import RaggedArray
from tallymill.llm.hashing import GOLDEN_RATIO_64, mix

# The paper's base and rate for 16-bit registers.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

_BISECTIONS = 12
_TINY = 1e-12


def sketch_sets(sets: RaggedArray, n_registers: int) -> np.ndarray:
    """Compute ``n_registers`` registers per row of 64-bit hashes. Empty sets get all zeros."""
    multipliers = (
        mix(np.arange(1, n_registers + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )
    elements = (sets.values >> np.uint64(32)).astype(np.uint32) | 1
    non_empty = sets.lengths > 0
    starts = sets.offsets[:-1][non_empty]
    hashes = np.empty_like(elements)
    minima = np.empty((n_registers, len(starts)), np.uint32)
    for multiplier, register_minima in zip(multipliers, minima):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=hashes), starts, out=register_minima
        )
    # The uniform-to-exponential transform is monotonic, so only the minima need transforming.
    exponential = -np.log1p(-minima.T.astype(np.float64) / 2**32) / RATE
    quantised = np.floor(1 - np.log(exponential) / np.log(BASE))
    registers = np.zeros((len(non_empty), n_registers), REGISTER)
    registers[non_empty] = np.clip(quantised, 0, np.iinfo(REGISTER).max)
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the registers for the union of two sets."""
    return np.maximum(left, right)


def band_key(registers: Column, band: Column, band_width: int) -> Column:
    """Hash one band of ``band_width`` registers from the binary ``registers`` column."""
    band_bytes = band_width * REGISTER.itemsize
    return xxhash64(band, substring(registers, band * band_bytes + 1, band_bytes))


class RegisterComparison(NamedTuple):
    """Counts of left registers above, below and equal to the right, per pair of non-empty sets.

    ``left_share`` is the left set's size divided by the sum of both sizes. Counting differences in
    each direction gives a better similarity estimate than counting equal registers alone.
    """

    above: np.ndarray
    below: np.ndarray
    equal: np.ndarray
    left_share: np.ndarray

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of these counts at a given similarity, up to a constant."""
        left, right = self.left_share, 1 - self.left_share
        exclusive_shares = np.maximum(
            [left - right * jaccard, right - left * jaccard], _TINY
        )
        p_above, p_below = -np.log1p(-exclusive_shares * (BASE - 1) / BASE) / np.log(
            BASE
        )
        p_equal = np.maximum(1 - p_above - p_below, _TINY)
        return (
            self.above * np.log(p_above)
            + self.below * np.log(p_below)
            + self.equal * np.log(p_equal)
        )

    def estimate(self) -> np.ndarray:
        """Estimate Jaccard similarity, maximising the concave log-likelihood by bisection."""
        min_share = np.minimum(self.left_share, 1 - self.left_share)
        low = np.zeros(len(min_share))
        step = min_share / (1 - min_share)
        for _ in range(_BISECTIONS):
            step = step / 2
            is_increasing = self.log_likelihood(
                low + step * 1.001
            ) > self.log_likelihood(low + step)
            low += step * is_increasing
        return low + step / 2

    def may_reach(self, threshold: float, z_score: float) -> np.ndarray:
        """Return False where a likelihood-ratio test at ``z_score`` rules out reaching ``threshold``."""
        estimate = self.estimate()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (2 * log_ratio <= z_score**2)
