"""Word shingling and SetSketch signatures (Ertl, "SetSketch", VLDB 2021).

Each register hashes every element to an exponentially distributed value and stores the minimum,
quantized to a power of `BASE`. The sketch of a union is the register-wise maximum, and the
probability that two sets collide in a register is at least their Jaccard similarity.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnhouse.llm.words import (
    TokenizedTexts,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    sorted_distinct,
)

# The paper's parameters for two-byte registers.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

BAND_REGISTERS = 5
# False negative rate for a pair exactly at the threshold, in LSH banding or in the likelihood test.
MISS_PROBABILITY = 1e-7

_LIKELIHOOD_GRID = np.linspace(0, 1, 101)


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the exact set of ASCII-lowercased `size`-word shingles; fewer words form just one."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(size, len(words))))))


def shingle_hashes(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's `shingle_set`."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never span two texts and a short text still fills one.
    pad_indices = np.repeat(words.offsets[1:], size - 1)
    padded = np.insert(hash_strings(words.distinct)[words.codes], pad_indices, 0)
    hashes = combine_hashes(padded, np.uint64(0))
    for shift in range(1, size):
        hashes = combine_hashes(hashes[:-1], padded[shift:])
    starts = lengths_to_offsets(words.lengths + size - 1)[:-1]
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    return [
        sorted_distinct(hashes[start : start + n]) for start, n in zip(starts, counts)
    ]


def required_bands(threshold: float) -> int:
    """Return the LSH band count that caps the miss rate at `threshold` to `MISS_PROBABILITY`."""
    band_miss_prob = max(1 - threshold**BAND_REGISTERS, MISS_PROBABILITY)
    return math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_prob))


def sketch(sets: list[np.ndarray], n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set has all-zero registers."""
    sizes = np.array([len(hashes) for hashes in sets])
    elements = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    seeds = combine_hashes(
        np.arange(n_registers + 1, dtype=np.uint64), np.uint64(1)
    ).astype(np.uint32)
    minima = np.empty((n_registers, len(starts)), np.uint32)
    values = np.empty_like(elements)
    for register, (mask, factor) in enumerate(pairwise(seeds)):
        np.multiply(np.bitwise_xor(elements, mask, out=values), factor | 1, out=values)
        np.minimum.reduceat(values, starts, out=minima[register])
    # Both transforms are monotonic, so they only need to be applied to the minima.
    exponential = -np.log1p(-(minima.T + 0.5) / 2**32) / RATE
    quantized = np.floor(1 - np.log(exponential) / math.log(BASE))
    registers = np.zeros((len(sets), n_registers), REGISTER)
    registers[sizes > 0] = np.clip(quantized, 0, np.iinfo(REGISTER).max)
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum likelihood estimator of Jaccard similarity for sketch pairs with known set sizes.

    Uses the counts of greater, smaller and equal registers, which are more informative than the
    count of equal registers alone.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> None:
        outcomes = (left > right, left < right, left == right)
        self._observed = [outcome.sum(axis=1, keepdims=True) for outcome in outcomes]
        self._share = (left_size / (left_size + right_size))[:, None]
        self._highest = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each pair's similarity."""
        grid = self._highest[:, None] * _LIKELIHOOD_GRID
        return (
            self._highest * _LIKELIHOOD_GRID[self._log_likelihood(grid).argmax(axis=1)]
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where the set sizes or a likelihood ratio test rule out `threshold`."""
        estimate = self.similarity()
        hypotheses = np.stack([estimate, np.maximum(estimate, threshold)], axis=1)
        max_loglik, constrained_loglik = self._log_likelihood(hypotheses).T
        passes_size_filter = self._highest >= threshold - 1e-9
        return passes_size_filter & (
            constrained_loglik - max_loglik >= math.log(MISS_PROBABILITY)
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def prob_greater(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 0
            )
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)

        p_greater = prob_greater(self._share)
        p_smaller = prob_greater(1 - self._share)
        probabilities = (p_greater, p_smaller, 1 - p_greater - p_smaller)
        return sum(
            n * np.log(np.maximum(p, 1e-12))
            for n, p in zip(self._observed, probabilities)
        )
