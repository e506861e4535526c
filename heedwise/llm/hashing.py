"""Vectorized hash functions for 64-bit integers and words."""

import hashlib

import numpy as np

from heedwise.llm.ragged import Ragged

# The SplitMix64 finalizer multipliers, and 2^64 divided by the golden ratio.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def derive_seeds(key: str, count: int) -> np.ndarray:
    """Derive ``count`` uint64 seeds from ``key``, deterministically across machines and library versions."""
    return np.frombuffer(hashlib.shake_256(key.encode()).digest(8 * count), "<u8")


def hash_words(words: Ragged) -> np.ndarray:
    """Return a 32-bit hash for each non-empty row of bytes.

    Uses tabulation hashing: sums one pseudorandom value per byte, looked up by the byte's value and position in the row.
    """
    positions = np.arange(len(words.values), dtype=np.uint16)
    positions -= words.bounds[:-1].astype(np.uint16).repeat(words.lengths)
    byte_hashes = derive_seeds("words", 1 << 15).view(np.uint32)[
        positions << 8 | words.values
    ]
    return np.add.reduceat(
        byte_hashes, words.bounds[:-1][words.lengths > 0], dtype=np.uint32
    )
