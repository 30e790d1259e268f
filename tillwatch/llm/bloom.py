"""A log-frequency Bloom filter: approximate counts in about 12 bits per key (Talbot and Osborne, 2007).

A key with count c is inserted once for each level from 1 to 1 + floor(log2 c). A lookup probes successive levels
until the first miss. It never underestimates the level, and overestimates it by one with a probability of about 1%.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np

from tillwatch.llm.words import mix64

_BITS_PER_ENTRY, _HASHES = 10, 5
_MIN_BYTES = 1024


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a bit-packed filter from distinct uint64 keys and their positive counts, sized to fit the input."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(8 * max(_MIN_BYTES, int(levels.sum()) * _BITS_PER_ENTRY // 8), bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _bit_positions(keys, level, len(bits)):
            bits[positions] = True
    return np.packbits(bits, bitorder="little")


def probe_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the number of consecutive levels found for each key, or 0 if the key is not in the filter."""
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    for level in count(1):
        present = np.ones(len(active_indices), np.uint8)
        for positions in _bit_positions(keys[active_indices], level, 8 * len(bits)):
            present &= bits[positions >> 3] >> (positions & 7).astype(np.uint8)
        active_indices = active_indices[present.view(bool)]
        if not len(active_indices):
            return levels
        levels[active_indices] = level


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the midpoint of each level's count range."""
    return np.where(levels > 0, 0.75 * np.exp2(levels, dtype=float) - 0.5, 0)


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> Iterator[np.ndarray]:
    """Yield the keys' bit positions at ``level``, one array per hash function, using double hashing."""
    hashes = mix64(keys + (level * 0x9E3779B97F4A7C15) % 2**64)
    step = hashes << 32
    for _ in range(_HASHES):
        yield ((hashes >> 32) * num_bits >> 32).view(np.int64)
        hashes += step
