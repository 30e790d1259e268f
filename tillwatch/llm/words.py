"""Word tokenization and 64-bit hashing of words and shingles."""

import string
from collections.abc import Collection

import numpy as np
from xxhash import xxh3_64_intdigest

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_SEPARATORS = " ¡¿«»–—‘’“”„…"


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def split_normalized_words(text: bytes) -> list[bytes]:
    """Case-fold and split on whitespace and punctuation, so that quotes and capitalization don't affect matching."""
    normalized = text.decode(errors="replace").casefold()
    for separator in _TYPOGRAPHIC_SEPARATORS:
        normalized = normalized.replace(separator, " ")
    return normalized.encode().translate(_PUNCTUATION_TO_SPACE).split()


def hash_words(words: Collection[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` consecutive words. The result is empty if there are fewer words."""
    shingles = word_hashes
    for offset in range(1, width):
        shingles = shingles[:-1] * 0x9E3779B97F4A7C15 + word_hashes[offset:]
    return shingles
