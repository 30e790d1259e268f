"""TLSH-style locality-sensitive hashing: similar texts get similar 35-byte digests (Oliver, Cheng and Chen, 2013).

Byte triplets from a sliding window are hashed into buckets and counted. The digest has a header with a checksum, the
length and the quartile ratios, followed by the quartile that each bucket's count falls in.
"""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillwatch.llm.batches import map_texts
from tillwatch.llm.corpus import to_utf8_bytes

# Texts this far apart are unrelated, so distances are capped at this value.
MAX_DISTANCE = 300

_BUCKET_BITS = 7
_BUCKETS = 1 << _BUCKET_BITS
_HEADER_BYTES = 3
_DIGEST_BYTES = _HEADER_BYTES + _BUCKETS // 4
# A triplet is a byte and any two of the four preceding bytes.
_LOOK_BACK = 4
_TRIPLETS = tuple(combinations(range(_LOOK_BACK), 2))
# Odd hash multipliers: one for each of a triplet's three bytes, and one to salt its offset pattern.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_CODE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
_SECTION_BYTES = 1 << 18
_OPPOSITE_QUARTILE_COST, _HEADER_STEP_COST = 6, 12


def digest(text: Column | str = "text") -> Column:
    """Compute the full text's digest as 70 hex digits. There is no minimum length, and null is treated as empty."""
    return map_texts(
        lambda texts: [_compute_digest(data).hex() for data in texts],
        "string",
        to_utf8_bytes(text),
    )


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DISTANCE``, or null if either is null."""

    @arrow_udf("bigint")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        null_mask = np.array(left_digests.is_null()) | np.array(right_digests.is_null())
        return pa.array(
            _compute_distances(
                _parse_digests(left_digests), _parse_digests(right_digests)
            ),
            mask=null_mask,
        )

    return compare(left, right)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Rescale ``digest_distance`` to a similarity from 0 (unrelated) to 1 (equal digests)."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE


def _compute_digest(data: bytes) -> bytes:
    counts = _bucket_counts(data)
    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4) << _CODE_SHIFTS
    q1, q2, q3 = quartiles.tolist()
    ratios = 15 * q1 // max(q3, 1) << 4 | 15 * q2 // max(q3, 1)
    header = bytes([zlib.crc32(data) & 0xFF, int(math.log(len(data) + 1, 1.3)), ratios])
    return header + codes.sum(axis=1, dtype=np.uint8).tobytes()


def _bucket_counts(data: bytes) -> np.ndarray:
    padded = np.frombuffer(bytes(_LOOK_BACK) + data, np.uint8)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(data), _SECTION_BYTES):
        first, second, third = (
            _MULTIPLIERS[:3, None] * padded[start : start + _SECTION_BYTES + _LOOK_BACK]
        )
        last = third[_LOOK_BACK:]
        for i, j in _TRIPLETS:
            last += _MULTIPLIERS[3]
            hashes = first[i : i + len(last)] + second[j : j + len(last)] + last
            counts += np.bincount(hashes >> (32 - _BUCKET_BITS), minlength=_BUCKETS)
    return counts


def _parse_digests(digests: pa.Array) -> np.ndarray:
    joined = "".join(digests.fill_null("00" * _DIGEST_BYTES).to_pylist())
    return (
        np.frombuffer(bytes.fromhex(joined), np.uint8)
        .reshape(len(digests), _DIGEST_BYTES)
        .astype(np.int16)
    )


def _compute_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    def unpack_codes(digests: np.ndarray) -> np.ndarray:
        return digests[:, _HEADER_BYTES:, None] >> _CODE_SHIFTS & 3

    def unpack_header(digests: np.ndarray) -> np.ndarray:
        return np.stack([digests[:, 1], digests[:, 2] >> 4, digests[:, 2] & 15], axis=1)

    quartile_diffs = np.abs(unpack_codes(left) - unpack_codes(right))
    header_diffs = np.abs(unpack_header(left) - unpack_header(right))
    body_distance = np.where(
        quartile_diffs == 3, _OPPOSITE_QUARTILE_COST, quartile_diffs
    ).sum(axis=(1, 2))
    # A difference of 1 in a header field may be due to rounding.
    header_distance = np.where(
        header_diffs > 1, (header_diffs - 1) * _HEADER_STEP_COST, header_diffs
    ).sum(axis=1)
    return np.minimum(
        body_distance + header_distance + (left[:, 0] != right[:, 0]), MAX_DISTANCE
    )
