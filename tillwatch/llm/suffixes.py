"""Task-local suffix operations on byte strings: initial q-gram bucketing and bucket-pointer refinement."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from tillwatch.llm.words import mix64

WORD_BYTES = 8
# A q-gram's position is packed into the low bits below its hash, so that the minimum also yields its position.
_POSITION_BITS = 24


def cut_by_anchor(
    passages: list[bytes], depth: int, gram: int, reach: int
) -> pa.ListArray:
    """Split each passage (at least ``depth`` bytes long) into overlapping chunks whose suffixes share an anchor.

    A suffix's anchor is the hash of a q-gram of ``depth - reach + 1`` bytes that starts within its first ``reach``
    bytes, at a multiple of ``reach`` before the minimizer (the ``gram`` bytes with the smallest hash). Suffixes with
    the same first ``depth`` bytes therefore share an anchor, as do up to ``reach`` adjacent suffixes.

    Each chunk has an ``anchor``, ``offset`` and ``length``. ``recurs`` is set if its suffixes are anchored at more
    than one position; only then can the chunk contain an internal repeat.
    """
    data, boundaries, remaining = _concatenate(passages)
    suffixes = np.arange(len(data) - depth + 1)
    hashes = _hash_qgrams(data, gram)
    packed = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    minimizer_positions = (
        _extend_by_doubling(packed, 1, depth - gram + 1, np.minimum)[
            : len(suffixes)
        ].view(np.int64)
        & (1 << _POSITION_BITS) - 1
    )
    anchor_positions = suffixes + (minimizer_positions - suffixes) % reach
    anchors = _extend_by_doubling(hashes, gram, depth - reach + 1, _hash_pair)[
        anchor_positions
    ]

    run_starts, run_ends = _find_runs(
        remaining[: len(suffixes)] >= depth, continues=anchors[1:] == anchors[:-1]
    )
    passage_ids = np.searchsorted(boundaries, run_starts, side="right") - 1
    anchors = anchors[run_starts]
    position_changes = np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1])
    recurs = np.searchsorted(position_changes, run_starts) < np.searchsorted(
        position_changes, run_ends
    )

    offsets = (run_starts - boundaries[passage_ids]).astype(np.int32)
    lengths = (run_ends - run_starts + depth).astype(np.int32)
    fields = {
        "anchor": anchors.view(np.int64),
        "offset": offsets,
        "length": lengths,
        "recurs": recurs,
    }
    chunks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(chunks, np.bincount(passage_ids, minlength=len(passages)))


def split_by_divergence(
    passages: list[bytes], pivots: list[bytes], depth: int, gram: int
) -> pa.ListArray:
    """Split each passage into overlapping chunks whose suffixes diverge from the passage's pivot in the same way.

    A suffix's ``departure`` is the hash of its first pair of adjacent q-grams of which exactly one occurs in the
    pivot, or 0 if there is no such pair within ``depth`` bytes. Suffixes with the same first ``depth`` bytes and the
    same pivot therefore have the same ``departure``.
    """
    data, boundaries, remaining = _concatenate(passages)
    suffixes = np.arange(len(data) - depth + 1)
    hashes = _hash_qgrams(data, gram)
    in_pivot = _match_pivot_grams(hashes, boundaries, pivots, gram)
    transitions = np.flatnonzero(in_pivot[1:] != in_pivot[:-1])
    next_transition = np.searchsorted(transitions, suffixes)
    within_depth = next_transition < np.searchsorted(
        transitions, suffixes + depth - gram
    )
    divergence_keys = np.append(
        _hash_pair(hashes[transitions], hashes[transitions + 1]), np.uint64(0)
    )[np.where(within_depth, next_transition, -1)]

    run_starts, run_ends = _find_runs(
        remaining[: len(suffixes)] >= depth,
        continues=divergence_keys[1:] == divergence_keys[:-1],
    )
    passage_ids = np.searchsorted(boundaries, run_starts, side="right") - 1
    offsets = (run_starts - boundaries[passage_ids]).astype(np.int32)
    lengths = (run_ends - run_starts + depth).astype(np.int32)
    fields = {
        "departure": divergence_keys[run_starts].view(np.int64),
        "offset": offsets,
        "length": lengths,
    }
    chunks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(chunks, np.bincount(passage_ids, minlength=len(passages)))


def find_first_occurrences(
    chunks: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the first occurrence of each ``depth``-byte substring, as runs of (chunk index, start offset, count)."""
    data, boundaries, remaining = _concatenate(chunks)
    suffixes = np.flatnonzero(remaining >= depth)
    earliest = np.full(len(data), len(data))
    np.minimum.at(
        earliest, compute_bucket_pointers(data, remaining, depth)[suffixes], suffixes
    )
    is_first = np.zeros(len(data) + 1, bool)
    is_first[earliest] = True
    run_starts, run_ends = _find_runs(is_first[:-1])
    chunk_ids = np.searchsorted(boundaries, run_starts, side="right") - 1
    return chunk_ids, run_starts - boundaries[chunk_ids], run_ends - run_starts + 1


def compute_bucket_pointers(
    data: bytes, remaining: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes using bucket-pointer refinement (Schürmann and Stoye, 2007).

    The result maps each suffix to the start of its bucket in the suffix array. It is valid for suffixes with at least
    ``depth`` bytes ``remaining`` in their string. Suffixes are initially bucketed by their first eight bytes.
    Each bucket with multiple suffixes is then sorted by the pointers of the suffixes at a later offset. Those
    pointers were already refined by the previous pass, so each pass doubles the sorted depth.
    """
    pointers = np.zeros(len(data), np.int64)
    words = _pack_words(data)
    tied = np.flatnonzero(remaining >= WORD_BYTES)
    tied = _refine_pointers(pointers, tied, words[tied])
    sorted_depth = WORD_BYTES
    while sorted_depth < depth and len(tied):
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        tied = tied[remaining[tied] >= sorted_depth]
        tied = _refine_pointers(
            pointers, tied, pointers[tied] << 32 | pointers[tied + offset]
        )
    return pointers


def _refine_pointers(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by sort key, update ``pointers`` in place, and return the suffixes that are still tied."""
    order = np.argsort(keys)
    suffixes, buckets = suffixes[order], pointers[suffixes[order]]
    starts = _find_run_starts(keys[order])
    pointers[suffixes] = buckets + starts - _find_run_starts(buckets)
    return suffixes[np.bincount(starts)[starts] > 1]


def _match_pivot_grams(
    hashes: np.ndarray, boundaries: np.ndarray, pivots: list[bytes], gram: int
) -> np.ndarray:
    """Check whether each q-gram hash of the concatenated passages also occurs in its own passage's pivot."""
    pivot_ids = {
        pivot: pivot_id for pivot_id, pivot in enumerate(dict.fromkeys(pivots))
    }
    data, pivot_boundaries, remaining = _concatenate(list(pivot_ids))
    positions = np.flatnonzero(remaining >= gram)
    grams, ranks = np.unique(_hash_qgrams(data, gram)[positions], return_inverse=True)
    pivot_keys = (
        lengths_to_segment_ids(np.diff(pivot_boundaries))[positions] * len(grams)
        + ranks
    )
    probe_ranks = np.searchsorted(grams, hashes) % len(grams)
    probe_keys = (
        np.repeat([pivot_ids[pivot] for pivot in pivots], np.diff(boundaries))[
            : len(hashes)
        ]
        * len(grams)
        + probe_ranks
    )
    return (grams[probe_ranks] == hashes) & np.isin(probe_keys, pivot_keys)


def _hash_qgrams(data: bytes, gram: int) -> np.ndarray:
    return mix64(_extend_by_doubling(_pack_words(data), WORD_BYTES, gram, _hash_pair))


def _concatenate(strings: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the joined strings, their boundary offsets, and the bytes remaining in the string at each position."""
    lengths = [len(string) for string in strings]
    boundaries = lengths_to_offsets(lengths)
    return (
        b"".join(strings),
        boundaries,
        np.repeat(boundaries[1:], lengths) - np.arange(boundaries[-1]),
    )


def _pack_words(data: bytes) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(len(data), ">u8", data + bytes(WORD_BYTES), strides=(1,)).astype(
        np.uint64
    )


def _extend_by_doubling(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left) + right


def _find_runs(
    mask: np.ndarray, continues: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and inclusive end index of each run of true values, split wherever ``continues`` is false."""
    same_run = np.concatenate([[False], mask[:-1] & mask[1:] & continues, [False]])
    return np.flatnonzero(mask & ~same_run[:-1]), np.flatnonzero(mask & ~same_run[1:])


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element in a sorted array."""
    starts = np.arange(len(values))
    starts[1:] *= values[1:] != values[:-1]
    return np.maximum.accumulate(starts)
