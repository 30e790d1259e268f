"""Bounded edit distance checks for strings."""

from os.path import commonprefix

import numpy as np

from tillwatch.llm.batches import lengths_to_offsets
from tillwatch.llm.words import mix64

# An edit removes at most two character bigrams from a string and adds at most two.
SKETCH_BITS_PER_EDIT = 4


def within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance is at most ``max_edits``.

    Uses the banded bit-parallel algorithm (Hyyrö, 2003). The bit vectors ``vert_pos`` and ``vert_neg`` hold the
    positive and negative vertical deltas of one column of the distance matrix, within the band. The band moves down one
    row per column, and the distance is tracked along the diagonal ending in the last cell, where it never decreases.
    """
    shorter, longer = sorted(_strip_common_affixes(first, second), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << max_edits + distance
    rows = [None] * max_edits + list(longer)
    vert_pos = band_mask >> max_edits << max_edits
    vert_neg = 0
    for column, char in enumerate(shorter):
        match_mask = sum(
            1 << bit
            for bit, row_char in enumerate(rows[column : column + width])
            if row_char == char
        )
        diag_zero = (
            (match_mask & vert_pos) + vert_pos ^ vert_pos | match_mask | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
        distance += not diag_zero & last_diagonal
        if distance > max_edits:
            return False
    return True


def bigram_sketches(lines: list[str]) -> np.ndarray:
    """Return a 64-bit parity sketch of each line's bigrams. An edit flips at most ``SKETCH_BITS_PER_EDIT`` bits."""
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    bits = 1 << (mix64(code_points[:-1] << 32 | code_points[1:]) >> 58)
    return np.bitwise_xor.reduceat(
        bits, lengths_to_offsets([len(line) + 1 for line in lines])[:-1]
    )


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = len(commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second
