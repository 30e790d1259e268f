"""A byte-level BPE vocabulary, read from a rank file."""

import base64
import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by token id. The id is also the merge rank: tokens with lower ids are merged first."""

    pieces: Sequence[bytes]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a file with one base64-encoded token and its rank per line. The file is opened only on the driver."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        pieces = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        if len({piece for piece in pieces.values() if len(piece) == 1}) < 256:
            raise ValueError(
                f"{path} lacks a token for some single byte, so it can't encode every text."
            )
        return cls([pieces.get(rank, b"") for rank in range(max(pieces) + 1)])

    def byte_ids(self) -> np.ndarray:
        """Return the token id of each of the 256 byte values."""
        byte_to_id = {
            piece[0]: token_id
            for token_id, piece in enumerate(self.pieces)
            if len(piece) == 1
        }
        return np.array([byte_to_id[byte] for byte in range(256)], np.int32)

    def merges(self) -> dict[tuple[int, int], int]:
        """Map each pair of token ids whose concatenated bytes form a token to the id of that token."""
        piece_to_id = {piece: token_id for token_id, piece in enumerate(self.pieces)}
        return {
            (piece_to_id[piece[:split]], piece_to_id[piece[split:]]): token_id
            for piece, token_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }


def merge_by_heap(
    tokens: list[int], merges: Mapping[tuple[int, int], int]
) -> list[int]:
    """Apply the lowest-ranked merge, leftmost on ties, until none applies. Runs in O(n log n)."""
    slots: list[int | None] = [None, *tokens, None]
    prev_index = list(range(-1, len(slots) - 1))
    next_index = list(range(1, len(slots) + 1))
    heap: list[tuple[int, int]] = []

    def lookup_merge(index: int) -> int | None:
        return merges.get((slots[index], slots[next_index[index]]))

    def push_candidate(index: int) -> None:
        if (merged_id := lookup_merge(index)) is not None:
            heapq.heappush(heap, (merged_id, index))

    for index in range(1, len(tokens)):
        push_candidate(index)
    while heap:
        merged_id, index = heapq.heappop(heap)
        if lookup_merge(index) == merged_id:
            right_index = next_index[index]
            slots[index], slots[right_index] = merged_id, None
            next_index[index], prev_index[next_index[right_index]] = (
                next_index[right_index],
                index,
            )
            push_candidate(prev_index[index])
            push_candidate(index)
    return [token for token in slots if token is not None]
