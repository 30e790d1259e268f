"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

The words are the matches of ``SPLIT_PATTERN``. Matching them one at a time would be slower than encoding them, so
word boundaries are computed from character classes, vectorized over a batch of texts.
"""

import sys

import numpy as np
import pyarrow as pa
import regex

from tillwatch.llm.batches import lengths_to_offsets

# The split pattern of the public 50,000-token vocabularies: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SIGN, _LETTER, _DIGIT, _WHITE = range(4)


def build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class: letter, digit, whitespace or other symbol."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.full(len(all_chars), _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    return class_table


def split_words(
    texts: list[bytes], class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the word count of each text."""
    joined = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    data = np.frombuffer(joined + bytes(3), np.uint8)
    is_text_start = np.zeros(len(data), bool)
    is_text_start[text_offsets] = True
    # One entry per character, plus an end sentinel.
    char_offsets = np.flatnonzero(
        ((data & 0xC0 != 0x80) | is_text_start)[: len(joined) + 1]
    )
    lead_bytes = data[char_offsets]
    classes = _classify_characters(data, char_offsets, class_table)
    has_next = ~is_text_start[char_offsets[1:]]

    is_word_start = np.append(True, (classes[1:] != classes[:-1]) | ~has_next)
    # Split off the last whitespace character before a word, and attach it to that word if it is a space.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _WHITE) & is_word_start[1:] & has_next
    )
    is_word_start[last_whitespace], is_word_start[last_whitespace + 1] = (
        True,
        lead_bytes[last_whitespace] != ord(" "),
    )
    apostrophes = np.flatnonzero(is_word_start & (lead_bytes == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:]):
            matches = matches[
                has_next[matches + offset]
                & (lead_bytes[matches + offset + 1] == letter)
            ]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )

    offsets = char_offsets[is_word_start].astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
    )
    return words, np.diff(np.searchsorted(offsets, text_offsets))


def _classify_characters(
    data: np.ndarray, char_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the class of the UTF-8 character at each byte offset."""
    lead_bytes = data[char_offsets]
    classes = class_table[lead_bytes]
    multibyte = np.flatnonzero(lead_bytes >= 0xC0)
    widths = (
        2
        + (lead_bytes[multibyte] >= 0xE0).astype(int)
        + (lead_bytes[multibyte] >= 0xF0)
    )
    code_points = lead_bytes[multibyte] & 0x7F >> widths
    for i in range(1, 4):
        code_points = np.where(
            i < widths,
            code_points << 6 | data[char_offsets[multibyte] + i] & 0x3F,
            code_points,
        )
    classes[multibyte] = class_table.take(code_points, mode="clip")
    return classes
