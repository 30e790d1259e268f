"""Score document quality with a conditional random field (CRF) that labels each line as good or bad.

Each line is scored on its own features and those of its neighbours, so a short heading scores well inside prose but
poorly inside a menu. The features describe form rather than vocabulary, so they transfer across languages.
"""

import string
from dataclasses import dataclass
from itertools import batched
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from tillwatch.llm.batches import to_list_array, lengths_to_segment_ids, map_texts
from tillwatch.llm.corpus import to_utf8_bytes
from tillwatch.llm.crf import ChainField, SequenceBatch, sequence_positions
from tillwatch.llm.learning import labelled_sample
from tillwatch.scratch import temporary_scratch

# Byte classes whose per-line ratios are features: uppercase, digits, whitespace, prose punctuation, "!?" and symbols.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_SENTENCE_ENDS = (b".", b"?", b'."', b".)", "。".encode())
_LONG_LINE_BITS = 12
_NUM_LEXICAL_FEATURES = 5
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + _NUM_LEXICAL_FEATURES
_BATCH_DOCUMENTS = 400


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF with the mean and standard deviation used to standardise its line features."""

    mean: np.ndarray
    spread: np.ndarray
    field: ChainField


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 8_000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a quality model on ``labels``, which has a ``doc_id`` and 1 (good) or 0 (bad) in the ``label`` column.

    Training uses a sample of at most ``max_examples`` labelled documents and ``max_bytes`` of text. Each line
    inherits its document's label. With no training examples, the model scores every line 0.5.
    """

    def extract_features(texts: list[bytes]) -> pa.Array:
        lines = _extract_line_features([_split_nonblank_lines(text) for text in texts])
        return to_list_array(lines.features.ravel(), lines.lengths * _NUM_LINE_FEATURES)

    with temporary_scratch(docs.sparkSession):
        sample = labelled_sample(docs, labels, label, max_examples, max_bytes)
        with_features = sample.select(
            "draw",
            "label",
            map_texts(extract_features, "array<float>", to_utf8_bytes()).alias("lines"),
        )
        examples = with_features.filter(size("lines") > 0).toArrow().sort_by("draw")
    doc_features = [
        lines.values.to_numpy().reshape(-1, _NUM_LINE_FEATURES)
        for lines in examples["lines"]
    ]
    return _fit(doc_features, examples["label"].to_pylist())


def line_scores(model: QualityModel, text: Column | str = "text") -> Column:
    """Return an array column with the probability that each non-blank line is good."""

    def score_batch(texts: list[bytes]) -> pa.Array:
        documents = [_split_nonblank_lines(text) for text in texts]
        return to_list_array(
            _marginals(model, documents), [len(lines) for lines in documents]
        )

    return map_texts(score_batch, "array<double>", to_utf8_bytes(text))


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the mean of ``line_scores`` weighted by line length in bytes. Null, empty and blank texts score 0."""

    def score_batch(texts: list[bytes]) -> np.ndarray:
        documents = [_split_nonblank_lines(text) for text in texts]
        doc_indices = lengths_to_segment_ids([len(lines) for lines in documents])
        lengths = np.array([len(line) for lines in documents for line in lines], float)
        weighted_sums = np.bincount(
            doc_indices, lengths * _marginals(model, documents), len(texts)
        )
        return weighted_sums / np.maximum(
            np.bincount(doc_indices, lengths, len(texts)), 1
        )

    return map_texts(score_batch, "double", to_utf8_bytes(text))


def _fit(doc_features: list[np.ndarray], labels: list[int]) -> QualityModel:
    if not doc_features:
        untrained_crf = ChainField(
            np.zeros(3 * _NUM_LINE_FEATURES + 1), np.zeros((2, 2))
        )
        return QualityModel(
            np.zeros(_NUM_LINE_FEATURES), np.ones(_NUM_LINE_FEATURES), untrained_crf
        )
    all_features = np.concatenate(doc_features)
    # Floor the standard deviation so a feature that is nearly constant in the sample can't dominate when it does vary.
    mean = all_features.mean(axis=0)
    std = np.maximum(all_features.std(axis=0), 0.1)
    batches = []
    for batch_features, batch_labels in zip(
        batched(doc_features, _BATCH_DOCUMENTS), batched(labels, _BATCH_DOCUMENTS)
    ):
        lines = SequenceBatch(
            np.concatenate(batch_features),
            np.array([len(features) for features in batch_features]),
        )
        batches.append(
            (
                _build_context_features(lines, mean, std),
                np.repeat(batch_labels, lines.lengths),
            )
        )
    return QualityModel(mean, std, ChainField.fit(batches))


def _marginals(model: QualityModel, documents: list[list[bytes]]) -> np.ndarray:
    return model.field.marginals(
        _build_context_features(
            _extract_line_features(documents), model.mean, model.spread
        )
    )


def _split_nonblank_lines(text: bytes) -> list[bytes]:
    return [line for line in map(bytes.strip, text.split(b"\n")) if line]


def _extract_line_features(documents: list[list[bytes]]) -> SequenceBatch:
    lines = [line for document in documents for line in document]
    lengths = np.array([len(line) for line in lines], int)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_ids = (
        lengths_to_segment_ids(lengths) * num_classes
        + _BYTE_TO_CLASS[np.frombuffer(b"".join(lines), np.uint8)]
    )
    class_ratios = (
        np.bincount(bin_ids, minlength=len(lines) * num_classes).reshape(
            -1, num_classes
        )[:, 1:]
        / lengths[:, None]
    )
    lexical_features = np.array(
        [row for document in documents for row in _extract_lexical_features(document)]
    ).reshape(-1, _NUM_LEXICAL_FEATURES)
    features = np.hstack([np.sqrt(class_ratios), lexical_features], dtype=np.float32)
    return SequenceBatch(features, np.array([len(document) for document in documents]))


def _extract_lexical_features(lines: list[bytes]) -> list[tuple[float, ...]]:
    """Return each line's log length, unique-word ratio, adjacent-repeat ratio, sentence-end flag and duplicate flag."""
    rows, seen = [], set()
    for line in lines:
        words = line.split()
        unique_ratio = len(set(words)) / len(words)
        repeat_ratio = sum(map(eq, words, words[1:])) / len(words)
        log_length = min(len(line).bit_length(), _LONG_LINE_BITS) / _LONG_LINE_BITS
        rows.append(
            (
                log_length,
                unique_ratio,
                repeat_ratio,
                line.endswith(_SENTENCE_ENDS),
                line in seen,
            )
        )
        seen.add(line)
    return rows


def _build_context_features(
    lines: SequenceBatch, mean: np.ndarray, std: np.ndarray
) -> SequenceBatch:
    """Stack the standardised features of each line and its two neighbours, padding text boundaries with the line itself."""
    scaled = (lines.features - mean) / std
    index = np.arange(len(lines.features))
    has_previous = sequence_positions(lines.lengths) > 0
    prev_features = scaled[index - has_previous]
    next_features = scaled[index + np.roll(has_previous, -1)]
    return SequenceBatch(
        np.hstack(
            [scaled, prev_features / 2, next_features / 2, np.ones((len(scaled), 1))]
        ),
        lines.lengths,
    )
