"""Rebatch a task's Arrow data into arrays that are bounded in size but large enough for NumPy to be efficient."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillwatch.session import setting

# Per-row overhead added to each text's size, so that a block of empty texts is also bounded.
_ROW_BYTES = 32
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    fn: Callable[[list[bytes]], Sequence],
    return_type: str,
    text_col: Column,
    block_bytes: int = 1 << 20,
) -> Column:
    """Apply ``fn`` to a non-null binary column in blocks. It takes a list of texts and returns one value per text."""

    @arrow_udf(return_type)
    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        blocks = _chunk_by_size((text.as_py() for text in texts), len, block_bytes)
        return pa.concat_arrays([pa.array(fn(block)) for block in blocks])

    return apply_in_blocks(text_col)


def iter_document_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield the ``doc_id`` and binary ``text`` columns in blocks, flushing each once it reaches ``block_bytes``."""
    rows = (
        (doc_id, text.as_py())
        for batch in batches
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
    )
    for block in _chunk_by_size(rows, lambda row: len(row[1]), block_bytes):
        yield pa.array([doc_id for doc_id, _ in block], pa.int64()), [
            text for _, text in block
        ]


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Return a context manager that temporarily limits the Arrow batch size, to bound Python worker memory."""
    return setting(spark, _ARROW_BATCH_BYTES_CONF, str(max_bytes))


def set_default_arrow_batch_bytes(spark: SparkSession, max_bytes: int) -> None:
    """Like ``limit_arrow_batch_bytes``, but persistent, for lazily evaluated plans. No-op if a limit is already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(max_bytes))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is already sorted by an integer ``key``, so that no key spans two batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: Sequence[int]) -> np.ndarray:
    """Return the sequence index for each element of the concatenated sequences."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], block_bytes: int
) -> Iterator[list[T]]:
    block, size = [], 0
    for item in items:
        block.append(item)
        size += size_fn(item) + _ROW_BYTES
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block
