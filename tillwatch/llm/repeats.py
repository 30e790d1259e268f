"""Remove duplicate substrings from a corpus using a suffix array that is built bucket by bucket.

Two suffixes match only if their first ``min_bytes`` are equal, in which case they share an anchor q-gram (see
``suffixes.cut_by_anchor``). Anchors therefore define the initial buckets, which Spark distributes across tasks:

1. List the pieces (runs of adjacent suffixes that share an anchor) without their bytes. A piece whose anchor occurs
   only once can't be a duplicate, which prunes most of the corpus.
2. Extract the remaining pieces from the texts and deduplicate them before the shuffle.
3. Sort each bucket's suffixes by bucket-pointer refinement and emit the first occurrences. A bucket that is too large
   for one task is first split by where its pieces diverge from a pivot piece. Buckets that are still oversized are
   split by extending their q-gram, up to the full ``min_bytes`` if necessary.
4. Mark all remaining suffixes of those pieces as the start of a duplicate.

Hashes are used only to co-locate suffixes. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tillwatch.llm.batches import limit_arrow_batch_bytes, map_texts, rebatch_by_key
from tillwatch.llm.corpus import document_key, to_utf8_bytes
from tillwatch.llm.suffixes import (
    WORD_BYTES,
    cut_by_anchor,
    split_by_divergence,
    find_first_occurrences,
)
from tillwatch.operators.skew import (
    find_hot_keys,
    salted_join,
    salt_by_value_and_partition,
)
from tillwatch.scratch import leaves_only_result, materialize, materialize_counted

# Long texts are split into overlapping sections to bound per-task array sizes and piece length.
_SECTION_BYTES = 1 << 16
# Refinement allocates several numbers per input byte, so its batches are limited by bytes regardless of piece length.
_REFINE_BATCH_BYTES = 2 << 20
# A pivot split finds the end of a common substring in one pass, while q-gram extension takes several and doubles the
# pieces each time. Only extension is guaranteed to terminate, so it is the fallback after this many pivot splits.
_PIVOT_SPLITS = 4
_PIECES_SCHEMA = (
    "array<struct<anchor: bigint, offset: int, length: int, recurs: boolean>>"
)
_DIVERGENCES_SCHEMA = "array<struct<departure: bigint, offset: int, length: int>>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, bucket_bytes: int = 1 << 17
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``removed`` byte spans (end exclusive) and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts earlier, either in
    an earlier document or in the same one, where the two may overlap. Substrings never cross document boundaries and
    are matched against the original input. A span may end inside a character, so ``kept`` is binary. Nothing is
    removed from texts that are null, empty or shorter than ``min_bytes``.

    ``bucket_bytes`` is the size threshold for splitting a bucket. It doesn't affect the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(
            f"Repeats must be at least {WORD_BYTES} bytes long, not {min_bytes}."
        )
    texts = docs.select(document_key(), to_utf8_bytes().alias("text"))
    with limit_arrow_batch_bytes(docs.sparkSession, _REFINE_BATCH_BYTES):
        marked = texts.join(
            _mark_duplicate_suffixes(texts, min_bytes, bucket_bytes), "doc", "left"
        )
    return marked.select("doc.doc_id", "text", "marks").mapInArrow(
        partial(_remove_marked_spans, min_bytes), _RESULT_SCHEMA
    )


@leaves_only_result
def _mark_duplicate_suffixes(
    texts: DataFrame, depth: int, bucket_bytes: int
) -> DataFrame:
    """Return suffix runs per ``doc`` as ``marks``: sign 1 for candidate duplicates and -1 for first occurrences."""
    gram = max(WORD_BYTES, depth // 3)
    candidates = materialize(
        texts.dropDuplicates(["doc"]).join(_candidates(texts, depth, gram), "doc")
    )
    exploded = candidates.select("doc", "text", inline("pieces"))
    pieces = exploded.select(
        "anchor",
        "recurs",
        "doc",
        "start",
        _slice_bytes("text", "start", "length").alias("bytes"),
    )
    first_occurrence_runs = _find_first_occurrence_runs(
        pieces, depth, gram, bucket_bytes
    ).withColumn("sign", lit(-1))

    candidate_runs = exploded.select(
        "doc", "start", (col("length") - depth + 1).alias("count"), lit(1).alias("sign")
    )
    marks = collect_list(struct("start", "count", "sign")).alias("marks")
    return candidate_runs.unionByName(first_occurrence_runs).groupBy("doc").agg(marks)


@leaves_only_result
def _candidates(texts: DataFrame, depth: int, gram: int) -> DataFrame:
    """Return the ``pieces`` of each ``doc`` whose anchor occurs more than once in the corpus."""
    starts = explode(
        sequence(lit(0), F.length("text") - depth, lit(_SECTION_BYTES))
    ).alias("start")
    sections = texts.filter(F.length("text") >= depth).select("doc", "text", starts)
    section = _slice_bytes("text", "start", lit(_SECTION_BYTES + depth - 1)).alias(
        "bytes"
    )
    pieces = materialize(
        _split_at_anchors(
            sections.select("doc", "start", section), depth, gram, depth - gram + 1
        ).drop("bytes")
    )

    anchor_counts = pieces.groupBy("anchor").agg(
        F.sum(col("recurs").cast("int") + 1).alias("occurrences")
    )
    repeated_anchors = materialize(
        anchor_counts.filter(col("occurrences") > 1).select("anchor")
    )
    candidates = salted_join(
        pieces, repeated_anchors, ["anchor"], salt_by=salt_by_value_and_partition("doc")
    )
    return candidates.groupBy("doc").agg(
        collect_set(struct("anchor", "recurs", "start", "length")).alias("pieces")
    )


def _find_first_occurrence_runs(
    pieces: DataFrame, depth: int, gram: int, bucket_bytes: int
) -> DataFrame:
    """Return (``doc``, ``start``, ``count``) for each run of suffixes whose first ``depth`` bytes don't occur earlier."""
    final_buckets, reach = [], depth - gram + 1
    while reach > 1:
        distinct_pieces, num_pieces = materialize_counted(_deduplicate_pieces(pieces))
        bucket_sizes = distinct_pieces.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("overfull")
        )
        oversized_buckets, num_oversized = materialize_counted(
            bucket_sizes.filter(col("overfull") > bucket_bytes)
        )
        if not num_oversized:
            break
        (hot_anchors,) = find_hot_keys(
            distinct_pieces, ["anchor"], row_count=num_pieces
        )
        flagged = hot_anchors.join(
            distinct_pieces, oversized_buckets, "left", salt_by="bytes"
        )
        final_buckets.append(flagged.filter(col("overfull").isNull()).drop("overfull"))
        pieces_to_split = flagged.filter(col("overfull").isNotNull())
        if len(final_buckets) <= _PIVOT_SPLITS:
            pivot = min_by(
                substring("bytes", 1, 2 * depth), xxhash64("anchor", "bytes")
            ).alias("pivot")
            pivots = materialize(pieces_to_split.groupBy("anchor").agg(pivot))
            pieces = _split_at_pivots(
                hot_anchors.join(distinct_pieces, pivots, salt_by="bytes"), depth, gram
            )
        else:
            # Half of a piece's suffixes extend the q-gram to the left, and the other half to the right.
            reach = (reach + 1) // 2
            pieces = _split_at_anchors(pieces_to_split, depth, gram, reach)
    else:
        # The anchor now covers the whole substring, so each bucket holds only the distinct runs of one substring.
        distinct_pieces = _deduplicate_pieces(pieces)
    buckets = reduce(DataFrame.unionByName, [*final_buckets, distinct_pieces])
    sorted_buckets = buckets.repartition("anchor").sortWithinPartitions(
        "anchor", "doc", "start"
    )
    runs_schema = buckets.select("doc", "start", col("start").alias("count")).schema
    return sorted_buckets.mapInArrow(
        partial(_refine_buckets, depth), runs_schema.toNullable()
    )


def _split_at_anchors(
    passages: DataFrame, depth: int, gram: int, reach: int
) -> DataFrame:
    split_fn = partial(cut_by_anchor, depth=depth, gram=gram, reach=reach)
    pieces = map_texts(split_fn, _PIECES_SCHEMA, col("bytes"), _SECTION_BYTES // 2)
    exploded = passages.select("doc", "start", "bytes", inline(pieces))
    start = (col("start") + col("offset")).alias("start")
    content = _slice_bytes("bytes", "offset", "length").alias("bytes")
    return exploded.select("anchor", "recurs", "doc", start, "length", content)


def _split_at_pivots(pieces: DataFrame, depth: int, gram: int) -> DataFrame:
    @arrow_udf(_DIVERGENCES_SCHEMA)
    def find_divergences(passages: pa.Array, pivots: pa.Array) -> pa.Array:
        return split_by_divergence(
            passages.to_pylist(), pivots.to_pylist(), depth, gram
        )

    exploded = pieces.select(
        "anchor",
        "recurs",
        "doc",
        "start",
        "bytes",
        inline(find_divergences("bytes", "pivot")),
    )
    anchor = xxhash64("anchor", "departure").alias("anchor")
    start = (col("start") + col("offset")).alias("start")
    return exploded.select(
        anchor,
        "recurs",
        "doc",
        start,
        _slice_bytes("bytes", "offset", "length").alias("bytes"),
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct("doc", "start", "recurs")).alias("first")
    return (
        pieces.groupBy("anchor", "bytes")
        .agg(first_occurrence)
        .select("anchor", "bytes", "first.*")
    )


def _slice_bytes(data: str, start: str, length: Column | str) -> Column:
    return substring(data, col(start) + 1, length)


def _refine_buckets(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_runs(
        pieces: pa.RecordBatch, offsets: np.ndarray | int, counts: np.ndarray
    ) -> pa.RecordBatch:
        starts = (pieces["start"].to_numpy() + offsets).astype(np.int32)
        return pa.record_batch(
            {"doc": pieces["doc"], "start": starts, "count": counts.astype(np.int32)}
        )

    for buckets in rebatch_by_key(batches, "anchor"):
        _, sizes = np.unique(buckets["anchor"].to_numpy(), return_counts=True)
        needs_refinement = np.repeat(sizes > 1, sizes) | np.array(buckets["recurs"])
        singletons, candidates = buckets.filter(~needs_refinement), buckets.filter(
            needs_refinement
        )
        yield build_runs(
            singletons,
            0,
            np.array([len(piece) for piece in singletons["bytes"].to_pylist()], int)
            - depth
            + 1,
        )
        if len(candidates):
            piece_indices, offsets, counts = find_first_occurrences(
                candidates["bytes"].to_pylist(), depth
            )
            yield build_runs(candidates.take(piece_indices), offsets, counts)


def _remove_marked_spans(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed_spans, kept_bytes = [], [], []
        for text_scalar, marks in zip(batch["text"], batch["marks"]):
            text, spans = text_scalar.as_py(), (
                _marks_to_spans(marks.values, depth) if marks.is_valid else []
            )
            boundaries = [0, *(offset for span in spans for offset in span), len(text)]
            sizes.append(len(text))
            removed_spans.append(spans)
            kept_bytes.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": sizes,
            "removed": pa.array(removed_spans, _SPANS_TYPE),
            "kept": kept_bytes,
        }
        yield pa.record_batch(columns)


def _marks_to_spans(marks: pa.StructArray, depth: int) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by the suffixes whose marks sum to 1."""
    starts, counts, signs = (field.to_numpy() for field in marks.flatten())
    boundaries, boundary_indices = np.unique(
        np.concatenate([starts, starts + counts]), return_inverse=True
    )
    duplicate_intervals = np.flatnonzero(
        np.cumsum(np.bincount(boundary_indices, np.concatenate([signs, -signs]))) > 0
    )
    if not len(duplicate_intervals):
        return []
    span_starts = boundaries[duplicate_intervals]
    span_ends = boundaries[duplicate_intervals + 1] + depth - 1
    has_gap = span_starts[1:] > span_ends[:-1]
    return list(
        zip(
            span_starts[np.append(True, has_gap)].tolist(),
            span_ends[np.append(has_gap, True)].tolist(),
        )
    )
