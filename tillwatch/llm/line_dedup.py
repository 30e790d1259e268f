"""Remove duplicate and near-duplicate lines with a partition-based similarity join (Li, Deng, Wang and Feng, 2011).

If a line is split into k + 1 segments, k edits leave at least one segment intact. Each distinct line is therefore
indexed by its length and segments, and probes the index with the few substrings that could be an intact segment of a
line of equal or shorter length. Candidate generation shuffles only hashes; a line's text is fetched and compared only
if it has a candidate match.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import let
from tillwatch.llm.corpus import document_key, to_keyed_rows
from tillwatch.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketches,
    within_edit_distance,
)
from tillwatch.llm.linking import (
    BLOCK_ROWS,
    find_earliest_per_group,
    cluster_within_posting_lists,
)
from tillwatch.operators.skew import salted_join
from tillwatch.scratch import leaves_only_result, materialize

# Two hashes that together identify a line's text.
_DIGEST_COLUMNS = ["hash", "second_hash"]


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    *,
    report_as: str | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate the lines of ``text`` across the corpus, keeping the first line of each duplicate cluster.

    Lines are trimmed before comparison. Two lines match if they are equal, or if both have at least ``min_length``
    characters and an edit distance of at most ``max_edits``. Clusters are the connected components of these matches.
    Blank lines and null texts are preserved, and a document that loses every line is kept with empty text.

    ``report_as`` names a report column to add or replace. For each removed line, it lists the zero-based ``line_no``
    and the ``kept_doc_id`` and ``kept_line_no`` of its cluster's representative.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError(
            f"A line of {min_length} characters can't be cut into {max_edits + 1} segments."
        )
    joined = to_keyed_rows(docs).join(
        _find_lines_to_remove(docs, max_edits, min_length, block_rows), "doc", "left"
    )

    def join_kept_lines(lines: Column) -> Column:
        kept_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), "removed.line_no"
        )
        return array_join(
            transform(kept_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    text = when(col("removed").isNull(), col("row.text")).otherwise(
        let(_split_lines("row.text"), join_kept_lines)
    )
    row = col("row").withField("text", text)
    if report_as:
        row = row.withField(report_as, coalesce("removed", array()))
    return joined.select(inline(array(row)))


def probe_shapes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return ``(length_diff, segment, shift)`` for each substring that a line uses to probe the index.

    ``length_diff`` is how much shorter the indexed line is. At least one intact segment has no more edits than
    segments on each side of it, which bounds its shift in both directions. The first ``max_edits + 1`` shapes are the
    line's own segments.
    """
    shapes = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(shapes, key=lambda shape: (shape[0], abs(shape[2])))


@leaves_only_result
def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_length: int, block_rows: int
) -> DataFrame:
    """Return ``doc`` and ``removed`` for each document that has lines to remove."""
    clusters = _cluster_duplicate_lines(docs, max_edits, min_length, block_rows)
    occurrences = materialize(_extract_line_occurrences(docs).drop("line"))
    duplicates = salted_join(
        occurrences, clusters, _DIGEST_COLUMNS, salt_by="place"
    ).filter(col("place") != col("earliest"))
    kept_line_cols = col("earliest.doc.doc_id").alias("kept_doc_id"), col(
        "earliest.line_no"
    ).alias("kept_line_no")
    removed_lines = sort_array(collect_set(struct("place.line_no", *kept_line_cols)))
    return duplicates.groupBy("place.doc").agg(removed_lines.alias("removed"))


@leaves_only_result
def _cluster_duplicate_lines(
    docs: DataFrame, max_edits: int, min_length: int, block_rows: int
) -> DataFrame:
    """Return the digest of each duplicate or near-duplicate line with the ``earliest`` position in its cluster."""
    occurrences = _extract_line_occurrences(docs).withColumn("length", F.length("line"))
    with_probes = occurrences.withColumn(
        "probes", when(col("length") >= min_length, _build_probes(max_edits))
    )
    aggs = (
        F.min("place").alias("first"),
        count("*").alias("copies"),
        first("probes").alias("probes"),
    )
    lines = materialize(
        with_probes.groupBy(*_DIGEST_COLUMNS)
        .agg(*aggs)
        .withColumn("member", monotonically_increasing_id())
    )

    postings = _find_candidate_postings(lines, max_edits)
    texts = _fetch_line_texts(docs, lines.join(postings, "member", "left_semi"))
    groups = cluster_within_posting_lists(
        materialize(postings.join(texts, "member")),
        partial(_make_comparator, max_edits),
        block_rows,
    )
    clustered = lines.join(find_earliest_per_group(lines, groups), "member", "left")
    duplicates = clustered.filter((col("copies") > 1) | col("earliest").isNotNull())
    return duplicates.select(
        *_DIGEST_COLUMNS, coalesce("earliest", "first").alias("earliest")
    )


@leaves_only_result
def _find_candidate_postings(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return (``list_id``, ``member``) for the posting lists that contain a candidate pair of lines."""
    segments = lines.select(
        "member", explode(F.slice("probes", 1, max_edits + 1)).alias("list_id")
    )
    index = segments.groupBy("list_id").agg(F.min("member").alias("indexed"))
    probes = lines.select("member", explode("probes").alias("list_id"))
    # Lines also probe with their own segments, so indexing one line per posting list is enough to find all the others.
    matches = salted_join(probes, index, ["list_id"], salt_by="member").filter(
        col("member") != col("indexed")
    )
    return matches.select(
        "list_id", explode(array("member", "indexed")).alias("member")
    ).distinct()


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    exploded = docs.select(document_key(), "text").select(
        "doc", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    lines = exploded.select(
        struct("doc", "line_no").alias("place"), _trim_line(col("line")).alias("line")
    )
    digest_cols = dict(
        zip(_DIGEST_COLUMNS, (xxhash64("line"), xxhash64(lit(1), "line")))
    )
    return lines.filter(col("line") != "").withColumns(digest_cols)


def _build_probes(max_edits: int) -> Column:
    probes = []
    for length_diff, segment, shift in probe_shapes(max_edits):
        length = col("length").cast("bigint") - length_diff
        start, end = (
            (length * boundary / (max_edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        probes.append(
            xxhash64(
                length, lit(segment), substring("line", start + shift + 1, end - start)
            )
        )
    return array(*probes)


def _fetch_line_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return (``member``, ``line``) for the given lines, reading each text from its first occurrence."""
    line_refs = lines.groupBy("first.doc").agg(
        collect_list(struct("member", "first.line_no")).alias("wanted")
    )

    def attach_text(all_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda ref: ref.withField("line", _trim_line(all_lines[ref["line_no"]])),
        )

    line_texts = (
        docs.select(document_key(), "text")
        .join(line_refs, "doc")
        .select(inline(let(_split_lines("text"), attach_text)))
    )
    return line_texts.select("member", col("line").cast("binary"))


def _make_comparator(
    max_edits: int, members: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    lines = [line.decode(errors="replace") for line in members["line"].to_pylist()]
    sketches = bigram_sketches(lines)

    def compare_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = (
            np.bitwise_count(sketches[left] ^ sketches[right])
            <= SKETCH_BITS_PER_EDIT * max_edits
        )
        candidate_pairs = zip(left[is_match].tolist(), right[is_match].tolist())
        is_match[is_match] = [
            within_edit_distance(lines[i], lines[j], max_edits)
            for i, j in candidate_pairs
        ]
        return is_match

    return compare_pairs


def _split_lines(text_col: str) -> Column:
    return split(text_col, "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))
