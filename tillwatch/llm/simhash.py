"""Near-duplicate detection with SimHash (Charikar, 2002), using a byte-position index and count filtering.

Fingerprints within Hamming distance d share at least 8 - d of their eight bytes. Distinct fingerprints are therefore
stored in an inverted index keyed by byte position and value. Shared bytes are counted for each candidate pair from
the index, and the exact distance is computed only for pairs that reach that minimum.

A posting list for a single position would hold 1/256 of the corpus. Each list is therefore keyed on three positions,
chosen so that any 8 - d shared positions include all three of at least one list. There are no false negatives.
"""

from collections.abc import Callable
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, xxhash64
from xxhash import xxh64_intdigest

from tillwatch.llm.batches import map_texts
from tillwatch.llm.corpus import document_key, to_keyed_rows, to_utf8_bytes
from tillwatch.llm.linking import (
    BLOCK_ROWS,
    find_earliest_per_group,
    cluster_within_posting_lists,
)
from tillwatch.llm.words import split_on_whitespace
from tillwatch.operators.skew import salted_join
from tillwatch.scratch import leaves_only_result, materialize

SHINGLE_WORDS, MAX_DISTANCE = 4, 4

_FINGERPRINT_BYTES = 8
_POSITIONS_PER_LIST = 3
# Matches the seed of Spark's built-in xxhash64, so that fingerprints can be reproduced in SQL.
_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint of the full text. A bit is set if it is set in over half of the shingle hashes.

    Every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words is a single shingle, and a
    text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: list[bytes]) -> np.ndarray:
        return np.concatenate(
            [
                _compute_fingerprint(split_on_whitespace(data), shingle_words)
                for data in texts
            ]
        )

    return map_texts(fingerprint_batch, "bigint", to_utf8_bytes(text))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Clusters are the connected components formed by linking fingerprints within Hamming distance ``max_distance``, so
    all texts with no words share a cluster. ``component_id`` is null only if no document in the cluster has an id.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    return clusters.select(
        "doc.doc_id", "fingerprint", col("earliest.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, exactly once even if its row is duplicated."""
    representatives = (
        _assign_clusters(docs, shingle_words, max_distance)
        .select(col("earliest").alias("doc"))
        .distinct()
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["doc"])
        .join(representatives, "doc")
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster the distinct fingerprints in ``member`` and return (``member``, ``group``) rows, omitting singletons."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"Fingerprints share a byte only up to a distance of {_FINGERPRINT_BYTES - 1}, not {max_distance}."
        )
    masks = [
        int.from_bytes(
            bytes(
                255 * (position in positions) for position in range(_FINGERPRINT_BYTES)
            ),
            signed=True,
        )
        for positions in find_covering_positions(_FINGERPRINT_BYTES - max_distance)
    ]
    masked = fingerprints.select("member", explode(lit(masks)).alias("mask"))
    postings = masked.select(
        xxhash64("mask", col("member").bitwiseAND(col("mask"))).alias("list_id"),
        "member",
    )
    return cluster_within_posting_lists(
        postings, partial(_make_hamming_matcher, max_distance), block_rows
    )


def find_covering_positions(num_shared: int) -> list[frozenset[int]]:
    """Select small sets of byte positions by greedy set cover, so that any ``num_shared`` positions contain one."""
    candidates = [
        frozenset(subset)
        for subset in combinations(
            range(_FINGERPRINT_BYTES), min(num_shared, _POSITIONS_PER_LIST)
        )
    ]
    uncovered, selected = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), num_shared)
    ], []
    while uncovered:
        selected.append(
            max(
                candidates,
                key=lambda subset: sum(subset <= positions for positions in uncovered),
            )
        )
        uncovered = [
            positions for positions in uncovered if not selected[-1] <= positions
        ]
    return selected


@leaves_only_result
def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    hashed_docs = materialize(
        docs.select(document_key(), simhash("text", shingle_words).alias("member"))
    )
    distinct_fingerprints = materialize(
        hashed_docs.groupBy("member").agg(F.min("doc").alias("first"))
    )
    linked = find_earliest_per_group(
        distinct_fingerprints, group_fingerprints(distinct_fingerprints, max_distance)
    )
    earliest = coalesce("earliest", "first").alias("earliest")
    clusters = distinct_fingerprints.join(linked, "member", "left").select(
        "member", earliest
    )
    return salted_join(
        hashed_docs, clusters, ["member"], salt_by="doc"
    ).withColumnRenamed("member", "fingerprint")


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    votes = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 8 * _FINGERPRINT_BYTES).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64)


def _make_hamming_matcher(
    max_distance: int, members: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    fingerprints = members["member"].to_numpy().view(np.uint64)

    def is_within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = fingerprints[left] ^ fingerprints[right]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        is_match = shared_bytes >= _FINGERPRINT_BYTES - max_distance
        is_match[is_match] = np.bitwise_count(diff_bits[is_match]) <= max_distance
        return is_match

    return is_within_distance
