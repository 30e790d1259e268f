"""Find benchmark items in documents using size-partitioned MinHash containment search (based on Zhu et al., 2016).

A short item has almost no Jaccard similarity with a long document that contains it, so plain MinHash misses it.
Instead, items are partitioned by shingle count, in powers of two, and for each partition a document is sketched in
blocks no larger than that partition's items. If a fraction t of an item's shingles occurs anywhere in the document,
each hash function gives the item and some block the same minimum with probability at least t / 2, regardless of the
document's length. Every candidate is then verified against the actual shingles.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.batches import lengths_to_offsets, map_texts
from tillwatch.llm.corpus import document_key, to_keyed_rows, to_utf8_bytes
from tillwatch.llm.words import split_normalized_words, hash_shingles, hash_words, mix64
from tillwatch.scratch import leaves_only_result, materialize

_MATCHES_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)
# Index overhead of one item's signature, in equivalent bytes of text.
_ITEM_BYTES = 256


def contamination(docs: DataFrame, benchmark: DataFrame, **search_options) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, maximum ``containment`` (or 0) and sorted ``matches``.

    ``search_options`` are passed to ``find_items``. Null or empty text has no matches.
    """
    matches = sort_array(collect_set(struct("item_id", "containment"))).alias("matches")
    matches_df = (
        find_items(docs, benchmark, **search_options).groupBy("doc").agg(matches)
    )
    return (
        docs.select(document_key())
        .join(matches_df, "doc", "left")
        .select(
            "doc.doc_id",
            col("matches").isNotNull().alias("contaminated"),
            coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
            coalesce("matches", array()).alias("matches"),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **search_options) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item. ``search_options`` are passed to ``find_items``."""
    return (
        to_keyed_rows(docs)
        .join(find_items(docs, benchmark, **search_options), "doc", "left_anti")
        .select("row.*")
    )


@leaves_only_result
def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_chance: float = 1e-6,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Return (``doc``, ``item_id``, ``containment``) for each benchmark item found in a document.

    A document matches if it has at least the fraction ``min_containment`` of an item's shingles. ``benchmark`` must have
    ``item_id`` and ``text`` columns. Case and punctuation are ignored. An item shorter than one shingle is matched as a
    single phrase, and an item without words matches nothing. The false negative probability is below ``miss_chance``,
    and far lower for fully contained items.

    The index is shipped to the executors, so documents are not shuffled. A benchmark larger than ``shard_bytes`` is
    indexed in shards of about that size, and the documents are scanned once per shard.
    """
    items = materialize(
        benchmark.select(
            col("item_id").cast("bigint"), to_utf8_bytes().alias("text")
        ).distinct()
    )
    total_bytes = items.agg(F.sum(length("text") + _ITEM_BYTES)).first()[0] or 1
    shard_count = math.ceil(total_bytes / shard_bytes)
    shard_results = []
    for shard in range(shard_count):
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(shard_count)) == shard
        ).collect()
        index = _ItemIndex(shard_items, shingle_words, min_containment, miss_chance)
        matches = map_texts(
            index.search,
            "array<struct<item_id: bigint, containment: double>>",
            to_utf8_bytes(),
        )
        shard_results.append(materialize(docs.select(document_key(), inline(matches))))
    return reduce(DataFrame.union, shard_results)


class _ItemIndex:
    """A MinHash index of benchmark items, partitioned by shingle width and block size."""

    def __init__(
        self,
        items: Iterable[tuple[int, bytes]],
        shingle_words: int,
        min_containment: float,
        miss_chance: float,
    ):
        num_hashes = math.ceil(
            math.log(miss_chance) / math.log(1 - min_containment / 2)
        )
        # Multiplying by an odd number permutes the 64-bit values.
        self._multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1
        self._min_containment = min_containment
        self._items: list[tuple[int, np.ndarray]] = []
        items_by_width = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            if words := split_normalized_words(bytes(text)):
                width = min(shingle_words, len(words))
                shingles = np.unique(hash_shingles(hash_words(words), width))
                items_by_width[width][1 << len(shingles).bit_length() - 1].append(
                    len(self._items)
                )
                self._items.append((item_id, shingles))
        self._partitions = {
            width: [
                _Partition(block_size, indices, self._signatures(indices))
                for block_size, indices in by_size.items()
            ]
            for width, by_size in items_by_width.items()
        }

    def search(self, texts: list[bytes]) -> pa.Array:
        """Return the (``item_id``, ``containment``) matches for each text."""
        word_hashes = [hash_words(split_normalized_words(text)) for text in texts]
        matches = [[] for _ in texts]
        for width, partitions in self._partitions.items():
            doc_shingles = [hash_shingles(hashes, width) for hashes in word_hashes]
            for doc_index, item_indices in self._candidates(
                doc_shingles, partitions
            ).items():
                matches[doc_index] += self._verified(
                    np.sort(doc_shingles[doc_index]), item_indices
                )
        return pa.array(matches, _MATCHES_TYPE)

    def _signatures(self, item_indices: list[int]) -> np.ndarray:
        return np.stack(
            [
                np.outer(self._multipliers, self._items[i][1]).min(axis=1)
                for i in item_indices
            ],
            axis=1,
        )

    def _candidates(
        self, doc_shingles: list[np.ndarray], partitions: list["_Partition"]
    ) -> dict[int, set[int]]:
        shingles = np.concatenate(doc_shingles)
        offsets = lengths_to_offsets([len(hashes) for hashes in doc_shingles])
        block_starts = [
            np.concatenate(
                [
                    np.arange(start, end, partition.block)
                    for start, end in zip(offsets, offsets[1:])
                ]
            )
            for partition in partitions
        ]
        candidates = defaultdict(set)
        for hash_index, multiplier in enumerate(self._multipliers):
            permuted = shingles * multiplier
            for partition, starts in zip(partitions, block_starts):
                blocks, buckets = partition.collisions(
                    hash_index, np.minimum.reduceat(permuted, starts)
                )
                doc_indices = np.searchsorted(offsets, starts[blocks], side="right") - 1
                for doc_index, bucket in set(
                    zip(doc_indices.tolist(), buckets.tolist())
                ):
                    candidates[doc_index].update(partition.items_in(hash_index, bucket))
        return candidates

    def _verified(
        self, sorted_doc_shingles: np.ndarray, item_indices: set[int]
    ) -> Iterator[tuple[int, float]]:
        for item_index in sorted(item_indices):
            item_id, shingles = self._items[item_index]
            containment = np.mean(
                sorted_doc_shingles.take(
                    np.searchsorted(sorted_doc_shingles, shingles), mode="clip"
                )
                == shingles
            )
            if containment >= self._min_containment:
                yield item_id, containment


class _Partition:
    """Items with a shingle count in ``[block, 2 * block)``, bucketed by MinHash value for each hash function."""

    def __init__(self, block: int, item_indices: list[int], signatures: np.ndarray):
        self.block = block
        self._numbers = np.array(item_indices, np.int32)[np.argsort(signatures, axis=1)]
        buckets = [np.unique(minhashes, return_counts=True) for minhashes in signatures]
        self._minima = [pd.Index(minhashes) for minhashes, _ in buckets]
        self._edges = [lengths_to_offsets(sizes) for _, sizes in buckets]

    def collisions(
        self, hash_index: int, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the MinHash values that match a bucket, and the matching buckets."""
        buckets = self._minima[hash_index].get_indexer(minhashes)
        hits = np.flatnonzero(buckets >= 0)
        return hits, buckets[hits]

    def items_in(self, hash_index: int, bucket: int) -> list[int]:
        """Return the indices of the items in a bucket."""
        start, end = self._edges[hash_index][bucket : bucket + 2]
        return self._numbers[hash_index, start:end].tolist()
