"""Cluster near duplicates from the posting lists of an inverted index without shuffling candidate pairs."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.llm.batches import rebatch_by_key
from tillwatch.operators.components import connected_groups
from tillwatch.operators.skew import salted_join
from tillwatch.scratch import materialize

# Takes a batch of members and returns a comparator that maps two arrays of row indices to a mask of matching pairs.
ComparatorFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

BLOCK_ROWS = 512


def cluster_within_posting_lists(
    postings: DataFrame,
    comparator_factory: ComparatorFactory,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare members within each posting list and return the matches' connected components as (``member``, ``group``).

    ``postings`` must have integer ``list_id`` and ``member`` columns, plus any columns the comparator reads. A list
    longer than ``block_rows`` is split into blocks, and each pair of blocks forms a tile, so long lists are compared
    exhaustively with the work spread across tasks. Each task skips pairs it has already connected and emits one row
    per matched member instead of one per matching pair.
    """
    list_sizes = postings.groupBy("list_id").count().filter(col("count") > 1)
    block_counts = materialize(
        list_sizes.select("list_id", ceil(col("count") / block_rows).alias("blocks"))
    )
    joined = salted_join(postings, block_counts, ["list_id"], salt_by="member")
    replicated = joined.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    block_id = pmod(xxhash64("member"), "blocks")
    tile_id = xxhash64(
        "list_id", least(block_id, "other"), greatest(block_id, "other")
    ).alias("tile")
    tiled = (
        replicated.select(tile_id, *postings.drop("list_id").columns)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _link_tiles(tiles, comparator_factory)
            for tiles in rebatch_by_key(batches, "tile")
        )

    return connected_groups(
        tiled.mapInArrow(link_partition, "member bigint, link bigint")
    )


def find_earliest_per_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each ``member`` in ``groups`` with the minimum ``first`` of its group as ``earliest``."""
    group_members = materialize(
        groups.join(members.select("member", "first"), "member")
    )
    earliest = group_members.groupBy("group").agg(F.min("first").alias("earliest"))
    return salted_join(group_members, earliest, ["group"], salt_by="member").select(
        "member", "earliest"
    )


def _link_tiles(
    tiles: pa.RecordBatch, comparator_factory: ComparatorFactory
) -> pa.RecordBatch:
    """Link matching members within each tile by comparing rows at increasing offsets, vectorised across tiles."""
    members, first_rows, row_to_member = np.unique(
        tiles["member"].to_numpy(), return_index=True, return_inverse=True
    )
    compare_pairs = comparator_factory(tiles.take(first_rows))
    tile_ids = tiles["tile"].to_numpy()
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    roots = np.arange(len(members))
    rows = np.arange(len(tile_ids))
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            break
        left = row_to_member[rows]
        right = row_to_member[rows + offset]
        unconnected = np.flatnonzero(roots[left] != roots[right])
        matches = unconnected[compare_pairs(left[unconnected], right[unconnected])]
        roots = _union_roots(roots, left[matches], right[matches])
    has_match = np.bincount(roots)[roots] > 1
    return pa.record_batch(
        {"member": members[has_match], "link": members[roots[has_match]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components with vectorised union-find: attach each higher root to the lower one, then compress paths."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
