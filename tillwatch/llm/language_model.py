"""Score texts with an n-gram language model whose quantised counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted. The counts are hash-partitioned into shards of bounded size, with one
filter per shard, so the model scales with the corpus while no task holds more than one shard. A model within the size
limit is broadcast, and texts are scored without a shuffle. A larger model stays a table, and lookup keys are shuffled
to its shards.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, monotonically_increasing_id

from tillwatch.llm.batches import (
    to_list_array,
    limit_arrow_batch_bytes,
    iter_document_blocks,
)
from tillwatch.llm.bloom import build_filter, levels_to_counts, probe_levels
from tillwatch.llm.corpus import select_ids_and_bytes
from tillwatch.llm.ngrams import (
    Smoothing,
    is_unigram,
    extract_ngrams,
    compute_text_scores,
)
from tillwatch.scratch import leaves_only_result, materialize

_COUNTING_BYTES, _SCORING_BYTES = 8 << 20, 2 << 20
_SHARD_CONTENT_COLUMNS = ["filter", "token_keys", "token_counts"]
_SHARD_SCHEMA = "shard bigint, tokens bigint, vocabulary bigint, filter binary, token_keys binary, token_counts binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Exact counts (unigrams only) and Bloom filter levels for an array of keys.
_LookupResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A materialized table of shards, each with a Bloom filter and exact unigram counts, plus model-wide totals."""

    shards: DataFrame
    shard_count: int
    order: int
    tokens: int
    vocabulary: int
    size_bytes: int


def train_language_model(
    docs: DataFrame, order: int = 2, shard_bytes: int = 16 << 20
) -> LanguageModel:
    """Count all n-grams up to ``order`` in ``docs``, using ``order`` shards per ``shard_bytes`` of text.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty text yields only
    the end token. Rows are not deduplicated. Tokens are identified by 63-bit hashes.
    """
    texts = select_ids_and_bytes(docs)
    shard_count = math.ceil(
        order * (texts.agg(F.sum(length("text"))).first()[0] or 1) / shard_bytes
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order, shard_count),
        "shard bigint, keys binary, counts binary",
    )
    with limit_arrow_batch_bytes(docs.sparkSession, _COUNTING_BYTES):
        shards = materialize(
            partial_counts.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
        )
    size_bytes = sum(length(column).cast("bigint") for column in _SHARD_CONTENT_COLUMNS)
    totals = shards.agg(F.sum("tokens"), F.sum("vocabulary"), F.sum(size_bytes)).first()
    return LanguageModel(shards, shard_count, order, *(total or 0 for total in totals))


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    prior: float = 1000.0,
    broadcast_bytes: int = 192 << 20,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score``.

    ``score`` is the log10 probability of the full text under the filter's counts. Each order is smoothed towards the
    next lower order: P(w | h) = (c(hw) + prior * P(w | shorter h)) / (c(h) + prior). ``base_score`` is the baseline, an
    add-one smoothed unigram model with exact counts. A model trained on no text returns 0 for both.

    The model is broadcast only if its size is at most ``broadcast_bytes``. The result is the same either way.
    """
    score = partial(
        _score_block,
        model.order,
        model.shard_count,
        Smoothing(model.tokens, model.vocabulary, prior),
    )
    if model.size_bytes > broadcast_bytes:
        return _score_with_shard_lookups(select_ids_and_bytes(docs), model, score)
    rows = model.shards.select("shard", *_SHARD_CONTENT_COLUMNS).toLocalIterator(
        prefetchPartitions=True
    )
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        {shard: content for shard, *content in rows}
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_document_blocks(batches, _SCORING_BYTES):
            yield score(
                doc_ids,
                texts,
                lambda shard, keys: _look_up_keys(
                    broadcast_shards.value.get(shard), keys
                ),
            )

    with limit_arrow_batch_bytes(docs.sparkSession, _SCORING_BYTES):
        scores = materialize(
            select_ids_and_bytes(docs).mapInArrow(score_partition, _SCORES_SCHEMA)
        )
    broadcast_shards.destroy()
    return scores


@leaves_only_result
def _score_with_shard_lookups(
    texts: DataFrame, model: LanguageModel, score: Callable[..., pa.RecordBatch]
) -> DataFrame:
    """Score texts with one lookup of deduplicated keys per block and shard, so frequent n-grams cause no skew."""
    order = model.order
    shard_count = model.shard_count

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, block in iter_document_blocks(batches, _SCORING_BYTES):
            yield pa.record_batch(
                {"doc_ids": to_list_array(doc_ids, [len(block)]), "texts": [block]}
            )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block_texts in zip(
                batch["block"].to_pylist(), batch["texts"]
            ):
                keys, _ = np.unique(
                    extract_ngrams(block_texts.as_py(), order).keys, return_counts=True
                )
                shards, key_slices = zip(*_split_by_shard(keys, shard_count))
                packed_keys = [keys[key_slice].tobytes() for key_slice in key_slices]
                yield pa.record_batch(
                    {
                        "block": [block_id] * len(shards),
                        "shard": shards,
                        "keys": packed_keys,
                    }
                )

    def query_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        content = (
            [shard[name][0].as_py() for name in _SHARD_CONTENT_COLUMNS]
            if len(shard)
            else None
        )
        results = [
            _look_up_keys(content, np.frombuffer(keys.as_py(), np.uint64))
            for keys in requests["keys"]
        ]
        exact_counts, levels = (
            pa.array([result[i].tobytes() for result in results], pa.binary())
            for i in (0, 1)
        )
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "exact": exact_counts,
                "levels": levels,
            }
        )

    def score_from_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        by_shard = {
            row["shard"]: (
                np.frombuffer(row["exact"], np.int64),
                np.frombuffer(row["levels"], np.int8),
            )
            for row in responses.to_pylist()
        }
        return pa.table(
            score(
                block["doc_ids"][0].values,
                block["texts"][0].as_py(),
                lambda shard, _: by_shard[shard],
            )
        )

    packed = texts.mapInArrow(pack_blocks, "doc_ids array<bigint>, texts array<binary>")
    blocks = materialize(packed.withColumn("block", monotonically_increasing_id()))
    requests_df = blocks.mapInArrow(
        build_requests, "block bigint, shard bigint, keys binary"
    )
    cogrouped = requests_df.groupBy("shard").cogroup(model.shards.groupBy("shard"))
    responses_df = cogrouped.applyInArrow(
        query_shard, "block bigint, shard bigint, exact binary, levels binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(materialize(responses_df).groupBy("block"))
        .applyInArrow(score_from_responses, _SCORES_SCHEMA)
    )


def _split_by_shard(keys: np.ndarray, shard_count: int) -> list[tuple[int, slice]]:
    """Partition sorted keys by shard, returning a (shard id, slice of ``keys``) pair for each shard with keys."""
    shards = (keys >> 32) * shard_count >> 32
    offsets = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(keys)]
    return [
        (int(shards[start]), slice(start, end))
        for start, end in zip(offsets, offsets[1:])
    ]


def _count_ngrams(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_document_blocks(batches, _COUNTING_BYTES):
        keys, counts = np.unique(extract_ngrams(texts, order).keys, return_counts=True)
        shards, key_slices = zip(*_split_by_shard(keys, shard_count))
        packed_keys, packed_counts = (
            [values[key_slice].tobytes() for key_slice in key_slices]
            for values in (keys, counts)
        )
        yield pa.record_batch(
            {"shard": shards, "keys": packed_keys, "counts": packed_counts}
        )


def _build_shard(
    shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        batch_keys = np.frombuffer(b"".join(batch["keys"].to_pylist()), np.uint64)
        batch_counts = np.frombuffer(b"".join(batch["counts"].to_pylist()), np.int64)
        keys, inverse = np.unique(
            np.concatenate([keys, batch_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, batch_counts])).astype(
            np.int64
        )
    token_keys = keys[is_unigram(keys)]
    token_counts = counts[is_unigram(keys)]
    content = (
        values.tobytes()
        for values in (build_filter(keys, counts), token_keys, token_counts)
    )
    totals = {
        "shard": shard[0].as_py(),
        "tokens": int(token_counts.sum()),
        "vocabulary": len(token_keys),
    }
    yield pa.RecordBatch.from_pylist(
        [totals | dict(zip(_SHARD_CONTENT_COLUMNS, content))]
    )


def _look_up_keys(
    shard_content: Sequence[bytes] | None, keys: np.ndarray
) -> _LookupResult:
    exact_counts = np.zeros(len(keys), np.int64)
    if shard_content is None:
        return exact_counts, np.zeros(len(keys), np.int8)
    filter_bits, token_keys, token_counts = map(
        np.frombuffer, shard_content, (np.uint8, np.uint64, np.int64)
    )
    if len(token_keys):
        unigram_indices = np.flatnonzero(is_unigram(keys))
        positions = np.minimum(
            np.searchsorted(token_keys, keys[unigram_indices]), len(token_keys) - 1
        )
        exact_counts[unigram_indices] = np.where(
            token_keys[positions] == keys[unigram_indices], token_counts[positions], 0
        )
    return exact_counts, probe_levels(filter_bits, keys)


def _score_block(
    order: int,
    shard_count: int,
    smoothing: Smoothing,
    doc_ids: pa.Array,
    texts: list[bytes],
    look_up: Callable[[int, np.ndarray], _LookupResult],
) -> pa.RecordBatch:
    ngrams = extract_ngrams(texts, order)
    keys, inverse = np.unique(ngrams.keys, return_inverse=True)
    results = [
        look_up(shard, keys[key_slice])
        for shard, key_slice in _split_by_shard(keys, shard_count)
    ]
    exact_counts, levels = map(np.concatenate, zip(*results))
    scores = compute_text_scores(
        ngrams.edges,
        exact_counts[inverse[0]],
        levels_to_counts(levels)[inverse],
        smoothing,
    )
    return pa.record_batch({"doc_id": doc_ids, **scores})
