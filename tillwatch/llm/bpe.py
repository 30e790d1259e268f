"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

An ``aggregate`` applies the ranked merges to a word's byte array, looking up pairs in a map literal in the query plan.
It runs on distinct words only. Words from a bounded sample are tokenized once and broadcast as a cache. Documents are
then processed in blocks of a few megabytes: each block becomes one row holding its distinct uncached words, which are
tokenized and reassembled in text order. Documents are never shuffled, so frequent words cause no skew.
"""

import base64
import json
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    arrays_zip,
    concat,
    flatten,
    from_json,
    get,
    inline,
    length,
    lit,
    size,
    transform,
    when,
)

from tillwatch.llm.arrays import let
from tillwatch.llm.batches import (
    to_list_array,
    iter_document_blocks,
    lengths_to_offsets,
    set_default_arrow_batch_bytes,
)
from tillwatch.llm.corpus import select_ids_and_bytes
from tillwatch.llm.splitting import build_character_class_table, split_words
from tillwatch.llm.vocabulary import Vocabulary, merge_by_heap
from tillwatch.llm.words import mix64
from tillwatch.scratch import materialize

_BLOCK_SCHEMA = "doc_ids array<bigint>, texts array<array<int>>, runs array<array<int>>, words array<array<int>>"
# These two limits bound the size of the broadcast word cache.
_MOST_COMMON_WORDS = 1_000_000
_LONGEST_COMMON_WORD = 24
# The aggregate copies a word's array on every merge. Longer words are pre-merged with a heap, giving the same tokens.
_MAX_FOLD_WORD_BYTES = 512
# Hash multiplier that spreads the many pairs of low ids across all buckets of the rank map.
_SCATTER = 613
_BATCH_BYTES = 4 << 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = 2 << 20,
    sample_bytes: int = 128 << 20,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``token_ids``. Null or empty text yields no tokens.

    Each match of the vocabulary's pattern is encoded independently, and text is never parsed as a special token. Larger
    blocks and samples use more memory but re-tokenize fewer words; neither affects the result. To limit worker memory
    use, this sets the session's Arrow batch size limit if it is unset.
    """
    set_default_arrow_batch_bytes(docs.sparkSession, _BATCH_BYTES)
    texts = select_ids_and_bytes(docs)
    word_cache = docs.sparkSession.sparkContext.broadcast(
        _build_common_word_cache(texts, vocabulary, block_bytes, sample_bytes)
    )
    blocks = texts.mapInArrow(
        partial(_pack_blocks, vocabulary, word_cache, block_bytes), _BLOCK_SCHEMA
    )

    def assemble_documents(segments: Column) -> Column:
        return arrays_zip(
            "doc_ids",
            transform("texts", lambda text: transform(text, lambda i: segments[i])),
        )

    tokenized = _tokenize_words(blocks, vocabulary)
    documents = tokenized.select(
        inline(let(concat("runs", "words"), assemble_documents)).alias(
            "doc_id", "parts"
        )
    )
    return documents.select("doc_id", flatten("parts").alias("token_ids"))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, skipping unknown ids. A null array yields null.

    The result is binary because a slice of a text's tokens may end inside a multi-byte character.
    """
    pieces_json = json.dumps(
        [base64.b64encode(piece).decode() for piece in vocabulary.pieces]
    )
    # Casts between binary and string preserve the bytes, so array_join concatenates binary pieces in linear time.
    pieces = from_json(lit(pieces_json), "array<binary>").cast("array<string>")
    return array_join(transform(token_ids, lambda token: get(pieces, token)), "").cast(
        "binary"
    )


def _tokenize_words(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each array of byte ids in the ``words`` column with its BPE token ids."""
    vocab_size = len(vocabulary.pieces)
    mask = (1 << vocab_size.bit_length()) - 1
    # Spark map lookups are linear scans, so the rank map is split into many small hash buckets. For a given left token,
    # every right token maps to a different bucket, so the left token suffices as the key.
    buckets = [[] for _ in range(mask + 1)]
    for (left, right), token in vocabulary.merges().items():
        buckets[left * _SCATTER & mask ^ right].append((left, token - vocab_size))
    # Use a one-row table instead of a literal expression to keep the map out of every query plan string.
    ranks_table = pa.table(
        {"ranks": pa.array([buckets], pa.list_(pa.map_(pa.int32(), pa.int32())))}
    )
    with_ranks = df.withColumn(
        "ranks", df.sparkSession.createDataFrame(ranks_table).scalar()
    )

    def get_rank(left: Column, right: Column) -> Column:
        return get("ranks", (left * _SCATTER).bitwiseAND(mask).bitwiseXOR(right))[left]

    tokenized = transform(
        "words", lambda word: _apply_bpe_merges(word, get_rank, vocab_size)
    )
    return with_ranks.withColumn("words", tokenized).drop("ranks")


def _apply_bpe_merges(
    word: Column, get_rank: Callable[[Column, Column], Column], vocab_size: int
) -> Column:
    """Convert an array of byte ids to tokens by repeatedly merging the leftmost lowest-ranked pair.

    The accumulator is one array in which each token is preceded by the rank of its pair with the previous token. A rank
    is the merged id minus ``vocab_size``, or null if the pair has no merge, so the array's minimum is the next merge.
    """

    def merge_step(acc: Column, _: Column) -> Column:
        def merge_at(start: Column) -> Column:
            merged = acc[start + 2] + vocab_size
            middle = array(
                get_rank(get(acc, start - 1), merged),
                merged,
                get_rank(merged, get(acc, start + 5)),
            )
            return concat(
                F.slice(acc, 1, start), middle, F.slice(acc, start + 6, size(acc))
            )

        # A merge replaces five elements from this index: two tokens and the ranks before, between and after them.
        merge_start = array_position(acc, array_min(acc)).cast("int") - 3
        return when(array_min(acc) < 0, let(merge_start, merge_at)).otherwise(acc)

    initial = transform(
        word, lambda byte, index: array(get_rank(get(word, index - 1), byte), byte)
    )
    return aggregate(
        word, flatten(initial), merge_step, lambda acc: F.filter(acc, lambda x: x >= 0)
    )


def _build_common_word_cache(
    texts: DataFrame, vocabulary: Vocabulary, block_bytes: int, sample_bytes: int
) -> list[bytes]:
    """Return each short ``word`` in a sample of the texts with its ``tokens``, as Parquet bytes (4x smaller)."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        char_classes = build_character_class_table()
        for _, block in iter_document_blocks(batches, block_bytes):
            yield pa.record_batch(
                {"word": split_words(block, char_classes)[0].unique()}
            )

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_ids = vocabulary.byte_ids()
        for (words,) in (batch.columns for batch in batches):
            yield _to_single_row_batch(
                {"spellings": words, "words": _to_byte_id_arrays(words, byte_ids)}
            )

    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    words = texts.sample(min(1.0, sample_bytes / total_bytes), seed=0).mapInArrow(
        extract_words, "word binary"
    )
    short_words = (
        words.filter(length("word") <= _LONGEST_COMMON_WORD)
        .distinct()
        .limit(_MOST_COMMON_WORDS)
    )
    num_partitions = min(
        texts.sparkSession.sparkContext.defaultParallelism,
        1 + min(total_bytes, sample_bytes) // block_bytes,
    )
    packed = short_words.repartition(num_partitions).mapInArrow(
        pack_words, "spellings array<binary>, words array<array<int>>"
    )
    cache_df = _tokenize_words(packed, vocabulary).select(
        inline(arrays_zip("spellings", "words")).alias("word", "tokens")
    )
    files_df = texts.sparkSession.read.load(
        materialize(cache_df).inputFiles(), "binaryFile"
    )
    return [content for (content,) in files_df.select("content").toLocalIterator()]


def _pack_blocks(
    vocabulary: Vocabulary,
    common: Broadcast,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: ``runs`` of known tokens, untokenized ``words``, and ``texts`` as indices into both."""
    char_classes = build_character_class_table()
    look_up = _make_word_lookup(common.value)
    byte_ids = vocabulary.byte_ids()
    get_merges = cache(vocabulary.merges)
    for doc_ids, texts in iter_document_blocks(batches, block_bytes):
        all_words, word_counts = split_words(texts, char_classes)
        dict_encoded = all_words.dictionary_encode()
        words = dict_encoded.dictionary
        is_cached, cached_tokens = look_up(words)
        is_long = pc.binary_length(words).to_numpy() > _MAX_FOLD_WORD_BYTES
        is_pending = ~is_cached & ~is_long

        long_word_tokens = [
            merge_by_heap(word, get_merges())
            for word in _to_byte_id_arrays(words.filter(is_long), byte_ids).to_pylist()
        ]
        word_ids = np.argsort(np.nonzero([is_cached, is_long, is_pending])[1])[
            dict_encoded.indices.to_numpy()
        ]
        runs, segment_ids = _concat_known_word_runs(
            word_ids,
            word_counts,
            pa.concat_arrays(
                [cached_tokens, pa.array(long_word_tokens, cached_tokens.type)]
            ),
        )
        pending_words = _to_byte_id_arrays(words.filter(is_pending), byte_ids)
        yield _to_single_row_batch(
            {
                "doc_ids": doc_ids,
                "texts": segment_ids,
                "runs": runs,
                "words": pending_words,
            }
        )


def _to_single_row_batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: to_list_array(values, [len(values)]) for name, values in columns.items()}
    )


def _concat_known_word_runs(
    word_ids: np.ndarray, word_counts: np.ndarray, known_tokens: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Return the tokens of each run of known words, and each text as the ids of its runs and untokenized words.

    ``word_ids`` lists the words of all texts, and ``word_counts`` gives the number per text. Input ids start with the
    entries of ``known_tokens`` and output ids with the runs; in both, the untokenized words follow.
    """
    is_pending = word_ids >= len(known_tokens)
    text_offsets = lengths_to_offsets(word_counts)
    is_boundary = np.append(is_pending, True) | np.append(True, is_pending)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    first_ids = word_ids[is_boundary[:-1]]
    tokens = known_tokens.take(pa.array(word_ids, mask=is_pending))
    runs = pa.ListArray.from_arrays(tokens.offsets.take(boundaries), tokens.values)
    segment_ids = np.where(
        first_ids < len(known_tokens),
        np.arange(len(runs)),
        first_ids - len(known_tokens) + len(runs),
    )
    return runs, to_list_array(
        segment_ids.astype(np.int32), np.diff(np.searchsorted(boundaries, text_offsets))
    )


def _make_word_lookup(
    parquet_files: list[bytes],
) -> Callable[[pa.Array], tuple[np.ndarray, pa.ListArray]]:
    """Build a lookup function that takes words and returns a cache-hit mask and the tokens of the hits."""
    tables = (
        pq.ParquetFile(pa.BufferReader(file)).read(use_threads=False)
        for file in parquet_files
    )
    word_cache = pa.concat_tables(tables).combine_chunks()
    # Decoding allocates several times the table's size, which Arrow would otherwise retain for the worker's lifetime.
    pa.default_memory_pool().release_unused()
    hashes = np.concatenate(
        [
            np.empty(0, np.int64),
            *(_hash_words(batch["word"]) for batch in word_cache.to_batches(1 << 14)),
        ]
    )
    sort_order = np.argsort(hashes)
    hashes = hashes[sort_order]

    def look_up(words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        # Searching in sorted order improves CPU cache locality.
        query_hashes, inverse = np.unique(_hash_words(words), return_inverse=True)
        positions = np.searchsorted(hashes, query_hashes)[inverse]
        candidates = word_cache.take(
            pc.take(sort_order, pa.array(positions, mask=positions == len(hashes)))
        )
        is_hit = pc.equal(candidates["word"], words).fill_null(False)
        return is_hit.to_numpy(), candidates["tokens"].filter(is_hit).combine_chunks()

    return look_up


def _hash_words(words: pa.Array) -> np.ndarray:
    data, lengths = _flatten_words(words)
    starts = lengths_to_offsets(lengths)[:-1]
    positions = np.arange(len(data)) - np.repeat(starts, lengths)
    return np.add.reduceat(mix64((positions << 8 | data).view(np.uint64)), starts).view(
        np.int64
    )


def _to_byte_id_arrays(words: pa.Array, byte_ids: np.ndarray) -> pa.ListArray:
    """Convert each word to an array of single-byte token ids."""
    data, lengths = _flatten_words(words)
    return to_list_array(byte_ids[data], lengths)


def _flatten_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words and the byte length of each word."""
    (joined,) = pc.binary_join(to_list_array(words, [len(words)]), b"")
    return np.frombuffer(joined.as_py(), np.uint8), pc.binary_length(words).to_numpy()
