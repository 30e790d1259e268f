import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    assert_same_rows,
    create_corpus_df,
    apply_random_edits,
    sort_distinct_documents,
    edge_case_documents,
    random_text,
    load_sample_documents,
)
from tillwatch.llm import repeats
from tillwatch.llm.queries import repeated_passages
from tillwatch.llm.repeats import remove_duplicate_substrings
from tillwatch.llm.suffixes import compute_bucket_pointers, split_by_divergence
from tillwatch.scratch import materialize_counted


def brute_force_repeats(documents, min_bytes):
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(documents):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained_bytes,
        )
    return [results[document] for document in documents]


def assert_matches_brute_force(spark, documents, min_bytes, **options):
    rows = remove_duplicate_substrings(
        create_corpus_df(spark, documents), min_bytes, **options
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in rows
    ]
    assert_same_rows(actual, brute_force_repeats(documents, min_bytes))


@pytest.mark.parametrize("bucket_bytes", [1 << 17, 300])
def test_deduplicates_exact_copies_shared_passages_and_periodic_text(
    spark, bucket_bytes
):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 12_000)
    texts = [
        f"{random_text(rng, 9)}{passage[rng.randrange(40) : rng.randrange(120, 300)]}{random_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [
        passage,
        passage,
        apply_random_edits(rng, passage, 2),
        "a" * 100,
        "b" * 101,
        "é😀" * 20_000,
    ]
    one_byte_short = "0123456789" * 9 + "ABCDEFGHI"
    texts += [
        long_text + long_text[-900:],
        f"<{one_byte_short}>",
        f"[{one_byte_short}]",
        passage[:60],
        passage[60:120],
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark,
        [*enumerate(texts), *edge_case_documents(), (None, passage)],
        100,
        bucket_bytes=bucket_bytes,
    )


@pytest.mark.parametrize(("min_bytes", "bucket_bytes"), [(8, 1 << 17), (13, 100)])
def test_handles_frequent_suffix_ties_in_binary_alphabet(
    spark, min_bytes, bucket_bytes
):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(80)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), min_bytes, bucket_bytes=bucket_bytes
    )


def test_buckets_skewed_by_common_passage_are_split_in_one_iteration(
    spark, monkeypatch
):
    overfull_counts = []

    def materialize_spy(df):
        materialized_df, row_count = materialize_counted(df)
        if "overfull" in df.columns:
            overfull_counts.append(row_count)
        return materialized_df, row_count

    monkeypatch.setattr(repeats, "materialize_counted", materialize_spy)
    rng = random.Random(2)
    passage = random_text(rng, 30)
    texts = [passage + rng.randbytes(50).hex() for _ in range(400)]
    assert_matches_brute_force(spark, list(enumerate(texts)), 100, bucket_bytes=10_000)
    assert overfull_counts[0] > 0 and overfull_counts[1:] == [0]


def test_equal_suffixes_have_same_divergence_regardless_of_position():
    rng, divergences = random.Random(3), {}
    candidate_pivots = [bytes(rng.choices(b"ab", k=60)) for _ in range(3)]
    for batch_size in (1, 2, 50, 300):
        passages = [
            bytes(rng.choices(b"ab", k=rng.randrange(12, 40)))
            for _ in range(batch_size)
        ]
        pivots = rng.choices(candidate_pivots, k=batch_size)
        for passage, pivot, segments in zip(
            passages, pivots, split_by_divergence(passages, pivots, 12, 8).to_pylist()
        ):
            suffixes = [
                (segment["offset"] + shift, segment["departure"])
                for segment in segments
                for shift in range(segment["length"] - 11)
            ]
            assert [start for start, _ in suffixes] == list(range(len(passage) - 11))
            for start, divergence in suffixes:
                assert (
                    divergences.setdefault(
                        (pivot, passage[start : start + 12]), divergence
                    )
                    == divergence
                )


def test_empty_input_has_no_duplicate_substrings(spark):
    assert_matches_brute_force(spark, [], 100)


def test_query_matches_brute_force_on_sample_corpus(spark, small_data):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(
            load_sample_documents(small_data), 100
        )
    ]
    assert_same_rows(repeated_passages(spark, small_data).collect(), expected)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", bytes(9), b"ab" * 4]), min_size=1).map(
        b"".join
    ),
    st.integers(8, 40),
)
def test_bucket_pointers_order_suffixes_lexicographically(data, depth):
    suffix_lengths = len(data) - np.arange(len(data))
    pointers = compute_bucket_pointers(data, suffix_lengths, depth)
    suffix_starts = np.flatnonzero(suffix_lengths >= depth)
    prefixes = [data[start : start + depth] for start in suffix_starts]
    ranks = np.unique(pointers[suffix_starts], return_inverse=True)[1]
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]
