import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    assert_same_rows,
    create_corpus_df,
    edge_case_documents,
    random_text,
    load_sample_documents,
)
from tillwatch.llm.bloom import build_filter, probe_levels
from tillwatch.llm.language_model import score_texts, train_language_model
from tillwatch.llm.queries import language_model_scores


def tokens(text):
    return [
        *re.findall(
            "[^\x20\x09-\x0d]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


def bigrams(text):
    return list(zip([None, *tokens(text)], tokens(text)))


def assert_scores_match_ngram_counts(rows, documents, train_documents):
    unigram_counts = Counter(
        token for _, text in train_documents for token in tokens(text)
    )
    bigram_counts = Counter(
        bigram for _, text in train_documents for bigram in bigrams(text)
    )
    smoothed_total = unigram_counts.total() + len(unigram_counts) + 1

    def quantize(count):
        return count and 0.75 * 2 ** count.bit_length() - 0.5

    def bigram_prob(prev_token, token):
        unigram_prob = (quantize(unigram_counts[token]) + 1) / smoothed_total
        return (quantize(bigram_counts[prev_token, token]) + 1000 * unigram_prob) / (
            quantize(unigram_counts[prev_token]) + 1000
        )

    rows_by_key = {(row.doc_id, row.n_tokens): row for row in rows}
    assert len(rows) == len(documents)
    for doc_id, text in documents:
        row = rows_by_key[doc_id, len(tokens(text))]
        assert row.n_known == sum(token in unigram_counts for token in tokens(text))
        assert row.base_score == pytest.approx(
            sum(
                math.log10((unigram_counts[token] + 1) / smoothed_total)
                for token in tokens(text)
            )
        )
        # Bloom filter false positives are the only expected source of error.
        assert row.score == pytest.approx(
            sum(math.log10(bigram_prob(*bigram)) for bigram in bigrams(text)),
            rel=0.01,
            abs=1,
        )


def test_query_matches_ngram_counts_on_sample_corpus(spark, medium_data):
    documents = load_sample_documents(medium_data)
    train_documents = [
        (doc_id, text)
        for doc_id, text in documents
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    rows = language_model_scores(spark, medium_data).collect()
    assert_scores_match_ngram_counts(rows, documents, train_documents)
    assert {row.doc_id for row in rows if not row.held_out} == {
        doc_id for doc_id, _ in train_documents
    }
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for _, text in train_documents)
    }


def test_edge_case_scores_match_with_and_without_broadcast(spark):
    train_documents = edge_case_documents()
    documents = [*train_documents, (1, "never SEEN before")]
    model = train_language_model(
        create_corpus_df(spark, train_documents), shard_bytes=20_000
    )
    broadcast_rows = score_texts(create_corpus_df(spark, documents), model).collect()
    assert model.shard_count > 10
    assert_scores_match_ngram_counts(broadcast_rows, documents, train_documents)
    assert_same_rows(
        score_texts(
            create_corpus_df(spark, documents), model, broadcast_bytes=0
        ).collect(),
        broadcast_rows,
    )


def test_empty_shards_return_zero_counts(spark):
    model = train_language_model(
        create_corpus_df(spark, [(1, "a" * 40)]), shard_bytes=1
    )
    docs = create_corpus_df(spark, [(2, random_text(random.Random(1), 50))])
    assert (
        score_texts(docs, model, broadcast_bytes=0).collect()
        == score_texts(docs, model).collect()
    )


def test_higher_order_model_uses_longer_context(spark):
    train_df = create_corpus_df(spark, enumerate(["a b c", "d b e"] * 100))
    docs = create_corpus_df(spark, [(1, "a b c"), (2, "a b e")])

    def compute_score_margin(order):
        seen, unseen = (
            score_texts(docs, train_language_model(train_df, order), prior=1)
            .sort("doc_id")
            .collect()
        )
        return seen.score - unseen.score

    assert compute_score_margin(2) == 0 and compute_score_margin(3) > 2


def test_empty_tables(spark):
    model = train_language_model(create_corpus_df(spark, []))
    assert score_texts(create_corpus_df(spark, []), model).collect() == []
    assert tuple(score_texts(create_corpus_df(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = rng.zipf(1.5, 50_000) % 2**40 + 1
    expected_levels = np.array(
        [int(count).bit_length() for count in counts] + [0] * 50_000
    )
    actual_levels = probe_levels(build_filter(keys[:50_000], counts), keys)
    assert (actual_levels >= expected_levels).all() and np.mean(
        actual_levels > expected_levels
    ) < 0.015
