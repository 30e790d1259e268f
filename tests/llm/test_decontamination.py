import random
import re

import pytest

from tests.llm.texts import (
    assert_same_rows,
    create_corpus_df,
    edge_case_documents,
    random_text,
    load_sample_documents,
)
from tillwatch.llm.corpus import SCHEMAS, load
from tillwatch.llm.decontamination import contamination, decontaminate
from tillwatch.llm.queries import benchmark_contamination


def brute_force_contamination(documents, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").casefold())

    def build_shingles(words, width):
        return set(zip(*(words[offset:] for offset in range(width))))

    tokenized_items = [
        (item_id, min(5, len(tokenize(text))), tokenize(text))
        for item_id, text in set(items)
        if tokenize(text)
    ]
    for doc_id, text in documents:
        doc_shingles = {
            width: build_shingles(tokenize(text), width) for width in range(1, 6)
        }
        containment_scores = [
            (
                item_id,
                len(build_shingles(words, width) & doc_shingles[width])
                / len(build_shingles(words, width)),
            )
            for item_id, width, words in tokenized_items
        ]
        matches = sorted(
            (match for match in containment_scores if match[1] >= 0.8), key=repr
        )
        yield doc_id, bool(matches), max(
            (containment for _, containment in matches), default=0.0
        ), matches


def collect_as_tuples(df):
    return [
        (*row[:3], sorted(map(tuple, row.matches), key=repr)) for row in df.collect()
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_contamination_matches_brute_force_across_item_and_document_lengths(
    spark, shard_bytes
):
    rng = random.Random(1)
    items = list(
        enumerate(random_text(rng, n_words) for n_words in (3, 5, 6, 14, 24, 54, 304))
    )
    items += [items[3], (None, random_text(rng, 20)), (50, None), (51, " ... ")]
    texts = []
    for _, item in items[:9]:
        words = item.split()
        threshold_words = 4 + (len(words) - 4) * 4 // 5
        halves = " ".join(words[: len(words) // 2 + 2]), " ".join(
            words[len(words) // 2 - 2 :]
        )
        texts += [
            item,
            f"{random_text(rng, 9000)} “{item.upper().replace(' ', ',\n')}” {random_text(rng, 50)}",
            f"{random_text(rng, 70)} {' '.join(words[:threshold_words])}",
            f"{random_text(rng, 70)} {' '.join(words[: threshold_words - 1])}",
            f"{halves[1]} {random_text(rng, 900)} {halves[0]}",
        ]
    documents = [
        *enumerate(texts),
        *edge_case_documents(),
        (None, items[4][1] + " " + items[5][1]),
        (0, texts[0]),
    ]
    benchmark = spark.createDataFrame(items, SCHEMAS["benchmark"])
    result = contamination(
        create_corpus_df(spark, documents), benchmark, shard_bytes=shard_bytes
    )
    assert_same_rows(
        collect_as_tuples(result), brute_force_contamination(documents, items)
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = create_corpus_df(
        spark,
        [
            (1, "so a b c d e f."),
            (1, "clean"),
            (None, "A B C D E F"),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    decontaminated_df = decontaminate(
        docs, spark.createDataFrame([(7, "a b c d e f")], SCHEMAS["benchmark"])
    )
    assert decontaminated_df.columns == docs.columns
    assert_same_rows(
        decontaminated_df.select("doc_id", "text").collect(),
        [(1, "clean"), (None, None), (2, ""), (2, "")],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark = spark.createDataFrame([(7, "a b")], SCHEMAS["benchmark"])
    assert contamination(create_corpus_df(spark, []), benchmark).collect() == []
    assert collect_as_tuples(
        contamination(create_corpus_df(spark, [(1, "a b")]), benchmark.limit(0))
    ) == [(1, False, 0.0, [])]


def test_query_matches_brute_force_on_sample_corpus(spark, medium_data):
    items = list(map(tuple, load(spark, medium_data, "benchmark").collect()))
    expected = list(
        brute_force_contamination(load_sample_documents(medium_data), items)
    )
    assert any(contaminated for _, contaminated, _, _ in expected)
    assert_same_rows(
        collect_as_tuples(benchmark_contamination(spark, medium_data)), expected
    )
