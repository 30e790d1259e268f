import math
import random
import zlib
from itertools import combinations

from pyspark.sql.functions import lit

from tests.llm.texts import (
    assert_same_rows,
    create_corpus_df,
    apply_random_edits,
    edge_case_documents,
    random_text,
)
from tillwatch.llm.digests import (
    MAX_DISTANCE,
    digest_distance,
    digest,
    digest_similarity,
)


def reference_digest(text: str | None) -> str:
    data = (text or "").encode()
    bucket_counts = [0] * 128
    padded = bytes(4) + data
    for start in range(len(data)):
        for salt, (byte_a, byte_b) in enumerate(
            combinations(padded[start : start + 4], 2), 1
        ):
            triplet_hash = (
                byte_a * 0x9E3779B1
                + byte_b * 0x85EBCA77
                + data[start] * 0xC2B2AE3D
                + salt * 0x27D4EB2F
            )
            bucket_counts[triplet_hash % 2**32 >> 25] += 1
    q1, q2, q3 = (sorted(bucket_counts)[index] for index in (31, 63, 95))
    codes = "".join(
        str((count > q1) + (count > q2) + (count > q3)) for count in bucket_counts
    )
    ratios = "".join(f"{15 * quartile // max(q3, 1):x}" for quartile in (q1, q2))
    return f"{zlib.crc32(data) % 256:02x}{int(math.log(len(data) + 1, 1.3)):02x}{ratios}{int(codes, 4):064x}"


def test_digest_matches_reference_implementation(spark):
    documents = [
        *edge_case_documents(),
        (1, random_text(random.Random(1), 45_000)),
        (2, "a" * 500),
    ]
    actual = create_corpus_df(spark, documents).select("doc_id", digest()).collect()
    assert_same_rows(
        actual, [(doc_id, reference_digest(text)) for doc_id, text in documents]
    )
    assert create_corpus_df(spark, []).select(digest()).collect() == []


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(2)
    text = random_text(rng, 400)
    variants_df = create_corpus_df(
        spark,
        enumerate(
            [
                text,
                apply_random_edits(rng, text, 5),
                apply_random_edits(rng, text, 150),
                random_text(rng, 400),
                "",
            ]
        ),
    )
    scores = [
        score
        for (score,) in variants_df.select(
            digest_similarity(digest(), digest(lit(text)))
        ).collect()
    ]
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and scores == sorted(set(scores), reverse=True)
    )


def test_distance_sums_header_and_bucket_costs_and_is_bounded(spark):
    base_digest = "001044" + "00" * 32
    expected_distances = {
        base_digest: 0,
        "ff1044" + "00" * 32: 1,
        "001144" + "00" * 32: 1,
        "001346" + "00" * 32: 24 + 12,
        "001044" + "1b" + "00" * 31: 1 + 2 + 6,
        "001044" + "ff" * 32: MAX_DISTANCE,
        None: None,
    }
    digests_df = create_corpus_df(spark, enumerate(expected_distances))
    actual = digests_df.select(
        digest_distance("text", lit(base_digest)),
        digest_distance(lit(base_digest), "text"),
    ).collect()
    assert [tuple(row) for row in actual] == [
        (distance, distance) for distance in expected_distances.values()
    ]
