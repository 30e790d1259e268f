import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    assert_same_rows,
    create_corpus_df,
    brute_force_component_roots,
    apply_random_edits,
    sort_distinct_documents,
    edge_case_documents,
    random_text,
    load_sample_documents,
)
from tillwatch.llm.queries import near_duplicates
from tillwatch.llm.simhash import (
    find_covering_positions,
    drop_near_duplicates,
    group_fingerprints,
    cluster_near_duplicates,
)


def reference_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_duplicates(documents):
    fingerprints = {
        document: reference_fingerprint(document[1])
        for document in sort_distinct_documents(documents)
    }
    roots = brute_force_component_roots(
        list(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    return [
        (document[0], fingerprints[document], roots[document][0])
        for document in documents
    ]


def test_clusters_exact_duplicates_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    original = random_text(rng, 300)
    texts = [apply_random_edits(rng, original, i % 7) for i in range(60)] + [
        "a b",
        "A  b",
        "b a",
        "a b c d e",
    ]
    documents = [*enumerate(texts), *edge_case_documents(), (None, original)]
    expected = brute_force_near_duplicates(documents)
    rows = cluster_near_duplicates(create_corpus_df(spark, documents)).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in rows
        ],
        expected,
    )
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 0})
        > 10
    )


def test_keeps_one_row_per_cluster(spark):
    duplicates = [(3, "x y"), (2, "X y"), (2, "X y"), (None, "x y")]
    docs = create_corpus_df(
        spark, [*duplicates, (2, "z"), (None, "w"), (5, None), (6, " ")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [(2, "X y"), (2, "z"), (None, "w"), (5, None)],
    )


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(create_corpus_df(spark, [])).collect() == []


def test_tiling_posting_lists_preserves_connected_components(spark):
    rng, fingerprints = random.Random(2), [0, 2**62 + 12345]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(3, 6)))
        )
    fingerprints = sorted(set(fingerprints))
    expected_roots = brute_force_component_roots(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    members_df = spark.createDataFrame(
        [(member,) for member in fingerprints], "member bigint"
    )
    groups = dict(
        group_fingerprints(members_df, max_distance=4, block_rows=8).collect()
    )
    root_by_group = {
        group: member for member, group in sorted(groups.items(), reverse=True)
    }
    assert {
        member: root_by_group[groups[member]] if member in groups else member
        for member in fingerprints
    } == expected_roots


@pytest.mark.parametrize("shared", range(1, 9))
def test_every_combination_of_shared_positions_contains_a_covering_set(shared):
    covering_sets = find_covering_positions(shared)
    assert all(
        any(covering_set <= set(positions) for covering_set in covering_sets)
        for positions in combinations(range(8), shared)
    )


def test_rejects_max_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="up to a distance of 7"):
        group_fingerprints(spark.range(1).toDF("member"), max_distance=8)


def test_query_matches_brute_force_on_sample_corpus(spark, medium_data):
    cluster_assignments = brute_force_near_duplicates(
        load_sample_documents(medium_data)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in cluster_assignments
    ]
    assert_same_rows(near_duplicates(spark, medium_data).collect(), expected)
