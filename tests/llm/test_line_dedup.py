import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tillwatch.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketches,
    within_edit_distance,
)
from tillwatch.llm.line_dedup import dedup_lines
from tillwatch.llm.queries import deduplicated_lines


def brute_force_within_distance(left, right, max_edits):
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    edit_steps = ((0, 1), (1, 0), (1, 1))
    return any(
        brute_force_within_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in edit_steps
    )


def brute_force_dedup_lines(documents, max_edits, min_length):
    first_occurrences = {}
    for document in sort_distinct_documents(documents):
        for line_no, line in enumerate((document[1] or "").split("\n")):
            first_occurrences.setdefault(line.strip(" \t\r"), (document, line_no))

    def are_near_duplicates(left, right):
        return min(len(left), len(right)) >= min_length and brute_force_within_distance(
            left, right, max_edits
        )

    roots = brute_force_component_roots(list(first_occurrences), are_near_duplicates)
    for doc_id, text in documents:
        retained_lines, removed_lines = [], []
        for line_no, line in enumerate((text or "").split("\n")):
            canonical_doc, canonical_line_no = first_occurrences[
                roots[line.strip(" \t\r")]
            ]
            if not line.strip(" \t\r") or (canonical_doc, canonical_line_no) == (
                (doc_id, text),
                line_no,
            ):
                retained_lines.append(line)
            else:
                removed_lines.append((line_no, canonical_doc[0], canonical_line_no))
        yield doc_id, None if text is None else "\n".join(retained_lines), removed_lines


def collect_as_tuples(df):
    return [
        (row.doc_id, row.text, list(map(tuple, row.removed_lines)))
        for row in df.collect()
    ]


@pytest.mark.parametrize(
    ("max_edits", "min_length", "block_rows"), [(2, 20, 512), (3, 6, 4)]
)
def test_dedup_lines_matches_brute_force(spark, max_edits, min_length, block_rows):
    rng = random.Random(max_edits)
    base_lines = [random_text(rng, n_words) for n_words in (1, 2, 3, 3, 4, 9, 40)] + [
        "ab" * 15,
        "",
    ]

    def generate_line():
        return apply_random_edits(
            rng, rng.choice(base_lines), rng.randrange(6)
        ) + rng.choice(["", "", " \r"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(90)
    ]
    documents = [
        *enumerate(texts),
        *edge_case_documents(),
        (None, texts[0]),
        (7, texts[7]),
        (100, "again\n" * 5000),
    ]
    docs = create_corpus_df(spark, documents)
    result = dedup_lines(
        docs, max_edits, min_length, report_as="removed_lines", block_rows=block_rows
    )
    assert result.columns == [*docs.columns, "removed_lines"]
    assert_same_rows(
        collect_as_tuples(result),
        brute_force_dedup_lines(documents, max_edits, min_length),
    )


def test_empty_input_preserves_schema(spark):
    result = dedup_lines(create_corpus_df(spark, []))
    assert (
        result.collect() == [] and result.dtypes == create_corpus_df(spark, []).dtypes
    )


def test_query_matches_brute_force_on_sample_corpus(spark, small_data):
    expected = brute_force_dedup_lines(
        load_sample_documents(small_data), max_edits=2, min_length=20
    )
    assert_same_rows(collect_as_tuples(deduplicated_lines(spark, small_data)), expected)


@settings(max_examples=1000, deadline=None)
@given(
    st.text("abé", max_size=14),
    st.integers(0, 6),
    st.integers(0, 4),
    st.randoms(use_true_random=True),
)
def test_banded_edit_distance_matches_brute_force_and_sketch_bound_holds(
    text, n_edits, max_edits, rng
):
    edited_text = apply_random_edits(rng, text, n_edits)
    assert within_edit_distance(
        text, edited_text, max_edits
    ) == brute_force_within_distance(text, edited_text, max_edits)
    sketch, edited_sketch = bigram_sketches([text, edited_text]).tolist()
    assert (sketch ^ edited_sketch).bit_count() <= SKETCH_BITS_PER_EDIT * n_edits
