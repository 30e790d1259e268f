import hashlib

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.texts import (
    assert_same_rows,
    create_corpus_df,
    edge_case_documents,
    load_sample_documents,
)
from tillwatch.llm.corpus import load
from tillwatch.scratch import materialize


def run_stages_individually(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(materialize(stage(spark, results[-1], data_dir)))
    *stage_inputs, tokenized = (result.collect() for result in results)
    digests = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in stage_inputs[-1]
    ]
    assert_same_rows([(row.doc_id, row.decoded_sha256) for row in tokenized], digests)
    return stage_inputs, tokenized


def build_full_schema_corpus(spark, documents):
    null_columns = {"lang": "string", "source": "string", "n_chars": "bigint"}
    return create_corpus_df(spark, documents).withColumns(
        {name: lit(None).cast(dtype) for name, dtype in null_columns.items()}
    )


def test_each_stage_processes_previous_stage_output(spark, medium_data):
    stage_inputs, tokenized = run_stages_individually(
        spark, load(spark, medium_data, "documents"), medium_data
    )
    _, quality_filtered, line_deduped, doc_deduped, decontaminated = (
        {row.doc_id: row.text for row in rows} for rows in stage_inputs
    )

    labels = load(spark, medium_data, "labels").collect()
    assert sum(
        (row.doc_id in quality_filtered) != row.quality for row in labels
    ) <= 0.02 * len(labels)

    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert (
        line_deduped.keys() == quality_filtered.keys()
        and line_deduped != quality_filtered
        and len(lines) == len(set(lines))
    )
    assert all(row.n_chars == len(row.text) for row in stage_inputs[2])

    assert doc_deduped.items() < line_deduped.items()
    assert (
        0.99 * len(set(line_deduped.values()))
        <= len(doc_deduped)
        == len(set(doc_deduped.values()))
    )

    items = [row.text for row in load(spark, medium_data, "benchmark").collect()]
    assert decontaminated.items() < doc_deduped.items() and len(
        decontaminated
    ) > 0.95 * len(doc_deduped)
    assert not any(item in text for item in items for text in decontaminated.values())

    assert_same_rows(corpus_pipeline.run(spark, medium_data).collect(), tokenized)


def test_all_stages_handle_empty_input(spark, small_data):
    assert (
        run_stages_individually(spark, build_full_schema_corpus(spark, []), small_data)[
            1
        ]
        == []
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_good_documents, [9001, 9002, 9003, None]),
        (corpus_pipeline.remove_repeated_lines, []),
        (corpus_pipeline.remove_near_duplicates, [9002, 9003, 9005, None]),
        (corpus_pipeline.remove_benchmark_leaks, []),
        (corpus_pipeline.tokenize, []),
    ],
)
def test_each_stage_handles_edge_case_documents(spark, small_data, stage, dropped):
    edge_cases = edge_case_documents()[:10]
    result = stage(
        spark,
        build_full_schema_corpus(
            spark, [*load_sample_documents(small_data), *edge_cases]
        ),
        small_data,
    )
    retained_rows = (
        result.filter(col("doc_id").isNull() | (col("doc_id") > 9000))
        .select("doc_id")
        .collect()
    )
    assert_same_rows(
        [*retained_rows, *((doc_id,) for doc_id in dropped)],
        [(doc_id,) for doc_id, _ in edge_cases],
    )
