import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import create_corpus_df, edge_case_documents, random_text
from tillwatch.llm import queries
from tillwatch.llm.corpus import load
from tillwatch.llm.crf import ChainField, SequenceBatch
from tillwatch.llm.factorization import FactorizationMachine, SparseBinaryMatrix
from tillwatch.llm.learning import labelled_sample
from tillwatch.llm.quality import line_scores, quality_score, train_quality
from tillwatch.llm.toxicity import toxicity_score, train_toxicity

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
)
def test_holdout_recall_is_high_for_both_classes(
    spark, large_data, query, label, folds, fold, threshold
):
    rows = (
        query(spark, large_data)
        .join(load(spark, large_data, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == load(spark, large_data, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    for true_label in (0, 1):
        holdout_rows = [
            row for row in rows if row.held_out and row[label] == true_label
        ]
        assert np.mean([row.predicted == true_label for row in holdout_rows]) > 0.9
        # Exclude noisy labels: some low-quality sample documents are labelled toxic but no longer contain an insult.
        reliable_rows = [
            row
            for row in holdout_rows
            if (label, true_label, row.quality) != ("toxic", 1, 0)
        ]
        assert np.mean([row.predicted == true_label for row in reliable_rows]) > 0.95


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_toxicity, toxicity_score), (train_quality, quality_score)],
)
def test_training_and_scoring_handle_edge_case_documents_and_labels(
    spark, train, score
):
    documents = edge_case_documents()
    labels = [(doc_id, i % 2, i % 2) for i, (doc_id, _) in enumerate(documents)]
    docs = create_corpus_df(spark, documents)
    model = train(
        docs,
        spark.createDataFrame(
            [*labels, (9004, None, None), (9004, 7, 7), (5, 1, 1)], LABELS_SCHEMA
        ),
    )
    rows = docs.select("doc_id", score(model).alias("value")).collect()
    assert len(rows) == len(documents) and all(0 <= row.value <= 1 for row in rows)
    assert len({row.value for row in rows if row.doc_id in (9001, 9002, 9003)}) == 1
    assert len({row.value for row in rows if row.doc_id == 9005}) == 1


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_toxicity, toxicity_score), (train_quality, quality_score)],
)
def test_empty_training_set_gives_neutral_score(spark, train, score):
    model = train(create_corpus_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert create_corpus_df(spark, []).select(score(model)).collect() == []
    assert (
        create_corpus_df(spark, [(1, "Some words.")]).select(score(model)).first()[0]
        == 0.5
    )


def test_labelled_sample_respects_limits_regardless_of_partitioning(spark):
    docs = create_corpus_df(
        spark, [(doc_id, f"text number {doc_id:08}") for doc_id in range(300)]
    )
    labels = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id in range(300)], LABELS_SCHEMA
    )

    def sample_texts(df, max_examples, max_bytes):
        return sorted(
            row.text
            for row in labelled_sample(
                df, labels, "quality", max_examples, max_bytes
            ).collect()
        )

    count_limited = sample_texts(docs, 25, 10**6)
    assert len(count_limited) == 25 and count_limited == sample_texts(
        docs.repartition(7), 100, 25 * 20
    )


def test_toxicity_model_learns_pairwise_word_interactions(spark):
    # Synthetic phrases: each insult is toxic with only one group, which a linear model cannot represent.
    phrase_labels = {
        "grumpy elves": 1,
        "smelly trolls": 1,
        "grumpy trolls": 0,
        "smelly elves": 0,
        "grumpy": 0,
        "elves": 0,
    }
    rng = random.Random(1)
    phrases = list(phrase_labels) * 60
    docs = create_corpus_df(
        spark,
        [
            (doc_id, f"{phrase}, {random_text(rng, 3)}")
            for doc_id, phrase in enumerate(phrases)
        ],
    )
    labels = spark.createDataFrame(
        [(doc_id, 1, phrase_labels[phrase]) for doc_id, phrase in enumerate(phrases)],
        LABELS_SCHEMA,
    )
    padded_phrases = [
        f"“{phrase.upper()}”".replace(" ", " 7" * 20_000 + " ")
        for phrase in phrase_labels
    ]
    scores = (
        create_corpus_df(spark, enumerate(padded_phrases))
        .select(toxicity_score(train_toxicity(docs, labels)))
        .collect()
    )
    assert [int(score >= 0.7) for (score,) in scores] == list(phrase_labels.values())


def test_factorization_machine_sums_pairwise_dot_products():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(3, 6)))
    active_features = [0, 2, 3, 5]
    interaction_term = sum(
        a @ b for a, b in itertools.combinations(model.factors.T[active_features], 2)
    )
    log_odds = np.array(
        [0.3, 0.3 + model.weights[active_features].sum() + interaction_term]
    )
    actual = model.probabilities(
        SparseBinaryMatrix(2, np.ones(4, int), np.array(active_features))
    )
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_quality_score_is_byte_weighted_mean_of_line_scores(spark, medium_data):
    model = train_quality(
        load(spark, medium_data, "documents"), load(spark, medium_data, "labels")
    )
    rng = random.Random(2)
    lines = [random_text(rng, 40) for _ in range(6)] + [
        random_text(rng, 20).replace(" ", "$$$ ") + "###" for _ in range(6)
    ]
    docs = create_corpus_df(spark, [(1, "\n\n".join(lines)), (2, None)])
    (marginals, score), null_text_row = docs.select(
        line_scores(model), quality_score(model, col("text"))
    ).collect()
    assert [marginal > 0.5 for marginal in marginals] == [True] * 6 + [False] * 6
    assert score == pytest.approx(
        np.average(marginals, weights=[len(line.encode()) for line in lines])
    )
    assert tuple(null_text_row) == ([], 0.0)


def test_crf_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(3)
    crf = ChainField(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = np.array([5, 0, 1, 7])
    features = rng.normal(size=(13, 3))
    labels = rng.integers(0, 2, 13)
    parameters = np.concatenate([crf.weights, crf.transitions.ravel()])

    def count_features(sequence, labelling):
        return np.concatenate(
            [
                labelling @ sequence,
                np.bincount(2 * labelling[:-1] + labelling[1:], minlength=4),
            ]
        )

    marginals, gradient = [], 0
    for sequence, observed_labels in zip(
        np.split(features, [5, 6]), np.split(labels, [5, 6])
    ):
        labellings = np.array(list(itertools.product((0, 1), repeat=len(sequence))))
        feature_counts = np.array(
            [count_features(sequence, labelling) for labelling in labellings]
        )
        probabilities = (
            np.exp(feature_counts @ parameters)
            / np.exp(feature_counts @ parameters).sum()
        )
        marginals += list(probabilities @ labellings)
        gradient += probabilities @ feature_counts - count_features(
            sequence, observed_labels
        )
    assert crf.marginals(SequenceBatch(features, lengths)) == pytest.approx(marginals)
    assert crf.loss_gradient(SequenceBatch(features, lengths), labels) == pytest.approx(
        gradient / 13
    )
