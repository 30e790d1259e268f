"""Predefined queries that each apply one operator to the full ``documents`` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillwatch.errors import SetupError
from tillwatch.llm.bpe import decode, encode
from tillwatch.llm.corpus import in_fold, load
from tillwatch.llm.decontamination import contamination
from tillwatch.llm.language_model import score_texts, train_language_model
from tillwatch.llm.line_dedup import dedup_lines
from tillwatch.llm.quality import quality_score, train_quality
from tillwatch.llm.repeats import remove_duplicate_substrings
from tillwatch.llm.secret_scan import PATTERNS, find_secrets
from tillwatch.llm.simhash import cluster_near_duplicates
from tillwatch.llm.toxicity import toxicity_score, train_toxicity
from tillwatch.llm.vocabulary import Vocabulary

# Inclusive score thresholds for classifying a document as toxic and as good quality.
MIN_TOXIC_SCORE, MIN_QUALITY_SCORE = 0.7, 0.3

# Holdout split for each model: (number of folds, fold excluded from training).
TOXICITY_HOLDOUT = (3, 1)
QUALITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (7, 2)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SetupError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.tiktoken."
        )
    return Vocabulary.read(os.path.join(directory, "byte_bpe_50k.tiktoken"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the documents from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(*TOXICITY_HOLDOUT)
    model = train_toxicity(docs, load(spark, data_dir, "labels").filter(~is_held_out))
    return _predict_held_out(docs, is_held_out, toxicity_score(model), MIN_TOXIC_SCORE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the documents from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(*QUALITY_HOLDOUT)
    model = train_quality(docs, load(spark, data_dir, "labels").filter(~is_held_out))
    return _predict_held_out(docs, is_held_out, quality_score(model), MIN_QUALITY_SCORE)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more and return per-document counts and a digest of the remaining text."""
    return remove_duplicate_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(load(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = load_standard_vocabulary()
    return encode(load(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all secret spans in each document, with counts and a digest of the fixed-pattern matches."""
    pattern_kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    scanned = load(spark, data_dir, "documents").select(
        "doc_id", find_secrets().alias("found")
    )
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across all documents, reporting the retained line for each removed duplicate."""
    deduplicated = dedup_lines(
        load(spark, data_dir, "documents").select("doc_id", "text"),
        report_as="removed_lines",
    )
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("bigint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's bigram log probability, holding out a seventh of the documents from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _predict_held_out(
    docs: DataFrame, is_held_out: Column, score: Column, min_score: float
) -> DataFrame:
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))
