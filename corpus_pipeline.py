"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory, which also contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, including any extra
ones, and all stages accept empty input. See ``tillwatch.llm`` for how edge-case ids and texts are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from tillwatch.llm.bpe import decode, encode
from tillwatch.llm.corpus import in_fold, load, null_to_empty
from tillwatch.llm.decontamination import decontaminate
from tillwatch.llm.line_dedup import dedup_lines
from tillwatch.llm.quality import quality_score, train_quality
from tillwatch.llm.queries import (
    MIN_QUALITY_SCORE,
    QUALITY_HOLDOUT,
    load_standard_vocabulary,
)
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.scratch import leaves_only_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including null, empty and blank texts."""
    model = train_quality(
        docs, load(spark, sf_dir, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    )
    return docs.filter(quality_score(model) >= MIN_QUALITY_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines and recompute ``n_chars``. A copy of another document becomes empty."""
    return dedup_lines(docs).withColumn(
        "n_chars", length(null_to_empty()).cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Duplicate rows share a cluster, as do all texts with no words."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontaminate(
        docs, load(spark, sf_dir, "benchmark"), shingle_words=5, min_containment=0.8
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and hash the decoded tokens for round-trip checks. Null and empty texts yield no tokens."""
    vocabulary = load_standard_vocabulary()
    return encode(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        sha2(decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized as Parquet and deleted once the next is written."""

    @leaves_only_result
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream_stages, (_, last_stage) = stages
        return last_stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(load(spark, sf_dir, "documents"), STAGES)
