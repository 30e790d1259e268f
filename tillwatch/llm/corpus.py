"""Corpus table schemas and document key helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def document_key() -> Column:
    """Build the key column ``doc``, which identifies and orders documents even if their ids are null or duplicated."""
    doc_id = col("doc_id").cast("bigint")
    fields = (
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        xxhash64(null_to_empty()).alias("version"),
    )
    return struct(*fields).alias("doc")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc`` key, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def select_ids_and_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's ``doc_id`` and its ``text`` as UTF-8 bytes."""
    return docs.select(col("doc_id").cast("bigint"), to_utf8_bytes().alias("text"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
