"""The five input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schema
from tillwatch.sources.tables import ParquetTable

SCHEMAS = {
    "raw_transactions": schema.STAGED_TRANSACTION_SCHEMA,
    "topic_messages": schema.MESSAGE_SCHEMA,
    "csv_lines": schema.CSV_LINE_SCHEMA,
    "file_transactions": schema.FILE_TRANSACTION_SCHEMA,
    "masked_extracts": schema.FILE_TRANSACTION_SCHEMA,
}

# The arrival-order column of each table that can be read as a stream.
ARRIVAL_COLUMNS = {
    "raw_transactions": "ingested_at",
    "topic_messages": "arrived_at",
    "file_transactions": "row_id",
}


def get_input_table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Return the ``ParquetTable`` for the named input."""
    return ParquetTable(spark, f"{data_dir}/{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return get_input_table(spark, data_dir, name).read(SCHEMAS[name])
