"""Transaction topic implementations backed by Kafka or a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from tillwatch import files
from tillwatch.functions.times import to_utc_ntz, utc_now
from tillwatch.schema import MESSAGE_SCHEMA
from tillwatch.sources.messages import encode
from tillwatch.sources.tables import ParquetTable, Schema

DEFAULT_TOPIC = "bank-transactions"

# monotonically_increasing_id stores the row number within each partition in the lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


class Topic(Protocol):
    """A topic of JSON-encoded transactions without message keys."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset as ``partition_id``, ``msg_offset``, ``arrived_at`` and ``payload``."""

    def publish(self, transactions: DataFrame) -> int:
        """Publish one message per row, block until all are persisted, and return the message count."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, processing each file once, oldest first."""
    files.require_path(spark, path, "folder to stream from")
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.schema(schema).options(**rate_limit_options).parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic that stores messages as Parquet files written in arrival order."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )

    def publish(self, transactions: DataFrame) -> int:
        table = ParquetTable(self.spark, self.path)
        next_offset = (
            self.messages().agg(F.max("msg_offset") + 1).first()[0]
            if table.exists()
            else None
        )
        messages = encode(transactions).select(
            spark_partition_id().cast("bigint").alias("partition_id"),
            (
                monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
                + (next_offset or 0)
            ).alias("msg_offset"),
            utc_now().alias("arrived_at"),
            "payload",
        )
        return table.append(messages)

    def messages(self) -> DataFrame:
        """Return all messages stored so far."""
        return ParquetTable(self.spark, self.path).read(MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` connector; ``options`` are passed through to it."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def read_options(self) -> dict[str, str]:
        """Kafka source options. By default, a new query starts from the earliest offset."""
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        return {**source_options, **rate_limit_options, **self.options}

    @property
    def write_options(self) -> dict[str, str]:
        """Kafka sink options. By default, all in-sync replicas must acknowledge each write."""
        producer_options = {"kafka.acks": "all", "kafka.retries": "3"}
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **producer_options,
            **self.options,
        }

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.read_options)
        )

    def publish(self, transactions: DataFrame) -> int:
        encode(transactions).withColumnRenamed("payload", "value").write.save(
            format="kafka", **self.write_options
        )
        return transactions.count()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        to_utc_ntz(col("timestamp")).alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )
