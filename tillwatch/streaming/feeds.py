"""Streaming jobs that append rows to a feed. Writes are idempotent: a replayed batch overwrites its earlier output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch.errors import SetupError
from tillwatch.functions.parsing import parse_amount
from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.functions.times import HOUR_US, epoch_micros
from tillwatch.jobs.reporting import report
from tillwatch.ml.features import OWN_COLUMNS
from tillwatch.ml.model import FraudModel
from tillwatch.operators.cleaning import filter_accepted, classify
from tillwatch.operators.dedup import deduplicate_by_key
from tillwatch.operators.masking import mask
from tillwatch.operators.skew import salted_join
from tillwatch.schema import (
    ARRIVAL_ORDER_COLUMNS,
    MESSAGE_POSITION_COLUMNS,
    TRANSACTION_COLUMNS,
)
from tillwatch.scratch import cached
from tillwatch.sources.messages import decode, parse_payload_fields
from tillwatch.sources.tables import ParquetTable, Table, create_empty_df
from tillwatch.streaming.ingest import decoded, store_rejects
from tillwatch.streaming.progress import StreamCheckpoint

_ADMISSION_SCHEMA = "transaction_id string, admitted_at bigint"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Return all rows in a feed."""
    return ParquetTable(spark, path).read().drop("batch_id")


def start_masked_feed(
    messages: DataFrame, path: str, rejects: Table, progress: StreamCheckpoint
) -> StreamingQuery:
    """Mask, classify and append the first valid message per transaction id, if its amount is positive."""
    feed_path = progress.claim(messages.sparkSession, path)

    def process_batch(
        batch_df: DataFrame, deduplicated_df: DataFrame, batch_id: str
    ) -> None:
        store_rejects(batch_df, rejects)
        _append_batch(
            feed_path,
            batch_id,
            classify(
                mask(deduplicated_df.filter(is_payment()).select(*TRANSACTION_COLUMNS))
            ),
        )

    return progress.for_each_first_arrival(decoded(messages), process_batch)


def start_merchant_alerts(
    messages: DataFrame, watchlist: DataFrame, path: str, progress: StreamCheckpoint
) -> StreamingQuery:
    """Append an alert for each new payment to a merchant on the ``watchlist``, enriched with the watchlist's columns.

    The watchlist has one row per merchant and may be any size. It is read on every batch, so materialize it first.
    """
    feed_path = progress.claim(messages.sparkSession, path)
    columns = ["transaction_id", "merchant", "amount"]

    def process_batch(_: DataFrame, deduplicated_df: DataFrame, batch_id: str) -> None:
        with cached(deduplicated_df.filter(is_payment())) as payments:
            alerts = salted_join(
                payments, watchlist, ["merchant"], salt_by="transaction_id"
            )
            _append_batch(
                feed_path,
                batch_id,
                alerts.select(*columns, *watchlist.drop("merchant").columns),
            )

    return progress.for_each_first_arrival(
        filter_accepted(decode(messages)).select(*ARRIVAL_ORDER_COLUMNS, *columns),
        process_batch,
    )


def start_scoring(
    messages: DataFrame, model: FraudModel, path: str, progress: StreamCheckpoint
) -> StreamingQuery:
    """Append a score for every message with an id and an amount, including duplicate and otherwise invalid messages."""
    if model.recipe != OWN_COLUMNS:
        raise SetupError(
            f"A {model.recipe} model needs the account's other transactions; score staging with it."
        )
    fields = col("fields")
    transactions = parse_payload_fields(messages).select(
        *MESSAGE_POSITION_COLUMNS,
        fields["transaction_id"].alias("transaction_id"),
        parse_amount(fields["amount"]).alias("amount"),
        fields["transaction_type"].alias("transaction_type"),
    )
    scores = model.score(
        transactions.filter(all_not_null("transaction_id", "amount"))
    ).drop("transaction_type")
    feed_path = progress.claim(messages.sparkSession, path)
    return progress.start(
        scores.writeStream.format("parquet").option("path", feed_path)
    )


def start_retry_filter(
    messages: DataFrame, path: str, progress: StreamCheckpoint, ttl_us: int = HOUR_US
) -> StreamingQuery:
    """Deduplicate and append messages, expiring each id from state ``ttl_us`` after its last emitted message arrived.

    The first message per id is always emitted, and emitted messages with the same id have arrival times at least
    ``ttl_us`` apart. Each batch emits an id at most once. Spark's ``dropDuplicatesWithinWatermark`` would keep
    an arbitrary duplicate within a batch and shuffle all duplicates of an id to a single task.
    """
    spark = messages.sparkSession
    feed_path = progress.claim(spark, path)
    arrival_us = epoch_micros("arrived_at")

    def get_state_table(batch_number: int) -> ParquetTable:
        # Alternate between two directories so that a replayed batch can still read the previous batch's state.
        return ParquetTable(spark, f"{progress.path}/recent_ids/{batch_number % 2}")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_number = int(batch_id)
        recent_ids = (
            get_state_table(batch_number - 1).read(_ADMISSION_SCHEMA)
            if batch_number
            else create_empty_df(spark, _ADMISSION_SCHEMA)
        )
        joined_df = salted_join(
            batch_df, recent_ids, ["transaction_id"], "left", salt_by="msg_offset"
        )
        eligible_df = joined_df.filter(
            ~all_not_null("admitted_at") | (arrival_us - col("admitted_at") >= ttl_us)
        )
        with cached(
            deduplicate_by_key(
                eligible_df.select(*batch_df.columns), ARRIVAL_ORDER_COLUMNS
            )
        ) as deduplicated_df:
            _append_batch(feed_path, batch_id, deduplicated_df)
            state_df = recent_ids.union(
                deduplicated_df.select("transaction_id", arrival_us)
            )
            max_admitted_at = state_df.agg(F.max("admitted_at")).scalar()
            get_state_table(batch_number).replace(
                state_df.filter(max_admitted_at - col("admitted_at") < ttl_us)
            )

    return progress.for_each_batch(_filter_messages_with_id(messages), process_batch)


def start_exact_dedup(
    messages: DataFrame, path: str, progress: StreamCheckpoint
) -> StreamingQuery:
    """Append the first message per transaction id, retaining deduplication state indefinitely."""
    feed_path = progress.claim(messages.sparkSession, path)

    def process_batch(_: DataFrame, deduplicated_df: DataFrame, batch_id: str) -> None:
        _append_batch(feed_path, batch_id, deduplicated_df)

    return progress.for_each_first_arrival(
        _filter_messages_with_id(messages), process_batch
    )


def _filter_messages_with_id(messages: DataFrame) -> DataFrame:
    """Return messages whose payload is a JSON object with a transaction id, without validating other fields."""
    parsed_df = parse_payload_fields(messages).select(
        *MESSAGE_POSITION_COLUMNS, "fields.transaction_id", "arrived_at", "payload"
    )
    return parsed_df.filter(all_not_null("transaction_id"))


def _append_batch(feed_path: str, batch_id: str, df: DataFrame) -> None:
    row_count = ParquetTable(
        df.sparkSession, f"{feed_path}/batch_id={batch_id}"
    ).replace(df)
    report(f"feed batch {batch_id}", rows_appended=row_count)
