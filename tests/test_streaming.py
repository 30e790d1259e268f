"""Tests for streaming jobs under restarts, batch replays and late data. The malformed messages are synthetic."""

import uuid
from dataclasses import dataclass
from datetime import timedelta
from itertools import count, pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, connect, collect_sorted_rows
from tests.made_up import (
    BASE_TIME,
    create_df,
    make_message,
    payload,
    txn,
    write_parquet,
)
from tillwatch.analytics.merchants import risky_merchants
from tillwatch.errors import SetupError
from tillwatch.jobs.incremental import read_merchant_risk
from tillwatch.ml.model import BoostingParams, FraudModel
from tillwatch.plans import streams
from tillwatch.plans.shared_sql import DECODED_MESSAGES
from tillwatch.schema import MESSAGE_SCHEMA, STAGED_TRANSACTION_SCHEMA
from tillwatch.sources.dataset import ARRIVAL_COLUMNS, load
from tillwatch.sources.topics import read_parquet_stream
from tillwatch.streaming import bursts, feeds, totals
from tillwatch.streaming.progress import StreamCheckpoint
from tillwatch.streaming.replay import replay_in_batches

ACCOUNT_VOLUME = totals.start_account_volume, totals.read_account_volume
BURST_ALERTS = bursts.start_burst_alerts, bursts.read_burst_alerts


@dataclass(frozen=True)
class FailBeforeCommit(StreamCheckpoint):
    """Checkpoint that fails the query after its next micro-batch is written but before it is committed."""

    def for_each_batch(self, stream_df, process_batch, output_mode="append"):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("planned stop")

        return super().for_each_batch(stream_df, process_then_fail, output_mode)


@pytest.fixture
def progress(tmp_path):
    return StreamCheckpoint(str(tmp_path / "progress"))


@pytest.fixture
def target(new_table):
    return new_table("target")


@pytest.fixture
def run_with_stops(spark, awkward_data, tmp_path, progress):
    """Return a function that streams a table through a job, failing each batch before commit and then replaying it."""

    def run(table, start_query):
        for stream_df in replay_in_batches(
            load(spark, awkward_data, table),
            ARRIVAL_COLUMNS[table],
            str(tmp_path / "inbox"),
            2,
        ):
            with pytest.raises(StreamingQueryException, match="planned stop"):
                start_query(
                    stream_df, FailBeforeCommit(progress.path)
                ).awaitTermination()
            start_query(stream_df, progress).awaitTermination()

    return run


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds a file to the source directory and returns a stream reading one file per batch."""
    file_counter = count()

    def add_file(records, ddl=MESSAGE_SCHEMA):
        write_parquet(
            tmp_path / "inbox" / f"{next(file_counter)}.parquet", records, ddl
        )
        return read_parquet_stream(
            spark, str(tmp_path / "inbox"), ddl, files_per_batch=1
        )

    return add_file


@pytest.mark.parametrize(
    ("start", "read", "table", "sql"),
    [
        (
            totals.start_merchant_risk,
            read_merchant_risk,
            "topic_messages",
            streams.STREAM_MERCHANT_RISK_SQL,
        ),
        (
            totals.start_quality_monitor,
            totals.read_topic_health,
            "topic_messages",
            streams.STREAM_QUALITY_MONITOR_SQL,
        ),
        (
            totals.start_hourly_fraud,
            totals.read_hourly_fraud,
            "file_transactions",
            streams.STREAM_HOURLY_FRAUD_SQL,
        ),
        (*ACCOUNT_VOLUME, "raw_transactions", streams.STREAM_ACCOUNT_7D_VOLUME_SQL),
        (*BURST_ALERTS, "raw_transactions", streams.STREAM_VELOCITY_ALERTS_SQL),
    ],
    ids=[
        "merchant risk",
        "topic health",
        "hourly fraud",
        "account volume",
        "burst alerts",
    ],
)
def test_aggregates_are_idempotent_on_replay(
    spark, awkward_data, run_with_stops, target, start, read, table, sql
):
    run_with_stops(
        table, lambda stream_df, checkpoint: start(stream_df, target.path, checkpoint)
    )
    assert_matches_sql(read(spark, target.path), sql, awkward_data)


@pytest.mark.parametrize(
    ("start", "read", "rows_written"), [(*ACCOUNT_VOLUME, 7), (*BURST_ALERTS, 4)]
)
def test_late_payment_writes_only_affected_rows(
    spark, tmp_path, land, target, progress, start, read, rows_written
):
    def make_payment(account, day, minute):
        return txn(
            "a",
            account_number=str(account),
            timestamp=BASE_TIME + timedelta(days=day, minutes=minute),
        )

    def ingest_and_list_files(rows):
        start(
            land(rows, STAGED_TRANSACTION_SCHEMA), target.path, progress
        ).awaitTermination()
        return set(tmp_path.rglob("part-*.parquet"))

    files_before = ingest_and_list_files(
        [make_payment(*args) for args in product(range(9), range(90), range(4))]
    )
    rows_before = set(read(spark, target.path).collect())
    files_after = ingest_and_list_files([make_payment(3, 0, 9)])
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == rows_written
    )
    changed_rows = set(read(spark, target.path).collect()) - rows_before
    assert changed_rows and {row.account_number for row in changed_rows} == {"3"}


@pytest.mark.parametrize("feed", ["masked", "alerts", "dedup"])
def test_feeds_write_no_duplicates_on_replay(
    spark, awkward_data, run_with_stops, target, new_table, feed
):
    watchlist_df = risky_merchants(load(spark, awkward_data, "raw_transactions"))
    rejects_table = new_table("rejects")
    start, options, sql = {
        "masked": (
            feeds.start_masked_feed,
            {"rejects": rejects_table},
            streams.STREAM_MASKED_FEED_SQL,
        ),
        "alerts": (
            feeds.start_merchant_alerts,
            {"watchlist": watchlist_df},
            streams.STREAM_RISKY_MERCHANT_ALERTS_SQL,
        ),
        "dedup": (feeds.start_exact_dedup, {}, streams.STREAM_DEDUP_SQL),
    }[feed]
    run_with_stops(
        "topic_messages",
        lambda stream_df, checkpoint: start(
            stream_df, path=target.path, progress=checkpoint, **options
        ),
    )
    assert_matches_sql(
        feeds.read_feed(spark, target.path).drop("payload"), sql, awkward_data
    )


def test_dedup_state_stores_ids_without_payloads(spark, land, target, progress):
    feeds.start_exact_dedup(
        land([make_message(1, payload(txn("a")))]), target.path, progress
    ).awaitTermination()
    state_df = spark.read.load(f"{progress.path}/checkpoint", "statestore").select(
        "key.*", "value.*"
    )
    assert [dtype for _, dtype in state_df.dtypes] == [
        "string",
        "timestamp",
    ] and state_df.count() == 1


def test_running_query_processes_new_files(spark, tmp_path, land, target):
    checkpoint = StreamCheckpoint(str(tmp_path / "progress"), "100 milliseconds")
    query = totals.start_merchant_risk(
        land([make_message(1, payload(txn("a")))]), target.path, checkpoint
    )
    try:
        query.processAllAvailable()
        assert read_merchant_risk(spark, target.path).first().total_transactions == 1
        land([make_message(2, payload(txn("a"))), make_message(3, payload(txn("b")))])
        query.processAllAvailable()
        assert read_merchant_risk(spark, target.path).first().total_transactions == 2
    finally:
        query.stop()


def test_rejects_target_written_with_different_checkpoint(
    tmp_path, land, target, progress
):
    stream_df = land([make_message(1, payload(txn("a")))])
    totals.start_merchant_risk(stream_df, target.path, progress).awaitTermination()
    with pytest.raises(SetupError):
        totals.start_merchant_risk(
            stream_df, target.path, StreamCheckpoint(str(tmp_path / "other"))
        )


def test_late_payment_merges_bursts_across_week_boundary(spark, land, target, progress):
    monday = BASE_TIME.replace(hour=0)

    def ingest_and_get_burst_sizes(*minutes):
        rows = [
            txn(str(minute), timestamp=monday + timedelta(minutes=minute))
            for minute in minutes
        ]
        bursts.start_burst_alerts(
            land(rows, STAGED_TRANSACTION_SCHEMA), target.path, progress
        ).awaitTermination()
        return [
            row[3]
            for row in collect_sorted_rows(bursts.read_burst_alerts(spark, target.path))
        ]

    assert ingest_and_get_burst_sizes(-30, -20, -10, 10, 11, 12, 13) == [4]
    assert ingest_and_get_burst_sizes(-40, 100_000) == [4, 4]
    assert ingest_and_get_burst_sizes(0) == [9]
    assert ingest_and_get_burst_sizes(23) == [10]


def test_retry_filter_drops_duplicates_for_one_hour_then_expires_state(
    spark, land, target, progress
):
    def make_messages(**arrival_minutes):
        return [
            make_message(minute, f'{{"transaction_id": "{name[0]}"}}')
            for name, minute in arrival_minutes.items()
        ]

    land(make_messages(a2=5, a1=0, b=10))
    land(make_messages(a=59))
    land(make_messages(a=60, b=69))
    feeds.start_retry_filter(
        land(make_messages(a=119, c=500)), target.path, progress
    ).awaitTermination()
    output_df = feeds.read_feed(spark, target.path).select(
        "msg_offset", "transaction_id"
    )
    assert collect_sorted_rows(output_df) == [
        (0, "a"),
        (10, "b"),
        (60, "a"),
        (500, "c"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{progress.path}/recent_ids/1").select("transaction_id")
    ) == [("c",)]


def test_retry_filter_preserves_all_ids_across_restarts(
    spark, awkward_data, run_with_stops, target
):
    run_with_stops(
        "topic_messages",
        lambda stream_df, checkpoint: feeds.start_retry_filter(
            stream_df, target.path, checkpoint
        ),
    )
    output_df = feeds.read_feed(spark, target.path).drop("payload")
    assert set(connect(awkward_data).sql(streams.STREAM_DEDUP_SQL).fetchall()) <= set(
        collect_sorted_rows(output_df)
    )
    for (id_a, time_a), (id_b, time_b) in pairwise(
        collect_sorted_rows(output_df.select("transaction_id", "arrived_at"))
    ):
        assert id_a != id_b or time_b - time_a >= timedelta(hours=1)


def test_stream_scores_match_batch_and_are_written_exactly_once(
    spark, land, target, progress
):
    train_df = create_df(spark, [txn("small", 5), txn("large", 9000, is_fraud=1)])
    model = FraudModel.fit(train_df, settings=BoostingParams(trees=2, depth=1))
    batches = [
        [
            make_message(1, '{"transaction_id": "small", "amount": "5"}'),
            make_message(2, '{"transaction_id": "no amount"}'),
        ],
        [
            make_message(3, payload(txn("large", 9000), timestamp="soon")),
            make_message(4, payload(txn(None))),
        ],
    ]
    for batch in batches:
        feeds.start_scoring(
            land(batch), model, target.path, progress
        ).awaitTermination()
    columns = ["transaction_id", "amount", "fraud_probability", "prediction"]
    stream_scores_df = feeds.read_feed(spark, target.path)
    assert collect_sorted_rows(
        stream_scores_df.select(*columns)
    ) == collect_sorted_rows(model.score(train_df).select(*columns))


def test_stream_scores_match_batch_for_all_messages_with_id_and_amount(
    spark, awkward_data
):
    stream_scores_df = streams.stream_score_transactions(spark, awkward_data)
    unscored_df = stream_scores_df.drop("fraud_probability", "prediction")
    scorable_sql = f"""
        SELECT partition_id, msg_offset, transaction_id, amount FROM {DECODED_MESSAGES}
        WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
    """
    assert_matches_sql(unscored_df, scorable_sql, awkward_data)
    model = FraudModel.fit(load(spark, awkward_data, "file_transactions"))
    assert collect_sorted_rows(stream_scores_df) == collect_sorted_rows(
        model.score(unscored_df)
    )
