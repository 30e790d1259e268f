"""Command handlers. Each opens the given locations and runs a job; its docstring is used as the help text."""

import pkgutil
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch import files
from tillwatch.analytics.merchants import risky_merchants
from tillwatch.cli.options import (
    CSV,
    FILE_ROWS,
    FOLDER,
    NAMESPACE,
    ROWS,
    TABLE,
    TOPIC,
    command,
    option,
    stream_command,
)
from tillwatch.errors import DataError, SetupError
from tillwatch.functions.times import MINUTE_US
from tillwatch.jobs import staging
from tillwatch.jobs.csv_loading import load_csv_files
from tillwatch.jobs.file_masking import MaskingOutput, mask_files
from tillwatch.jobs.governed import publish_valid_files, quarantine_rows
from tillwatch.jobs.hourly import COMPLETE, run_hourly_pipeline
from tillwatch.jobs.incremental import (
    DatePartitionedTransactions,
    IncrementalMerchantRisk,
    read_merchant_risk,
)
from tillwatch.jobs.rebuild import AnalyticsTables, rebuild_analytics
from tillwatch.jobs.reporting import report
from tillwatch.jobs.review import publish_review_queue
from tillwatch.ml import training
from tillwatch.ml.calibration import train_calibrated
from tillwatch.ml.evaluation import classification_report
from tillwatch.ml.explanations import explain_flagged
from tillwatch.ml.model import FraudModel
from tillwatch.operators.masking import enforce_no_leaks, leak_report
from tillwatch.operators.quality import enforce_quality, quality_report
from tillwatch.schema import FILE_TRANSACTION_SCHEMA, STAGED_TRANSACTION_SCHEMA
from tillwatch.scratch import materialize
from tillwatch.sources.csv_files import write_csv
from tillwatch.sources.locations import (
    open_csv,
    open_database,
    open_table,
    open_topic,
    read_file_rows,
    read_transactions,
    open_table_in_namespace,
)
from tillwatch.sources.tables import ParquetTable
from tillwatch.sources.topics import read_parquet_stream
from tillwatch.streaming import feeds, totals
from tillwatch.streaming.bursts import read_burst_alerts, start_burst_alerts
from tillwatch.streaming.database import load_and_rebuild
from tillwatch.streaming.ingest import start_loader, start_quarantine
from tillwatch.streaming.progress import StreamCheckpoint

_TRAINERS = {
    "amount": training.train_on_amount,
    "calibrated-amount": train_calibrated,
    "types": training.train_on_types,
    "context": training.train_on_context,
    "history": training.train_on_history,
}
_RUNNING_TOTAL_READERS = {
    "merchant-risk": read_merchant_risk,
    "health": totals.read_topic_health,
    "hourly-fraud": totals.read_hourly_fraud,
    "account-volume": totals.read_account_volume,
    "bursts": read_burst_alerts,
}
_STRICT_OPTION = option(
    "strict", action="store_true", help="stop at the first invalid message"
)
_ENFORCE_OPTION = option(
    "enforce", action="store_true", help="exit with status 1 if any file fails"
)


@command(source=ROWS, topic=TOPIC)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Send transactions to a topic as JSON messages."""
    report(
        "publish",
        messages_sent=open_topic(spark, args.topic).publish(
            read_transactions(spark, args.source)
        ),
    )


@stream_command(_STRICT_OPTION, source=TOPIC, staging=TABLE, rejects=TABLE)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the topic into staging, deduplicating by transaction id."""
    target = open_table(spark, args.staging)
    rejects = open_table(spark, args.rejects)
    start_loader(
        _messages(spark, args),
        target,
        rejects,
        _build_progress(args),
        strict=args.strict,
    ).awaitTermination()


@stream_command(_STRICT_OPTION, source=TOPIC, rejects=TABLE)
def ingest_rejects(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the topic's invalid messages without loading the valid ones."""
    rejects = open_table(spark, args.rejects)
    start_quarantine(
        _messages(spark, args), rejects, _build_progress(args), strict=args.strict
    ).awaitTermination()


@command(source=TOPIC, progress=FOLDER)
def load_database(spark: SparkSession, args: Namespace) -> None:
    """Load the topic into the database's staging schema, then rebuild its analytics schema."""
    load_and_rebuild(
        open_topic(spark, args.source).stream(), open_database(spark), args.progress
    )


@command(source=FILE_ROWS, staging=TABLE, rejects=TABLE)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Insert file rows whose transaction ids are missing from staging."""
    file_rows = read_file_rows(spark, args.source)
    staging.backfill(
        file_rows, open_table(spark, args.staging), open_table(spark, args.rejects)
    )


@command(source=FILE_ROWS, staging=FOLDER, audit=TABLE)
def merge_labels(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving fraud labels from files into staging."""
    file_rows = read_file_rows(spark, args.source)
    staging.merge_labels(
        file_rows, ParquetTable(spark, args.staging), open_table(spark, args.audit)
    )


@command(input=CSV, target=TABLE)
def scan_csv(spark: SparkSession, args: Namespace) -> None:
    """Parse raw CSV files into a typed table, flagging malformed lines."""
    lines = open_csv(spark, args.input).parsed()
    report("scan", lines_read=open_table(spark, args.target).replace(lines))


@command(input=CSV, target=TABLE, rejects=TABLE, report=TABLE)
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load raw CSV files into a table of ordered file rows, quarantining malformed lines."""
    tables = [
        open_table(spark, location)
        for location in (args.target, args.rejects, args.report)
    ]
    load_csv_files(open_csv(spark, args.input), *tables)


@command(source=ROWS, output=FOLDER)
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export transactions as CSV files."""
    report(
        "export",
        rows_written=write_csv(read_transactions(spark, args.source), args.output),
    )


@command(source=ROWS, target=TABLE)
def copy(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with the rows of another, for example to move them into or out of a database."""
    report(
        "copy",
        rows_written=open_table(spark, args.target).replace(
            read_transactions(spark, args.source)
        ),
    )


@command(input=CSV, output=FOLDER)
def mask(spark: SparkSession, args: Namespace) -> None:
    """Mask raw CSV files. If a file would leak PII or is missing a column, fails after writing the other files."""
    enforce_no_leaks(
        mask_files(open_csv(spark, args.input), MaskingOutput(spark, args.output))
    )


@command(_ENFORCE_OPTION, masked=FILE_ROWS, source=FILE_ROWS, report=TABLE)
def check_leaks(spark: SparkSession, args: Namespace) -> None:
    """Compare masked rows with their source to find unmasked names and account numbers."""
    target = open_table(spark, args.report)
    masked = read_file_rows(spark, args.masked, with_unreadable=True)
    source = read_file_rows(spark, args.source)
    report("leak check", files_checked=target.replace(leak_report(masked, source)))
    if args.enforce:
        enforce_no_leaks(target.read())


@command(_ENFORCE_OPTION, source=ROWS, report=TABLE)
def check_quality(spark: SparkSession, args: Namespace) -> None:
    """Run the five quality checks on masked rows: per file if they have a file_id, otherwise on the whole dataset."""
    target = open_table(spark, args.report)
    masked = read_transactions(spark, args.source)
    group_by = ["file_id"] if "file_id" in masked.columns else []
    report("quality gate", checks_run=target.replace(quality_report(masked, group_by)))
    if args.enforce:
        enforce_quality(target.read())


@command(source=ROWS, passing=TABLE, failing=TABLE)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split masked rows into those that pass the quality rules and those that fail them."""
    passing = open_table(spark, args.passing)
    failing = open_table(spark, args.failing)
    quarantine_rows(read_transactions(spark, args.source), passing, failing)


@command(staging=TABLE, analytics=NAMESPACE)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild clean_transactions and merchant_risk from staging."""
    rebuild_analytics(
        open_table(spark, args.staging), _get_analytics_tables(spark, args)
    )


@command(input=CSV, output=FOLDER, staging=TABLE, analytics=NAMESPACE)
def hourly(spark: SparkSession, args: Namespace) -> None:
    """Mask new files, rebuild the analytics tables and check quality. Fails if a run is left incomplete."""
    raw = open_csv(spark, args.input)
    output = MaskingOutput(spark, args.output)
    runs = run_hourly_pipeline(
        raw, open_table(spark, args.staging), _get_analytics_tables(spark, args), output
    )
    is_complete = col("status") == COMPLETE
    runs.orderBy(is_complete, "file_id").show(truncate=False)
    if incomplete_count := runs.filter(~is_complete).count():
        raise DataError(
            f"{incomplete_count} run(s) are not complete; {args.output}/journal lists every run"
        )


@command(source=FILE_ROWS, output=FOLDER, analytics=NAMESPACE)
def governed(spark: SparkSession, args: Namespace) -> None:
    """Publish the analytics tables from the masked rows of the files that pass every check."""
    output = MaskingOutput(spark, args.output)
    publish_valid_files(
        read_file_rows(spark, args.source),
        _get_analytics_tables(spark, args),
        output.csv_path,
        output.verdicts,
    )


@command(source=FILE_ROWS, staging=TABLE, target=FOLDER)
def merge_risk(spark: SparkSession, args: Namespace) -> None:
    """Merge file rows into the merchant risk table, which starts from staging on first use."""
    table = IncrementalMerchantRisk(spark, args.target)
    table.start(_staged(spark, args))
    table.merge(read_file_rows(spark, args.source))


@command(staging=TABLE, target=FOLDER)
def refresh_dates(spark: SparkSession, args: Namespace) -> None:
    """Refresh a clean table partitioned by event date from staging, rewriting only the affected partitions."""
    DatePartitionedTransactions(spark, args.target).catch_up(_staged(spark, args))


@command(
    option("features", choices=tuple(_TRAINERS), default="amount"),
    source=ROWS,
    model=FOLDER,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a fraud model, and show its classification report on held-out rows."""
    classification_report(
        _TRAINERS[args.features](read_transactions(spark, args.source), args.model)
    ).show()


@command(source=ROWS, model=FOLDER, target=TABLE)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score transactions with a saved model."""
    training.score_table(
        read_transactions(spark, args.source),
        args.model,
        open_table(spark, args.target),
    )


@command(source=ROWS, model=FOLDER, target=TABLE)
def explain(spark: SparkSession, args: Namespace) -> None:
    """List the feature contributions to the score of each transaction that a saved model flags."""
    contributions = explain_flagged(read_transactions(spark, args.source), args.model)
    report(
        "explanations",
        rows_written=open_table(spark, args.target).replace(contributions),
    )


@command(staging=TABLE, model=FOLDER, target=TABLE)
def review(spark: SparkSession, args: Namespace) -> None:
    """Publish a ranked, masked queue of accounts and days flagged by the detectors or a saved model, with reasons."""
    publish_review_queue(
        _staged(spark, args), args.model, open_table(spark, args.target)
    )


@stream_command(source=TOPIC, target=FOLDER, rejects=TABLE)
def stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into a feed of cleaned, masked and classified transactions."""
    rejects = open_table(spark, args.rejects)
    feeds.start_masked_feed(
        _messages(spark, args), args.target, rejects, _build_progress(args)
    ).awaitTermination()


@stream_command(source=TOPIC, target=FOLDER)
def stream_merchant_risk(spark: SparkSession, args: Namespace) -> None:
    """Keep the merchant risk table current from the topic."""
    totals.start_merchant_risk(
        _messages(spark, args), args.target, _build_progress(args)
    ).awaitTermination()


@stream_command(source=TOPIC, target=FOLDER)
def stream_health(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of the topic's invalid messages, retries, invalid amounts and fraudulent transactions."""
    totals.start_quality_monitor(
        _messages(spark, args), args.target, _build_progress(args)
    ).awaitTermination()


@stream_command(source=TOPIC, staging=TABLE, target=FOLDER)
def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on payments at merchants whose staged fraud rate is at least twice the overall rate."""
    watchlist = materialize(risky_merchants(_staged(spark, args)))
    feeds.start_merchant_alerts(
        _messages(spark, args), watchlist, args.target, _build_progress(args)
    ).awaitTermination()


@stream_command(source=TOPIC, model=FOLDER, target=FOLDER)
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score the topic's messages with a saved model."""
    model = FraudModel.load(spark, args.model)
    feeds.start_scoring(
        _messages(spark, args), model, args.target, _build_progress(args)
    ).awaitTermination()


@stream_command(
    option(
        "memory-minutes", type=int, help="forget ids after this long; without it, never"
    ),
    source=TOPIC,
    target=FOLDER,
)
def stream_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the topic's messages and write them to the target."""
    messages = _messages(spark, args)
    checkpoint = _build_progress(args)
    if args.memory_minutes is None:
        feeds.start_exact_dedup(messages, args.target, checkpoint).awaitTermination()
    else:
        feeds.start_retry_filter(
            messages, args.target, checkpoint, args.memory_minutes * MINUTE_US
        ).awaitTermination()


@stream_command(source=FOLDER, target=FOLDER)
def stream_hourly_fraud(spark: SparkSession, args: Namespace) -> None:
    """Maintain volume and fraud totals per event hour from a Parquet stream of file rows."""
    transactions = read_parquet_stream(
        spark, args.source, FILE_TRANSACTION_SCHEMA, args.batch_size
    )
    totals.start_hourly_fraud(
        transactions, args.target, _build_progress(args)
    ).awaitTermination()


@stream_command(source=FOLDER, target=FOLDER)
def stream_account_volume(spark: SparkSession, args: Namespace) -> None:
    """Maintain each account's seven-day volume as new files arrive in a staging folder."""
    transactions = read_parquet_stream(
        spark, args.source, STAGED_TRANSACTION_SCHEMA, args.batch_size
    )
    totals.start_account_volume(
        transactions, args.target, _build_progress(args)
    ).awaitTermination()


@stream_command(source=FOLDER, target=FOLDER)
def stream_bursts(spark: SparkSession, args: Namespace) -> None:
    """Maintain payment burst alerts as new files arrive in a staging folder."""
    transactions = read_parquet_stream(
        spark, args.source, STAGED_TRANSACTION_SCHEMA, args.batch_size
    )
    start_burst_alerts(
        transactions, args.target, _build_progress(args)
    ).awaitTermination()


@command(
    option("of", choices=tuple(_RUNNING_TOTAL_READERS), required=True),
    source=FOLDER,
    target=TABLE,
)
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with the current totals or alerts from a folder maintained by a stream or merge-risk."""
    files.require_path(spark, f"{args.source}/_ledger", "running totals")
    current_state = _RUNNING_TOTAL_READERS[args.of](spark, args.source)
    report(
        "snapshot", rows_written=open_table(spark, args.target).replace(current_state)
    )


@command(
    option(
        "name",
        required=True,
        help="a function of tillwatch.plans, such as merchants.top_merchants",
    ),
    option(
        "target",
        metavar=TABLE,
        help="where to store the result; without it, the first rows are shown",
    ),
    data=FOLDER,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder."""
    try:
        plan = pkgutil.resolve_name(f"tillwatch.plans.{args.name}")
    except (AttributeError, ValueError):
        plan = None
    if not callable(plan):
        raise SetupError(f"There is no query {args.name}; the README lists them.")
    result = plan(spark, args.data)
    if args.target:
        report(args.name, rows_written=open_table(spark, args.target).replace(result))
    else:
        result.show()


def _messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.source, args.batch_size).stream()


def _build_progress(args: Namespace) -> StreamCheckpoint:
    return StreamCheckpoint(args.progress, args.interval)


def _staged(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_table(spark, args.staging).snapshot(STAGED_TRANSACTION_SCHEMA)


def _get_analytics_tables(spark: SparkSession, args: Namespace) -> AnalyticsTables:
    return AnalyticsTables(
        *(
            open_table_in_namespace(spark, args.analytics, name)
            for name in ("clean_transactions", "merchant_risk")
        )
    )
