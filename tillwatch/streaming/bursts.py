"""Per-account payment burst alerts, updated whenever a late row extends or merges bursts.

Spark's session windows require a watermark, which drops late rows. This job instead keeps its state in a ledger of all
bursts, regardless of size. Each batch retracts only the bursts it changes and inserts their replacements.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.analytics.patterns import (
    BURST_GAP_US,
    BURST_PAYMENTS,
    activity_spans,
    merge_spans,
)
from tillwatch.functions.times import date_of, add_micros
from tillwatch.jobs.ledger import Ledger
from tillwatch.operators.skew import filter_by_keys
from tillwatch.scratch import cached
from tillwatch.streaming.progress import StreamCheckpoint

_BURST_SCHEMA = "account_number string, first_at timestamp_ntz, last_at timestamp_ntz, txn_count bigint, total_amount decimal(22,2)"
_ACTIVE_COUNT_SCHEMA = "stands bigint"


def start_burst_alerts(
    staged: DataFrame,
    path: str,
    progress: StreamCheckpoint,
    max_gap_us: int = BURST_GAP_US,
    min_payments: int = BURST_PAYMENTS,
) -> StreamingQuery:
    """Maintain one alert per burst: at least ``min_payments`` payments, each within ``max_gap_us`` of the previous one."""
    spark = staged.sparkSession
    alert_ledger = Ledger(
        spark, progress.claim(spark, path), _BURST_SCHEMA, _ACTIVE_COUNT_SCHEMA
    )
    # only_date is null for bursts that cross midnight.
    burst_ledger = Ledger(
        spark,
        f"{progress.path}/bursts",
        f"only_date date, {_BURST_SCHEMA}",
        _ACTIVE_COUNT_SCHEMA,
    )
    only_date = when(date_of("first_at") == date_of("last_at"), date_of("first_at"))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            activity_spans(batch_df, max_gap_us).drop("event_date")
        ) as new_spans:
            existing = _find_candidate_bursts(burst_ledger, new_spans, max_gap_us)
            merged = merge_spans(
                existing.unionByName(new_spans), ["account_number"], max_gap_us
            )
            with cached(
                merged.withColumn("stands", lit(1)).union(
                    existing.withColumn("stands", lit(-1))
                )
            ) as changes:
                # Write the state last so that a batch replayed after an earlier failure computes the same changes.
                alert_ledger.add(
                    batch_id, changes.filter(col("txn_count") >= min_payments)
                )
                burst_ledger.add(batch_id, changes.withColumn("only_date", only_date))

    return progress.for_each_batch(
        staged.select("account_number", "timestamp", "amount"), process_batch
    )


def read_burst_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the currently active alerts written by ``start_burst_alerts``."""
    return (
        Ledger(spark, path, _BURST_SCHEMA, _ACTIVE_COUNT_SCHEMA).read().drop("stands")
    )


def _find_candidate_bursts(
    burst_ledger: Ledger, spans: DataFrame, max_gap_us: int
) -> DataFrame:
    """Return bursts for the spans' accounts that fall on a date within ``max_gap_us`` of a span, or cross midnight."""
    span_dates = sequence(
        date_of(add_micros("first_at", -max_gap_us)),
        date_of(add_micros("last_at", max_gap_us)),
    )
    lookup_keys = spans.select(
        "account_number",
        explode(concat(span_dates, array(lit(None)))).alias("only_date"),
    )
    dates = lookup_keys.agg(collect_set("only_date")).first()[0]
    key_hash = xxhash64("account_number", "only_date").alias("place")

    def filter_candidates(entries: DataFrame) -> DataFrame:
        date_matches = entries.filter(
            col("only_date").isin(dates) | col("only_date").isNull()
        )
        return filter_by_keys(
            date_matches.select("*", key_hash),
            lookup_keys.select(key_hash).distinct(),
            salt_by="first_at",
        )

    return burst_ledger.read(filter_candidates).select(*spans.columns)
