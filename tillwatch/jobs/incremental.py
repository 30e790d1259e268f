"""Update analytics tables incrementally, without re-aggregating or rewriting the full history."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tillwatch import files
from tillwatch.analytics import measures
from tillwatch.analytics.merchants import (
    MERCHANT_RISK_COLUMNS,
    merchant_totals,
    with_merchant_rates,
)
from tillwatch.functions.predicates import all_not_null
from tillwatch.functions.times import date_of, time_literal
from tillwatch.jobs.ledger import Ledger
from tillwatch.jobs.reporting import Counts, report
from tillwatch.operators.cleaning import drop_invalid
from tillwatch.operators.dedup import get_new_records
from tillwatch.schema import TOTAL_AMOUNT_TYPE, STAGED_TRANSACTION_SCHEMA
from tillwatch.scratch import cached, materialize
from tillwatch.sources.tables import ParquetTable

_PARTITIONED_TRANSACTION_SCHEMA = (
    f"{STAGED_TRANSACTION_SCHEMA}, added_by string, event_date date"
)
_SEEN_ID_SCHEMA = "transaction_id string, change_id string"
_START = "start"
_DAY = timedelta(hours=24)


def compute_delivery_id(df: DataFrame) -> str:
    """Derive a deterministic id from the transaction ids alone, so that duplicate deliveries can be detected."""
    count, digest = df.agg(
        F.count("*"), F.sum(xxhash64("transaction_id").cast("decimal(28,0)"))
    ).first()
    return f"delivery-{count}-{digest or 0}"


def is_recently_ingested(df: DataFrame, lookback: timedelta = _DAY) -> Column:
    """Return a predicate: ``ingested_at`` is later than its maximum in ``df`` minus ``lookback``. False for nulls."""
    watermark = df.agg(F.max("ingested_at")).first()[0]
    return all_not_null("ingested_at") & (
        col("ingested_at")
        > time_literal(watermark - lookback if watermark else datetime.min)
    )


def merchant_ledger(spark: SparkSession, path: str) -> Ledger:
    """The sums behind a merchant risk table that is kept current at ``path``."""
    sums_ddl = f"total_transactions bigint, fraud_count bigint, label_count bigint, total_amount {TOTAL_AMOUNT_TYPE}"
    return Ledger(spark, path, "merchant string", sums_ddl)


def read_merchant_risk(spark: SparkSession, path: str) -> DataFrame:
    """The merchant risk table that is kept current at ``path``, as analysts see it."""
    return with_merchant_rates(merchant_ledger(spark, path).read()).select(
        *MERCHANT_RISK_COLUMNS
    )


@dataclass(frozen=True)
class IncrementalMerchantRisk:
    """The merchant risk table with the sums behind its rates and the ids it has seen, so that merges are exact."""

    spark: SparkSession
    path: str

    def start(self, staged: DataFrame) -> None:
        """Initialize the table from staged transactions, whose ids must be unique. No-op if already initialized."""
        if not self._totals.has_added(_START):
            self._add(_START, staged)

    def merge(
        self, delivery: DataFrame, arrival_order: Sequence[str] = ("row_id",)
    ) -> Counts:
        """Add the first row of each unseen id to the totals. Retry a failed merge before starting the next one."""
        transactions = delivery.filter(all_not_null("transaction_id"))
        transactions = transactions.select(
            "transaction_id", *arrival_order, "merchant", "amount", "is_fraud"
        )
        change_id = compute_delivery_id(transactions)
        if self._totals.has_added(change_id):
            return report("merchant risk merge", new_ids=0)
        seen_ids = (
            ParquetTable(self.spark, f"{self.path}/seen_ids")
            .read(_SEEN_ID_SCHEMA)
            .filter(col("change_id") != change_id)
        )
        with cached(get_new_records(transactions, seen_ids, arrival_order)) as new_rows:
            return report("merchant risk merge", new_ids=self._add(change_id, new_rows))

    def read(self) -> DataFrame:
        """The merchant risk table as analysts see it."""
        return read_merchant_risk(self.spark, self.path)

    def _add(self, change_id: str, transactions: DataFrame) -> int:
        """Write the transaction ids, overwriting any earlier attempt at this change, then update the totals."""
        ids_partition = ParquetTable(
            self.spark, f"{self.path}/seen_ids/change_id={change_id}"
        )
        new_id_count = ids_partition.replace(transactions.select("transaction_id"))
        self._totals.add(change_id, merchant_totals(transactions))
        return new_id_count

    @property
    def _totals(self) -> Ledger:
        return merchant_ledger(self.spark, self.path)


@dataclass(frozen=True)
class DatePartitionedTransactions:
    """Clean transactions partitioned by ``event_date``. ``added_by`` is the refresh that inserted a row, if any."""

    spark: SparkSession
    path: str

    def build(self, staged: DataFrame) -> Counts:
        """Overwrite the table with the valid staged transactions."""
        rows_written = self._table.replace(
            _prepare_partitioned_rows(staged, added_by=None)
        )
        files.touch(self.spark, self._built_marker)
        return report("dated build", rows_written=rows_written)

    def refresh(self, staged: DataFrame) -> Counts:
        """Insert new valid staged rows, however late they arrive. Only the affected partitions are rewritten.

        Staged rows are immutable, so deduplication only scans the partitions for the incoming dates.
        """
        table = self._table
        change_id = f"refresh-{uuid.uuid4().hex}"
        table.create_if_absent(_PARTITIONED_TRANSACTION_SCHEMA)
        incoming = _prepare_partitioned_rows(staged, change_id)
        existing = self.read().filter(table.partitions_of(incoming))
        new_rows = materialize(get_new_records(incoming, existing, ["ingested_at"]))
        if rows_added := new_rows.count():
            partition_filter = table.partitions_of(new_rows)
            table.update(
                change_id,
                _PARTITIONED_TRANSACTION_SCHEMA,
                lambda df: df.filter(partition_filter).unionByName(new_rows),
            )
        return report("dated refresh", rows_added=rows_added)

    def catch_up(self, staged: DataFrame, lookback: timedelta = _DAY) -> Counts:
        """Build the table, or refresh it with rows ingested after its latest ``ingested_at`` minus ``lookback``."""
        if not files.exists(self.spark, self._built_marker):
            return self.build(staged)
        return self.refresh(staged.filter(is_recently_ingested(self.read(), lookback)))

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._table.read(_PARTITIONED_TRANSACTION_SCHEMA)

    def date_summary(self) -> DataFrame:
        """Return each partition's row count, total amount, rows added by refreshes, and whether it was rewritten."""
        return (
            self.read()
            .groupBy("event_date")
            .agg(
                F.count("*").alias("row_count"),
                measures.total_amount(),
                F.count("added_by").alias("added_rows"),
            )
            .withColumn("rewritten", col("added_rows") > 0)
        )

    @property
    def _built_marker(self) -> str:
        return f"{self.path}/_BUILT"

    @property
    def _table(self) -> ParquetTable:
        return ParquetTable(self.spark, self.path, partition_by="event_date")


def _prepare_partitioned_rows(staged: DataFrame, added_by: str | None) -> DataFrame:
    extra_columns = {
        "added_by": lit(added_by).cast("string"),
        "event_date": date_of("timestamp"),
    }
    return drop_invalid(staged).withColumns(extra_columns)
