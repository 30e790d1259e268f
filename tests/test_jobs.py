"""Tests for batch job outputs, reports and rerun behavior. All personal data is synthetic."""

from datetime import timedelta

import pytest

from tests.comparing import collect_sorted_rows
from tests.made_up import (
    CSV_HEADER,
    BASE_TIME,
    create_file_rows_df,
    create_df,
    txn,
    write_csv_file,
)
from tillwatch.analytics.merchants import merchant_risk
from tillwatch.jobs.csv_loading import load_csv_files
from tillwatch.jobs.file_masking import MaskingOutput, mask_files
from tillwatch.jobs.governed import quarantine_rows
from tillwatch.jobs.incremental import (
    DatePartitionedTransactions,
    IncrementalMerchantRisk,
)
from tillwatch.jobs.ledger import Ledger
from tillwatch.jobs.review import publish_review_queue
from tillwatch.ml.model import BoostingParams, FraudModel
from tillwatch.operators.masking import mask
from tillwatch.sources.csv_files import CsvFiles
from tillwatch.sources.tables import ParquetTable

VALID_TXNS = [txn("s1"), txn("s2"), txn("s3", is_fraud=1)]
TXNS_WITH_LEAK = [txn("leak", user_name="USER_LEAK"), *VALID_TXNS]


@pytest.fixture
def output(spark, tmp_path):
    return MaskingOutput(spark, str(tmp_path / "output"))


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_merge_deduplicates_overlapping_and_replayed_batches(spark, tmp_path):
    table = IncrementalMerchantRisk(spark, str(tmp_path))
    staged = [txn("a", 1), txn("invalid", -1), txn("n", merchant=None, is_fraud=None)]
    batch1 = [
        txn("b", 2, is_fraud=1),
        txn("m", merchant=None),
        txn("a", 50),
        txn("invalid", 60),
        txn(None),
    ]
    batch2 = [txn("c", 3, merchant="New"), txn("b", 70)]
    for batch in (batch1, batch2, batch1, batch2):
        table.start(create_df(spark, staged))
        table.merge(create_file_rows_df(spark, batch))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        merchant_risk(create_df(spark, staged + batch1[:2] + batch2[:1]))
    )
    assert spark.read.parquet(str(tmp_path / "seen_ids")).count() == 6


@pytest.mark.parametrize("stops_in", ["seen_ids", "_ledger"])
def test_merge_recovers_from_interrupted_write_without_losing_ids(
    spark, tmp_path, monkeypatch, stops_in
):
    original_write = ParquetTable._write

    def write_then_fail(self, *args):
        result = original_write(self, *args)
        if f"/{stops_in}/" in self.path:
            raise InterruptedError
        return result

    table = IncrementalMerchantRisk(spark, str(tmp_path))
    staged_df = create_df(spark, [txn("a")])
    table.start(staged_df)
    table.merge(create_file_rows_df(spark, [txn("b")]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "_write", write_then_fail)
        table.merge(create_file_rows_df(spark, [txn("c")]))
    table.start(staged_df)
    for batch in ([txn("c")], [txn("b"), txn("d")]):
        table.merge(create_file_rows_df(spark, batch))
    assert table.read().first().total_transactions == 4


def test_ledger_compaction_preserves_totals(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), "key int", "total bigint")
    for batch_id in [*range(18), 3]:
        ledger.add(
            f"a/{batch_id}",
            spark.sql(f"SELECT {batch_id % 2} AS key, {batch_id} AS total"),
        )
    assert collect_sorted_rows(ledger.read()) == [(0, 72), (1, 81)]
    assert len({path.rpartition("/")[0] for path in ledger.read().inputFiles()}) == 3


def test_review_queue_ranks_cases_and_deprioritizes_recurring_payments(
    spark, tmp_path, new_table
):
    def make_payment(account, amount, **delta):
        return txn(
            f"{account} {delta}",
            amount,
            account_number=account,
            timestamp=BASE_TIME + timedelta(**delta),
        )

    train_df = create_df(spark, [txn("small", 5), txn("large", 9000, is_fraud=1)])
    FraudModel.fit(train_df, settings=BoostingParams(trees=1)).save(
        spark, str(tmp_path / "model")
    )
    rows = [
        make_payment("stolen", amount, minutes=minute)
        for minute, amount in enumerate([1, 600, 700, 800])
    ]
    rows += [
        make_payment("once", 9000),
        make_payment("quiet", 20),
        *(make_payment("weekly", 9000, weeks=n) for n in range(3)),
    ]
    publish_review_queue(
        create_df(spark, rows), str(tmp_path / "model"), new_table("queue")
    )

    stolen, one_off, *recurring = (
        new_table("queue").read().orderBy("position").collect()
    )
    assert (stolen.position, stolen.reasons, stolen.priority, stolen.txn_count) == (
        1,
        "burst,card_test",
        2,
        4,
    )
    assert one_off.reasons == "model" and one_off.account_token.startswith("ACC_")
    assert [case.priority for case in recurring] == pytest.approx(
        [one_off.priority / 10] * 3, abs=1e-6
    )


def test_partitioned_table_is_rebuilt_after_interrupted_initial_load(spark, tmp_path):
    (tmp_path / "dated" / "_temporary").mkdir(parents=True)
    table = DatePartitionedTransactions(spark, str(tmp_path / "dated"))
    table.catch_up(
        create_df(spark, [txn("a", ingested_at=None), txn("b", ingested_at=BASE_TIME)])
    )
    assert table.read().count() == 2


def test_refresh_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    def make_dated_txn(txn_id, day, ingest_day):
        return txn(
            txn_id,
            timestamp=day and BASE_TIME.replace(day=day),
            ingested_at=BASE_TIME.replace(day=ingest_day),
        )

    table_dir = tmp_path / "dated"
    table = DatePartitionedTransactions(spark, str(table_dir))
    old = [
        make_dated_txn("a", 1, 1),
        make_dated_txn("b", 2, 2),
        make_dated_txn("no time", None, 2),
    ]
    new = [
        make_dated_txn("late", 1, 5),
        make_dated_txn("c", 9, 9),
        make_dated_txn("no time either", None, 9),
    ]
    table.catch_up(create_df(spark, old))
    mtimes_before = get_part_file_mtimes(table_dir / "event_date=2024-03-02")
    assert [
        table.catch_up(create_df(spark, old + new))["rows_added"] for _ in range(2)
    ] == [3, 0]
    assert (
        mtimes_before
        and get_part_file_mtimes(table_dir / "event_date=2024-03-02") == mtimes_before
    )
    assert collect_sorted_rows(table.read().select("transaction_id")) == sorted(
        (row["transaction_id"],) for row in old + new
    )


def test_masking_excludes_files_with_leaks_and_overwrites_previous_output(
    spark, tmp_path, output
):
    for second_file_txns in (VALID_TXNS, TXNS_WITH_LEAK):
        write_csv_file(tmp_path / "raw" / "1.csv", [*VALID_TXNS, "too,short"])
        write_csv_file(tmp_path / "raw" / "2.csv", second_file_txns)
        status_df = mask_files(
            CsvFiles.from_folder(spark, str(tmp_path / "raw")), output
        )
    assert collect_sorted_rows(status_df) == [
        (1, 3, "passed"),
        (2, 4, "names_not_masked"),
    ]
    (part_file,) = get_part_file_mtimes(tmp_path / "output" / "masked")
    text = part_file.read_text()
    assert (
        part_file.parent.name == "file_id=1"
        and text.startswith(CSV_HEADER + "\n")
        and text.count("\n") == 4
    )
    assert "Ada Example" not in text and "0012345" not in text
    assert collect_sorted_rows(output.rejected_lines.read().select("line_text")) == [
        ("too,short",)
    ]


def test_masking_writes_header_only_output_for_file_without_records(
    spark, tmp_path, output
):
    write_csv_file(tmp_path / "raw" / "5.csv", [])
    mask_files(CsvFiles.from_folder(spark, str(tmp_path / "raw")), output)
    assert [
        path.read_text()
        for path in get_part_file_mtimes(tmp_path / "output" / "masked" / "file_id=5")
    ] == [CSV_HEADER + "\n"]


def test_csv_load_assigns_row_ids_and_accounts_for_every_line(
    spark, tmp_path, new_table
):
    for file_id, lines in {
        10: [txn("c")],
        9: [txn("a"), "", "too,short", txn("b")],
        11: [],
    }.items():
        write_csv_file(tmp_path / "raw" / f"{file_id}.csv", lines)
    loaded, rejects, summary = map(new_table, ["rows", "set_aside", "summary"])
    load_csv_files(
        CsvFiles.from_folder(spark, str(tmp_path / "raw")), loaded, rejects, summary
    )
    assert [row[:5] for row in collect_sorted_rows(loaded.read())] == [
        (1, 9, 2, 1, "a"),
        (2, 9, 5, 2, "b"),
        (3, 10, 2, 1, "c"),
    ]
    assert collect_sorted_rows(rejects.read()) == [
        (9, 3, "", "wrong_field_count"),
        (9, 4, "too,short", "wrong_field_count"),
    ]
    assert collect_sorted_rows(summary.read()) == [
        (9, None, 2, 2),
        (10, None, 1, 0),
        (11, None, 0, 0),
    ]


def test_quarantine_splits_rows_without_loss_or_duplication(spark, new_table):
    masked_df = mask(
        create_file_rows_df(spark, [txn("a"), txn("b", None), txn(None, 0)])
    )
    passing = new_table("passing")
    quarantine = new_table("quarantine")
    assert quarantine_rows(masked_df, passing, quarantine) == {
        "rows_passed": 2,
        "rows_quarantined": 1,
    }
    assert collect_sorted_rows(
        passing.read().union(quarantine.read().drop("failed_checks"))
    ) == collect_sorted_rows(masked_df)
