"""CLI tests, run in the shared test SparkSession."""

import shlex
import shutil

import pytest

from tests.made_up import CSV_HEADER, to_csv_line, txn, write_csv_file
from tillwatch.cli.main import main
from tillwatch.session import setting
from tillwatch.sources.dataset import load
from tillwatch.sources.jdbc import Database


@pytest.fixture
def run(spark, tmp_path, small_data):
    """Return a CLI runner that expands ``@`` to the temp directory and ``%`` to the data directory."""

    def run_command(command):
        return main(
            [
                arg.replace("@", f"{tmp_path}/").replace("%", f"{small_data}/")
                for arg in shlex.split(command)
            ]
        )

    return run_command


def test_end_to_end_from_csv_through_topic_to_analytics_and_scores(
    run, tmp_path, new_table
):
    records = [
        txn(f"id-{n}", 9000 if n % 4 == 0 else 5, is_fraud=int(n % 4 == 0))
        for n in range(40)
    ]
    write_csv_file(tmp_path / "raw" / "1.csv", [*records, records[0]])
    commands = [
        "publish --source csv:@raw --topic @topic",
        "ingest --source @topic --staging @staging --rejects @rejects --progress @progress",
        "hourly --input @raw --output @hourly --staging @staging --analytics @analytics",
        "check-quality --source csv:@hourly/masked --report @gate --enforce",
        "train --source csv:@raw --model @model",
        "explain --source @staging --model @model --target @reasons",
        "score --source @staging --model @model --target @scores",
        "stream-scores --source @topic --model @model --target @live --progress @live-progress",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert new_table("analytics/merchant_risk").read().first()[:4] == (
        "Corner Shop",
        40,
        10,
        25.0,
    )
    assert new_table("scores").read().filter("prediction = 1").count() == 10
    assert (
        new_table("reasons")
        .read()
        .filter("feature = 'amount' AND contribution > 0")
        .count()
        == 10
    )
    assert new_table("live").read().filter("prediction = 1").count() == 11


def test_hourly_command_fails_on_incomplete_run(run, tmp_path, caplog):
    write_csv_file(tmp_path / "raw" / "1.csv", [txn("a", 0)])
    assert (
        run(
            "hourly --input @raw --output @hourly --staging %raw_transactions.parquet --analytics @analytics"
        )
        == 1
    )
    assert "1 run(s) are not complete" in caplog.text


def test_mask_command_masks_reordered_columns_and_fails_on_missing_column(
    run, tmp_path, caplog
):
    reordered_header = (
        CSV_HEADER.replace("user_name", "@")
        .replace("merchant", "user_name")
        .replace("@", "merchant")
    )
    (tmp_path / "raw").mkdir()
    line = to_csv_line(txn("a", user_name="Shop", merchant="Ada Example"))
    (tmp_path / "raw" / "1.csv").write_text(f"{reordered_header}\n{line}")
    (tmp_path / "raw" / "2.csv").write_text(
        f"{CSV_HEADER.replace('user_name', 'holder')}\n{to_csv_line(txn('b'))}"
    )
    assert (
        run("mask --input @raw --output @out") == 1 and "lacks user_name" in caplog.text
    )
    (part_file,) = (tmp_path / "out" / "masked").rglob("part-*")
    assert (
        "Ada" not in part_file.read_text() and ",10.00,Shop," in part_file.read_text()
    )


def test_order_dependent_jobs_accept_csv_sources(run, tmp_path, new_table, caplog):
    write_csv_file(
        tmp_path / "raw" / "1.csv",
        [txn("a", 1), "", txn("a", 2), txn("b"), txn("c", is_fraud=1)],
    )
    leak_check = "check-leaks --source csv:@raw --report @leaks --enforce --masked"
    assert run("backfill --source csv:@raw --staging @staging --rejects @rejects") == 0
    assert (
        new_table("staging").read().filter("transaction_id = 'a'").first().amount == 1
    )
    assert run("governed --source csv:@raw --output @out --analytics @analytics") == 0
    assert run(f"{leak_check} csv:@out/masked") == 0
    shutil.copytree(tmp_path / "raw", tmp_path / "unmasked")
    assert (
        run(f"{leak_check} csv:@unmasked") == 1 and "accounts_not_masked" in caplog.text
    )
    write_csv_file(tmp_path / "out" / "masked" / "2.csv", ["Ada Example,unreadable"])
    assert (
        run(f"{leak_check} csv:@out/masked") == 1
        and "1 masked row(s) have no source row" in caplog.text
    )


def test_load_database_loads_rows_and_rebuilds_analytics(
    run, spark, tmp_path, new_table
):
    write_csv_file(
        tmp_path / "raw" / "1.csv", [txn("a"), txn("a"), txn("b", is_fraud=1)]
    )
    commands = [
        "publish --source csv:@raw --topic @topic",
        "load-database --source @topic --progress @progress",
        "copy --source db:analytics.merchant_risk --target @out",
    ]
    with setting(spark, "spark.tillwatch.jdbc.url", Database.embedded(spark).url):
        assert [run(command) for command in commands] == [0] * len(commands)
    assert new_table("out").read().first()[:4] == ("Corner Shop", 2, 1, 50.0)


def test_export_can_be_read_as_source(run, spark, small_data, new_table):
    assert run("export-csv --source %raw_transactions.parquet --output @export") == 0
    assert run("copy --source export:@export --target @out") == 0
    assert (
        new_table("out").read().count()
        == load(spark, small_data, "raw_transactions").count()
    )


@pytest.mark.parametrize(
    "line",
    [
        "backfill --source %file_transactions.parquet --staging @out --rejects @rejects",
        "merge-labels --source %file_transactions.parquet --staging @staged --audit @out",
        "governed --source %file_transactions.parquet --output @files --analytics @out",
        "rebuild --staging @staged --analytics @out",
        "merge-risk --source %file_transactions.parquet --staging @staged --target @out",
        "refresh-dates --staging @staged --target @out",
        "export-csv --source @staged --output @out",
        "scan-csv --input @raw --target @out",
        "load-csv --input multiline-csv:@raw --target @out --rejects @rejects --report @report",
        "mask --input @raw --output @out",
        "quarantine --source %masked_extracts.parquet --passing @out --failing @failing",
        "check-leaks --masked %masked_extracts.parquet --source %file_transactions.parquet --report @out",
        "query --name merchants.top_merchants --data % --target @out",
    ],
    ids=lambda line: line.split()[0],
)
def test_each_batch_command_writes_its_output(run, tmp_path, line):
    write_csv_file(tmp_path / "raw" / "1.csv", [txn("a")])
    assert (
        run("copy --source %raw_transactions.parquet --target @staged")
        == run(line)
        == 0
    )
    assert list((tmp_path / "out").rglob("part-*"))


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("ingest-rejects --rejects @out", "topic_messages"),
        ("stream-feed --target @out --rejects @rejects", "topic_messages"),
        ("stream-merchant-risk --target @totals", "topic_messages"),
        ("stream-health --target @totals", "topic_messages"),
        (
            "stream-alerts --target @out --staging %raw_transactions.parquet",
            "topic_messages",
        ),
        ("stream-dedup --target @out", "topic_messages"),
        ("stream-dedup --target @out --memory-minutes 5", "topic_messages"),
        ("stream-hourly-fraud --target @totals", "file_transactions"),
        ("stream-account-volume --target @totals", "raw_transactions"),
        ("stream-bursts --target @totals --batch-size 1", "raw_transactions"),
    ],
)
def test_each_stream_command_writes_its_output(run, new_table, command, table):
    assert run(f"copy --source %{table}.parquet --target @inbox") == 0
    assert run(f"{command} --source @inbox --progress @progress") == 0
    if "@totals" in command:
        assert (
            run(
                f"snapshot --of {command.split()[0].removeprefix('stream-')} --source @totals --target @out"
            )
            == 0
        )
    assert not new_table("out").read().isEmpty()


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("train --source csv:@nowhere --model @model", "No CSV input found"),
        (
            "score --source %raw_transactions.parquet --model @nowhere --target @out",
            "No fraud model found",
        ),
        (
            "check-quality --source %file_transactions.parquet --report @out --enforce",
            "pii_masked_accounts",
        ),
        (
            "check-leaks --masked %raw_transactions.parquet --source %csv_lines.parquet --report @out",
            "row_id, file_id",
        ),
        (
            "rebuild --staging %file_transactions.parquet --analytics @out",
            "lacks the column(s) ingested_at",
        ),
        ("export-csv --source @out/table --output @out", "a place of its own"),
        ("query --name merchants.nothing --data %", "There is no query"),
    ],
)
def test_failures_exit_with_status_one_and_log_error(run, caplog, line, complaint):
    assert run(line) == 1
    assert complaint in caplog.text
