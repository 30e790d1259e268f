"""Tests for JSON message and CSV file formats. All malformed messages and lines are synthetic."""

import csv
import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    CSV_HEADER,
    to_csv_line,
    create_file_rows_df,
    create_df,
    make_message,
    payload,
    txn,
    write_csv_file,
)
from tillwatch.errors import MissingInputError
from tillwatch.plans import steps
from tillwatch.schema import (
    CSV_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    TRANSACTION_SCHEMA,
    TRANSACTION_COLUMNS,
)
from tillwatch.session import setting
from tillwatch.sources.csv_files import (
    CsvFiles,
    read_csv,
    write_csv,
    write_csv_per_file,
)
from tillwatch.sources.dataset import load
from tillwatch.sources.messages import decode, encode

EDGE_CASE_STRINGS = [
    " a ",
    '"',
    '""',
    '"a"',
    'a"',
    "\\",
    '\\"',
    "a\\",
    ",",
    "#a",
    "\t",
    "007",
    "null",
    "\\N",
    "😀",
    "\x00a",
]
EDGE_CASE_STRINGS += ["a\uffffb", ",\uffff", "\ufeffa", "\u2028", '"\x00']
LINE_BREAKS = ["\n", "a\r\nb", "\r", "a\r", "\n\n#"]


def transactions_strategy(alphabet):
    nullable_text = st.none() | st.text(alphabet, max_size=8)
    record_strategy = st.builds(
        txn,
        nullable_text,
        st.none() | st.decimals("-9999999999.99", "9999999999.99", places=2),
        user_name=nullable_text,
        merchant=nullable_text,
        location=nullable_text,
        timestamp=st.none() | st.datetimes(),
        is_fraud=st.none() | st.integers(-32768, 32767),
    )
    return st.lists(record_strategy, min_size=10, max_size=30)


def make_txns_with_strings(strings):
    return [txn(text, merchant=text) for text in strings] + [
        dict.fromkeys(TRANSACTION_COLUMNS)
    ]


def empty_as_null(records):
    return [
        [None if value == "" else value for value in record.values()]
        for record in records
    ]


def decode_payloads(spark, payloads):
    return decode(
        create_df(
            spark,
            [make_message(n, text) for n, text in enumerate(payloads)],
            MESSAGE_SCHEMA,
        )
    ).collect()


fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@fast_hypothesis_settings
@given(records=transactions_strategy('ab ,"\\#\n\r\té😀'))
@example(records=make_txns_with_strings(EDGE_CASE_STRINGS + LINE_BREAKS + [""]))
def test_message_encode_decode_round_trip(spark, records):
    result = decode(
        encode(create_df(spark, records, TRANSACTION_SCHEMA)), require_id=False
    ).collect()
    assert [[row[name] for name in TRANSACTION_COLUMNS] for row in result] == [
        list(r.values()) for r in records
    ]
    assert all(
        tuple(json.loads(row.payload)) == TRANSACTION_COLUMNS
        and "\n" not in row.payload
        for row in result
    )


def test_encode_and_decode_steps_match_python_json(spark, awkward_data):
    def parse_payload(text):
        record = json.loads(text, parse_float=Decimal)
        return {
            **record,
            "timestamp": record["timestamp"]
            and datetime.fromisoformat(record["timestamp"]),
        }

    source_rows = (
        load(spark, awkward_data, "file_transactions")
        .select(*TRANSACTION_COLUMNS)
        .collect()
    )
    encoded_rows = steps.json_encode(spark, awkward_data).collect()
    assert [parse_payload(row.payload) for row in encoded_rows] == [
        row.asDict() for row in source_rows
    ]

    messages = load(spark, awkward_data, "topic_messages").collect()
    for message, decoded_row in zip(
        messages, steps.json_decode(spark, awkward_data).collect(), strict=True
    ):
        try:
            expected = (True, json.loads(message.payload)["transaction_id"])
        except (TypeError, ValueError):
            expected = (False, None)
        assert (decoded_row.is_object, decoded_row.transaction_id) == expected


def test_invalid_messages_get_first_matching_reject_reason(spark):
    valid = payload(txn("a"))
    malformed = [
        None,
        "",
        "42",
        "null",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid * 2,
        f"{valid},{valid}",
    ]
    malformed += [
        f"{valid}]",
        f"{valid},{valid}]",
        valid.replace('"', "'"),
        payload(txn("a"), amount=float("nan")),
    ]
    malformed += [
        valid.replace("Northwick", r"\u12"),
        valid.replace('Northwick"', "\t"),
    ]
    missing_field = [
        "{}",
        valid.replace("amount", "Amount"),
        '{"transaction_id": null}',
        f'{{"inner": {valid}}}',
    ]
    bad_values = [
        {"amount": amount} for amount in ("n/a", "", 1e10, True, [1], "1,0.005")
    ]
    bad_values += [
        {"timestamp": "soon"},
        {"timestamp": 20240101},
        {"is_fraud": 0.5},
        {"is_fraud": True},
    ]
    expected = {
        **dict.fromkeys(malformed, "malformed_json"),
        **dict.fromkeys(missing_field, "missing_field"),
        payload(txn(None), amount="n/a"): "null_key",
        **{payload(txn("a"), **overrides): "bad_value" for overrides in bad_values},
        **dict.fromkeys(
            [f" {valid}\n", payload(txn("", -1, merchant=None), extra={"amount": "x"})]
        ),
    }
    assert {
        row.payload: row.reject_reason for row in decode_payloads(spark, expected)
    } == expected


def test_long_json_numbers_are_rounded_as_exact_decimals(spark):
    cases = {
        "1.005": "1.01",
        "1.00499999999999999999": "1.00",
        "123456789.00499999999999": "123456789.00",
    }
    payloads = [
        payload(txn("a"), amount="AMOUNT").replace('"AMOUNT"', literal)
        for literal in cases
    ]
    assert [row.amount for row in decode_payloads(spark, payloads)] == [
        Decimal(value) for value in cases.values()
    ]


@fast_hypothesis_settings
@given(records=transactions_strategy('ab ,"\\#\n\r\té😀'))
@example(records=make_txns_with_strings(EDGE_CASE_STRINGS + LINE_BREAKS + [""]))
def test_csv_export_round_trips_with_spark_and_python_readers(
    spark, tmp_path_factory, records
):
    export_dir = tmp_path_factory.mktemp("export") / "csv"
    for _ in range(2):
        assert write_csv(
            create_df(spark, records, TRANSACTION_SCHEMA).repartition(2),
            str(export_dir),
        ) == len(records)
    assert_same_rows(read_csv(spark, str(export_dir)).collect(), empty_as_null(records))
    merchants = []
    for part_file in export_dir.glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            merchants += [row["merchant"] for row in csv.DictReader(file)]
    assert sorted(merchants) == sorted(record["merchant"] or "" for record in records)


@fast_hypothesis_settings
@given(records=transactions_strategy('ab ,"\\#\té😀'))
@example(records=make_txns_with_strings(EDGE_CASE_STRINGS))
def test_lines_written_by_python_are_parsed_exactly(spark, records):
    lines = [
        {"file_id": 1, "line_no": n, "line_text": to_csv_line(record)}
        for n, record in enumerate(records, start=2)
    ]
    parsed_df = (
        CsvFiles.from_lines(create_df(spark, lines, CSV_LINE_SCHEMA))
        .records()
        .drop("file_id")
    )
    assert_same_rows(parsed_df.collect(), empty_as_null(records))


def test_from_folder_reads_each_file_and_rejects_only_malformed_lines(spark, tmp_path):
    quoted = txn(
        " a", merchant='Lee, "Jr" & Co ', timestamp=datetime(2024, 3, 10, 2, 30, 0, 1)
    )
    write_csv_file(
        tmp_path / "7.csv",
        ['x,"unclosed,c,1,d,e,f,,0', quoted, CSV_HEADER, "a,b", txn("#b")],
    )
    write_csv_file(tmp_path / "file_id=8" / "part-1.csv", [txn("c")])
    write_csv_file(tmp_path / "header only.csv", [])
    csv_files = CsvFiles.from_folder(spark, str(tmp_path))
    assert collect_sorted_rows(csv_files.records()) == [
        (7, *quoted.values()),
        (7, *txn("#b").values()),
        (8, *txn("c").values()),
    ]
    reasons = collect_sorted_rows(csv_files.parsed().select("reject_reason").dropna())
    assert reasons == [("bad_value",), ("wrong_field_count",), ("wrong_field_count",)]
    assert csv_files.file_ids.count() == 3


def test_from_folder_matches_from_lines_across_input_splits(
    spark, medium_data, tmp_path
):
    lines_df = load(spark, medium_data, "csv_lines")
    for file_id, lines in (
        lines_df.orderBy("line_no").toPandas().groupby("file_id").line_text
    ):
        line_ending = "\r\n" if file_id % 2 else "\n"
        (tmp_path / f"{file_id}.csv").write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        parsed_df = CsvFiles.from_folder(spark, str(tmp_path)).parsed()
    assert collect_sorted_rows(parsed_df) == collect_sorted_rows(
        CsvFiles.from_lines(lines_df).parsed()
    )


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    record = txn("a", merchant='Two\r\n"lines"\n')
    headers = {
        1: [*reversed(TRANSACTION_COLUMNS), "channel"],
        2: [name for name in TRANSACTION_COLUMNS if name != "amount"],
        3: [*TRANSACTION_COLUMNS, "merchant"],
    }
    for file_id, columns in headers.items():
        with (tmp_path / f"{file_id}.csv").open(
            "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
                [columns, *[[record.get(name) for name in columns]] * 2]
            )
    csv_files = CsvFiles.from_folder(spark, str(tmp_path), multiline=True)
    assert collect_sorted_rows(csv_files.records()) == [(1, *record.values())] * 2
    assert collect_sorted_rows(csv_files.files) == [
        (1, None),
        (2, "amount"),
        (3, "merchant"),
    ]
    rejected_df = (
        csv_files.parsed().where("file_id = 2").select("line_no", "reject_reason")
    )
    assert collect_sorted_rows(rejected_df) == [
        (2, "missing_columns"),
        (5, "missing_columns"),
    ]


def test_same_filename_in_different_subdirectories_gets_distinct_ids(spark, tmp_path):
    input_dir = tmp_path / "raw files"
    for name in ("12.csv", "monday/12.csv", "tuesday/12.csv"):
        write_csv_file(input_dir / name, [txn(name)])
    csv_files = CsvFiles.from_folder(spark, f"{input_dir}/")
    file_ids = collect_sorted_rows(csv_files.records().select("file_id"))
    assert (
        file_ids == collect_sorted_rows(csv_files.file_ids)
        and file_ids[0] == (12,)
        and len(set(file_ids)) == 3
    )


def test_write_csv_per_file_groups_and_sorts_shuffled_rows(spark, tmp_path):
    shuffled_df = create_file_rows_df(
        spark, [txn(str(n), file_id=n % 3) for n in range(60)]
    ).repartition(4)
    assert write_csv_per_file(shuffled_df, str(tmp_path / "files")) == 60
    written = [
        list(csv.DictReader(part.read_text().splitlines()))
        for part in sorted(tmp_path.rglob("part-*.csv"))
    ]
    assert [[int(row["transaction_id"]) for row in rows] for rows in written] == [
        [*range(n, 60, 3)] for n in range(3)
    ]


def test_missing_directory_raises_error_with_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        CsvFiles.from_folder(spark, str(tmp_path / "nowhere"))
