"""Test data builders. All names, account numbers and malformed messages are synthetic."""

import csv
import io
import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch import schema
from tillwatch.sources.dataset import SCHEMAS

Record = dict[str, object]

BASE_TIME = datetime(2024, 3, 4, 12)
CSV_HEADER = ",".join(schema.TRANSACTION_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def txn(
    transaction_id: str | None, amount: object = "10.00", **values: object
) -> Record:
    """Build a transaction with valid defaults, overridden by the given values."""
    return {
        "transaction_id": transaction_id,
        "user_name": "Ada Example",
        "account_number": "0012345",
        "amount": None if amount is None else Decimal(str(amount)),
        "merchant": "Corner Shop",
        "transaction_type": "purchase",
        "location": "Northwick",
        "timestamp": BASE_TIME,
        "is_fraud": 0,
        **values,
    }


def payload(record: Record, **values: object) -> str:
    """Serialize a transaction to a JSON payload, overriding fields with the given raw values."""
    return json.dumps({**_to_serializable(record), **values})


def to_csv_line(record: Record) -> str:
    """Serialize a transaction to a CSV line without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(_to_serializable(record).values())
    return buffer.getvalue()


def make_message(
    offset: int, text: str | None, minute: float | None = None, partition: int = 0
) -> Record:
    """Build a message arriving ``minute`` minutes after ``BASE_TIME``; ``minute`` defaults to the offset."""
    arrived_at = BASE_TIME + timedelta(minutes=offset if minute is None else minute)
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "arrived_at": arrived_at,
        "payload": text,
    }


def create_df(
    spark: SparkSession,
    records: Iterable[Record],
    ddl: str = schema.STAGED_TRANSACTION_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(records, ddl), ddl)


def create_file_rows_df(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame of file rows; ``row_id`` defaults to the record's position and ``file_id`` to 1."""
    rows = [
        {"row_id": row_id, "file_id": 1, **record}
        for row_id, record in enumerate(records)
    ]
    return create_df(spark, rows, schema.FILE_TRANSACTION_SCHEMA)


def write_parquet(path: Path, records: Iterable[Record], ddl: str) -> None:
    """Write the records as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, ddl), path)


def write_csv_file(path: Path, lines: Iterable[Record | str]) -> None:
    """Write a CSV file with a header from records and literal lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    csv_lines = [line if isinstance(line, str) else to_csv_line(line) for line in lines]
    path.write_text("\n".join([CSV_HEADER, *csv_lines]) + "\n", encoding="utf-8")


def write_input_tables(data_dir: Path, tables: Mapping[str, list[Record]]) -> str:
    """Write all five input tables, leaving any that are missing from ``tables`` empty."""
    for name, ddl in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), ddl)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate tables with many skewed keys, ties, nulls, boundary values and edge-case strings."""
    rng = random.Random(seed)
    edge_ids = ["", "a", "A", "a ", "abcdefgh-1", "ABCDEFGH-2", "ｚ", "😀"]
    staged = [
        _generate_edge_case_txn(rng, txn_id)
        for txn_id in edge_ids + [f"id-{n:05}" for n in range(900)]
    ]
    for record in staged:
        lag = rng.choice(
            [
                timedelta(0),
                timedelta(seconds=20),
                timedelta(hours=1),
                timedelta(-1),
                timedelta(9),
            ]
        )
        record["ingested_at"] = (
            None if rng.random() < 0.05 else (record["timestamp"] or BASE_TIME) + lag
        )
    staged += [txn(f"copy-{n}", ingested_at=BASE_TIME) for n in range(150)]

    def generate_incoming_txn() -> Record:
        candidate_ids = [
            None,
            "hot",
            rng.choice(edge_ids),
            f"id-{rng.randrange(750, 1100):05}",
        ]
        return _generate_edge_case_txn(
            rng, rng.choices(candidate_ids, [1, 15, 2, 32])[0]
        )

    rows = [generate_incoming_txn() for _ in range(500)]
    rows += [txn("selfsame", user_name="USER_SELFSAME"), *staged[20:40], *staged[30:40]]
    rng.shuffle(rows)
    file_rows = [
        {**row, "row_id": n, "file_id": rng.choice([0, n // 12, n // 12])}
        for n, row in enumerate(rows)
    ]
    return {
        "raw_transactions": staged,
        "file_transactions": file_rows,
        "masked_extracts": _generate_edge_case_extracts(rng, file_rows),
        "topic_messages": _generate_edge_case_messages(
            rng, [generate_incoming_txn() for _ in range(500)]
        ),
        "csv_lines": _generate_edge_case_lines(rng, file_rows),
    }


def _generate_edge_case_txn(rng: random.Random, transaction_id: str | None) -> Record:
    # The first start time falls in New York's DST gap; the steps land on time window boundaries.
    start = rng.choice(
        [
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 23, 55),
            datetime(1969, 12, 31, 23, 55),
        ]
    )
    step = rng.choice(
        [
            timedelta(minutes=5),
            timedelta(minutes=10),
            timedelta(hours=1),
            timedelta(1),
            timedelta(7),
        ]
    )
    event_time = (
        start
        + rng.randrange(-2, 3) * step
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    )
    index = rng.randrange(40)
    account = rng.choices(
        ["0012345", f"QZ{index}", rng.choice([None, "", "qz1", "QZ1 ", "ｚ", "😀"])],
        [4, 5, 1],
    )[0]
    edge_merchants = [
        None,
        "",
        " ",
        "corner  shop",
        "Café",
        "Café",
        'Lee, "Jr" \\ Co',
        "A\nB\r\nC",
        "ｚ",
        "😀",
    ]
    pii_leaks = [f"To QZ{index}/QZ{index}, xQZ1", "Gift from Holder 3"]
    boundary_amounts = [
        None,
        -5,
        0,
        "0.01",
        "99.99",
        100,
        1000,
        "1000.01",
        5000,
        "5000.01",
        "9999999999.99",
    ]
    return txn(
        transaction_id,
        rng.choices(
            [rng.choice(boundary_amounts), 2600, rng.randrange(1, 90_000) / 100],
            [3, 3, 4],
        )[0],
        user_name=(
            rng.choice([None, "", f"Holder {index // 3}", f"Holder {index // 6 * 2}"])
            if index % 7
            else None
        ),
        account_number=account,
        merchant=rng.choices(
            [
                "Corner Shop",
                f"Shop {index % 9}",
                rng.choice(edge_merchants + pii_leaks),
            ],
            [4, 3, 3],
        )[0],
        transaction_type=rng.choice(
            ["purchase", "purchase", "transfer", "transfer ", "a.b`c", "", None]
        ),
        location=rng.choice(["Northwick", "Northwick", "Southby", "Zé", "", None]),
        timestamp=None if rng.random() < 0.05 else event_time,
        is_fraud=rng.choices(
            [0, 1, None, 2, -1], [70, 90 if index % 9 == 0 else 10, 6, 1, 1]
        )[0],
    )


def _generate_edge_case_extracts(
    rng: random.Random, file_rows: list[Record]
) -> list[Record]:
    def mask_with_random_leaks(row: Record) -> Record:
        accounts = [
            "ACC_0123456789AB",
            "ACC_BA9876543210",
            "acc_1",
            "ACCX1",
            row["account_number"],
        ]
        names = ["USER_01234567", "USER", row["user_name"]]
        account = rng.choices(accounts, [60, 9, 1, 1, 2])[0]
        name = rng.choices(names, [60, 1, 3])[0]
        return {**row, "account_number": account, "user_name": name}

    extracts = [mask_with_random_leaks(row) for row in file_rows[:300]]
    return [*extracts, *[extracts[5]] * 150, {**extracts[6], "row_id": -1}]


def _generate_edge_case_messages(
    rng: random.Random, records: list[Record]
) -> list[Record]:
    def generate_payload(record: Record) -> str | None:
        valid = payload(record)
        unusual = [
            {"amount": "12.345"},
            {"amount": 1.005},
            {"is_fraud": "1"},
            {"timestamp": "2024-03-10T08:00:00+05:30"},
            {"timestamp": "2024-03-10T02:30:00Z"},
            {"device": {"amount": 0}},
            {"merchant": 7},
        ]
        invalid = [
            {"amount": "12,50"},
            {"amount": 1e10},
            {"timestamp": "2024-02-30T00:00:00"},
            {"is_fraud": 40000},
        ]
        malformed = [
            None,
            "",
            "[1]",
            "null",
            valid[:40],
            valid + "x",
            f"[{valid}]",
            valid.replace('"amount"', '"Amount"'),
        ]
        return rng.choices(
            [
                valid,
                payload(record, **rng.choice(unusual + invalid)),
                rng.choice(malformed),
            ],
            [7, 2, 1],
        )[0]

    return [
        make_message(n, generate_payload(row), rng.randrange(12) * 20, rng.randrange(3))
        for n, row in enumerate(records)
    ]


def _generate_edge_case_lines(
    rng: random.Random, file_rows: list[Record]
) -> list[Record]:
    file_lines: dict[int, list[str]] = {
        -1: [CSV_HEADER],
        999: [to_csv_line(txn("in-place-of-a-header"))],
    }
    for row in file_rows:
        valid = to_csv_line(
            {
                **row,
                "merchant": row["merchant"] and " ".join(row["merchant"].splitlines()),
            }
        )
        malformed = [
            "",
            CSV_HEADER,
            f"{valid},web",
            "a,b",
            'a,b,c,1,d,e,f,,"0',
            "a,b,c,1 EUR,d,e,f,,0",
            'a,"",c,"1.005",,,,,',
        ]
        file_lines.setdefault(row["file_id"], [CSV_HEADER]).append(
            rng.choices([valid, rng.choice(malformed)], [12, 1])[0]
        )
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, lines in file_lines.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _to_serializable(record: Record) -> Record:
    values = {name: record[name] for name in schema.TRANSACTION_COLUMNS}
    amount, ts = values["amount"], values["timestamp"]
    return {
        **values,
        "amount": None if amount is None else float(amount),
        "timestamp": ts and ts.isoformat(),
    }


def _to_arrow_table(records: Iterable[Record], ddl: str) -> pa.Table:
    fields = [field.split() for field in ddl.split(", ")]
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields]),
    )
