"""Schema definitions as DDL strings. Timestamps are in UTC and stored without a time zone."""

# Columns are in CSV field order. The names are also the JSON message keys.
TRANSACTION_COLUMN_TYPES = {
    "transaction_id": "string",
    "user_name": "string",
    "account_number": "string",
    "amount": "decimal(12,2)",
    "merchant": "string",
    "transaction_type": "string",
    "location": "string",
    "timestamp": "timestamp_ntz",
    "is_fraud": "smallint",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_COLUMN_TYPES)
VALUE_COLUMNS = TRANSACTION_COLUMNS[1:]

TRANSACTION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRANSACTION_COLUMN_TYPES.items()
)
TRANSACTION_STRING_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTION_COLUMNS)
STAGED_TRANSACTION_SCHEMA = f"{TRANSACTION_SCHEMA}, ingested_at timestamp_ntz"
FILE_TRANSACTION_SCHEMA = f"row_id bigint, file_id bigint, {TRANSACTION_SCHEMA}"
CSV_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, arrived_at timestamp_ntz, payload string"
)
MERCHANT_RISK_SCHEMA = "merchant string, total_transactions bigint, fraud_count bigint, fraud_rate_pct double, avg_amount decimal(13,2)"

MESSAGE_POSITION_COLUMNS = ("partition_id", "msg_offset")
ARRIVAL_ORDER_COLUMNS = ("arrived_at", *MESSAGE_POSITION_COLUMNS)

TOTAL_AMOUNT_TYPE = "decimal(22,2)"
