"""Pieces of DuckDB SQL that several of the equivalent statements have in common."""

from tillwatch.schema import TRANSACTION_COLUMNS

COLUMNS = ", ".join(TRANSACTION_COLUMNS)

ACCOUNT_TOKEN = "'ACC_' || upper(left(sha256(account_number), 12))"
NAME_TOKEN = "'USER_' || upper(left(transaction_id, 8))"
MASKED_COLUMNS = f"{NAME_TOKEN} AS user_name, {ACCOUNT_TOKEN} AS account_number"
LEAK_COUNT = (
    f"count(*) FILTER (user_name = {NAME_TOKEN} OR account_number = {ACCOUNT_TOKEN})"
)

RISK_LEVEL = "CASE WHEN amount > 5000 THEN 'HIGH' WHEN amount > 1000 THEN 'MEDIUM' ELSE 'LOW' END"
AMOUNT_BUCKET = """CASE WHEN amount < 100 THEN 'micro' WHEN amount < 1000 THEN 'small'
                        WHEN amount < 5000 THEN 'medium' ELSE 'large' END"""
TIERS = f"{RISK_LEVEL} AS risk_level, {AMOUNT_BUCKET} AS amount_bucket"

TOTAL_AMOUNT = "sum(amount)::DECIMAL(22,2)"
FRAUD_COUNT = "count(*) FILTER (is_fraud = 1)"
LABELLED_COUNT = "count(*) FILTER (is_fraud IN (0, 1))"
FRAUD_RATE = f"{FRAUD_COUNT} / nullif({LABELLED_COUNT}, 0)"
IS_REASONABLE_FRAUD_RATE = "coalesce(avg(is_fraud) > 0 AND avg(is_fraud) < 0.5, false)"
VIOLATION_CONDITIONS = {
    "no_null_transaction_ids": "transaction_id IS NULL",
    "no_negative_amounts": "amount <= 0",
    "pii_masked_accounts": "NOT starts_with(account_number, 'ACC_')",
    "pii_masked_names": "NOT starts_with(user_name, 'USER_')",
}

PAYMENTS = "(SELECT * FROM raw_transactions WHERE amount > 0)"
DEDUPED_FILE_ROWS = """(
    SELECT * FROM file_transactions WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_id) = 1
)"""
DEDUPED_VALID_FILE_ROWS = """(
    SELECT * FROM file_transactions WHERE transaction_id IS NOT NULL AND amount > 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_id) = 1
)"""


def build_rounded_mean_sql(value: str, places: int) -> str:
    """The exact mean of a value with at most two decimals, rounded half away from zero."""
    hundredths = f"sum(({value}) * 100)::HUGEINT"
    units = f"(abs({hundredths}) * {2 * 10**places} + 100 * count({value})) // (200 * count({value}))"
    return f"((sign({hundredths}) * ({units}))::DECIMAL(18,0) * {10**-places})"


def build_merchant_risk_sql(rows: str) -> str:
    """The merchant risk table over a relation of transactions."""
    return f"""
        SELECT merchant, count(*) AS total_transactions, sum(is_fraud)::BIGINT AS fraud_count,
               {build_rounded_mean_sql("is_fraud::BIGINT * 100", 2)}::DOUBLE AS fraud_rate_pct,
               {build_rounded_mean_sql("amount", 2)}::DECIMAL(13,2) AS avg_amount
        FROM {rows} WHERE amount > 0 GROUP BY merchant
    """


def _build_conform_types_sql(text_rows: str) -> str:
    """Convert a relation with the nine fields as text and a ``fault`` to typed columns and a ``reject_reason``."""
    return rf"""(
        SELECT * EXCLUDE (fault, new_amount, new_time, new_label)
                 REPLACE (new_amount AS amount, new_time AS timestamp, new_label AS is_fraud),
               coalesce(fault, CASE WHEN (amount IS NULL) <> (new_amount IS NULL)
                                      OR (timestamp IS NULL) <> (new_time IS NULL)
                                      OR (is_fraud IS NULL) <> (new_label IS NULL)
                                    THEN 'bad_value' END) AS reject_reason
        FROM (
            SELECT *, TRY_CAST(amount AS DECIMAL(12,2)) AS new_amount,
                   CASE WHEN regexp_matches(timestamp, 'T.*(Z|[+-]\d\d:\d\d)$')
                        THEN make_timestamp(epoch_us(TRY_CAST(timestamp AS TIMESTAMPTZ)))
                        WHEN regexp_matches(timestamp, '^\d{{4}}-\d\d-\d\d')
                        THEN TRY_CAST(timestamp AS TIMESTAMP) END AS new_time,
                   CASE WHEN regexp_full_match(is_fraud, '[+-]?\d+')
                        THEN TRY_CAST(is_fraud AS SMALLINT) END AS new_label
            FROM ({text_rows})
        )
    )"""


_JSON_FIELDS = ", ".join(
    f"json_extract_string(object, '$.{name}') AS {name}" for name in TRANSACTION_COLUMNS
)
MESSAGE_FIELDS = f"""
    SELECT * EXCLUDE (object), {_JSON_FIELDS},
           CASE WHEN object IS NULL THEN 'malformed_json'
                WHEN NOT list_has_all(json_keys(object), {list(TRANSACTION_COLUMNS)}) THEN 'missing_field'
                WHEN transaction_id IS NULL THEN 'null_key' END AS fault
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS object
        FROM topic_messages
    )
"""
DECODED_MESSAGES = _build_conform_types_sql(MESSAGE_FIELDS)
ARRIVAL_NUMBER = "row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, partition_id, msg_offset)"
DEDUPED_MESSAGES = f"(SELECT * FROM {DECODED_MESSAGES} WHERE reject_reason IS NULL QUALIFY {ARRIVAL_NUMBER} = 1)"

_CSV_RECORD_REGEX = (
    "^" + ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(TRANSACTION_COLUMNS)) + "$"
)
_CSV_FIELDS = ", ".join(
    f"""nullif(if(starts_with(raw.{name}, '"'), replace(raw.{name}[2:-2], '""', '"'), raw.{name}), '') AS {name}"""
    for name in TRANSACTION_COLUMNS
)
PARSED_LINES = _build_conform_types_sql(f"""
    SELECT file_id, line_no, {_CSV_FIELDS},
           CASE WHEN NOT regexp_matches(line_text, '{_CSV_RECORD_REGEX}') THEN 'wrong_field_count' END AS fault
    FROM (SELECT *, regexp_extract(line_text, '{_CSV_RECORD_REGEX}', {list(TRANSACTION_COLUMNS)}) AS raw FROM csv_lines)
    WHERE line_no <> 1
""")
CSV_RECORDS = (
    f"(SELECT file_id, {COLUMNS} FROM {PARSED_LINES} WHERE reject_reason IS NULL)"
)
