"""Read and write transaction CSV files: a header line, then comma-separated records with embedded quotes doubled."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    count,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillwatch import files
from tillwatch.functions.barrier import optimization_barrier
from tillwatch.functions.numbers import integer_divide
from tillwatch.functions.predicates import all_not_null
from tillwatch.functions.times import ISO_MICROSECONDS
from tillwatch.operators.cleaning import filter_accepted, conform_types
from tillwatch.operators.ordered import with_running_aggregates, with_positions
from tillwatch.operators.skew import (
    find_hot_keys,
    salted_join,
    filter_by_keys,
    salt_by_value_and_partition,
)
from tillwatch.schema import TRANSACTION_SCHEMA, TRANSACTION_COLUMNS
from tillwatch.scratch import materialize
from tillwatch.sources.tables import write_and_count
from tillwatch.sources.text_files import merge_multiline_records, read_numbered_lines

log = logging.getLogger(__name__)

MISSING_COLUMNS = "missing_columns"
WRONG_FIELD_COUNT = "wrong_field_count"

_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": ISO_MICROSECONDS,
}

# A field is quoted, or starts with anything but a quote, or is empty.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# A file is split into multiple part files only if its ordering column spans more than this range.
_ROWS_PER_PART = 1 << 20
_MAX_LOGGED_FILES = 20


@dataclass(frozen=True)
class CsvFiles:
    """Input CSV files, parsed line by line so a stray quote corrupts only one line and large files are splittable.

    ``lines`` has ``file_id``, ``line_no`` and ``line_text`` for each data line, plus its header's ``layout``: the field
    count (``width``) and the indices of the nine columns (``places``). ``files`` has every ``file_id``, including
    header-only files, and any columns missing from the header (``lacking``). Files with missing columns yield no records.
    """

    lines: DataFrame
    files: DataFrame

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, *, multiline: bool = False
    ) -> "CsvFiles":
        """Recursively read the files at a path or glob, mapping fields by each file's own header.

        Column names must match exactly, and a duplicate name counts as missing. Extra columns are ignored. With
        ``multiline``, quoted values may span lines, and a stray quote corrupts all lines up to the next quote.
        """
        files.require_path(spark, path, "CSV input")
        lines = read_numbered_lines(spark, path)
        lines = materialize(merge_multiline_records(lines)) if multiline else lines
        lines = lines.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))

        header_names = lines.filter("is_first").select(
            "file_id", "part", _parse_fields(col("line_text")).alias("names")
        )
        headers = materialize(
            header_names.withColumn("lacking", _find_missing_columns(col("names")))
        )
        missing_by_file = headers.groupBy("file_id").agg(
            F.max("lacking").alias("lacking")
        )
        for file_id, missing_columns in (
            missing_by_file.filter(all_not_null("lacking"))
            .orderBy("file_id")
            .take(_MAX_LOGGED_FILES)
        ):
            log.warning(
                "File %d at %s is withheld: it lacks %s", file_id, path, missing_columns
            )

        column_indices = array(
            *[
                array_position("names", name).cast("int") - 1
                for name in TRANSACTION_COLUMNS
            ]
        )
        valid_headers = headers.join(
            missing_by_file.filter(~all_not_null("lacking")), "file_id", "left_semi"
        )
        layouts = materialize(
            valid_headers.select(
                "file_id", "part", _build_layout_struct(size("names"), column_indices)
            )
        )
        data_lines = salted_join(
            lines.filter(~col("is_first")),
            layouts,
            ["file_id", "part"],
            "left",
            salt_by="line_no",
        )
        return cls(
            data_lines.select("file_id", "line_no", "line_text", "layout"),
            missing_by_file,
        )

    @classmethod
    def from_lines(cls, numbered_lines: DataFrame) -> "CsvFiles":
        """Build from ``file_id``, ``line_no`` and ``line_text`` rows in the standard layout. Line 1 is the header."""
        num_fields = len(TRANSACTION_COLUMNS)
        data_lines = numbered_lines.filter(col("line_no") != 1).select(
            "*", _build_layout_struct(lit(num_fields), lit([*range(num_fields)]))
        )
        return cls(
            data_lines,
            numbered_lines.select(
                "file_id", lit(None).cast("string").alias("lacking")
            ).distinct(),
        )

    @property
    def file_ids(self) -> DataFrame:
        """The ``file_id`` of every file."""
        return self.files.select("file_id")

    def only(self, file_ids: DataFrame) -> "CsvFiles":
        """Filter to the files with the given ids."""
        lines = filter_by_keys(
            self.lines, file_ids, salt_by=salt_by_value_and_partition("line_text")
        )
        return CsvFiles(lines, self.files.join(file_ids, "file_id", "left_semi"))

    def parsed(self) -> DataFrame:
        """Return every line with its typed fields or a ``reject_reason``.

        The reason is the first of ``missing_columns``, ``wrong_field_count`` and ``bad_value`` that applies. Empty
        fields become null. Strings keep their whitespace and leading zeros.
        """
        raw_fields = col("parts")
        layout = col("layout")
        values = [
            _unquote_field(get(raw_fields, layout["places"][index]))
            for index in range(len(TRANSACTION_COLUMNS))
        ]
        named_fields = [
            value.alias(name)
            for value, name in zip(values, TRANSACTION_COLUMNS, strict=True)
        ]
        split_df = (
            self.lines.withColumn(
                "parts", optimization_barrier(_split_fields(col("line_text")))
            )
            .withColumn(
                "fields",
                optimization_barrier(
                    when(size(raw_fields) == layout["width"], struct(*named_fields))
                ),
            )
            .drop("parts")
        )
        reject_reason = when(layout.isNull(), MISSING_COLUMNS).when(
            col("fields").isNull(), WRONG_FIELD_COUNT
        )
        return conform_types(split_df, "fields", reject_reason).drop("layout")

    def records(self) -> DataFrame:
        """Return ``file_id`` and the nine transaction columns for the lines that parse successfully."""
        return filter_accepted(self.parsed()).select("file_id", *TRANSACTION_COLUMNS)


def to_file_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid records in materialized, parsed lines with ``row_id``, ``file_id``, ``line_no`` and ``record_no``.

    ``record_no`` numbers records from 1 within each file. ``row_id`` numbers them across all files, in file id order.
    """
    records = filter_accepted(parsed_lines).drop("line_text")
    record_counts = materialize(
        records.groupBy("file_id").agg(
            count("*").alias("size"), count("*").alias("up_to")
        )
    )
    numbered_df = with_positions(records, ["file_id"], ["line_no"])
    (hot_files,) = find_hot_keys(records, ["file_id"])
    joined_df = hot_files.join(
        numbered_df,
        with_running_aggregates(record_counts, [], ["file_id"], ["up_to"]),
        salt_by="line_no",
    )
    row_id = (col("up_to") - col("size") + col("position")).alias("row_id")
    return joined_df.select(
        row_id,
        "file_id",
        "line_no",
        col("position").alias("record_no"),
        *TRANSACTION_COLUMNS,
    )


def write_csv(transactions: DataFrame, path: str) -> int:
    """Overwrite the directory with CSV files of the nine transaction columns and return the row count.

    Every value survives a round trip, except that empty strings are read back as null.
    """
    df = transactions.select(*TRANSACTION_COLUMNS)
    return write_and_count(
        df, lambda writer: writer.options(**_CSV_OPTIONS).csv(path, "overwrite")
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_csv``. Values may span lines; a malformed record fails the read."""
    return _read_csv_with_schema(spark, path, TRANSACTION_SCHEMA)


def write_csv_per_file(
    transactions: DataFrame,
    path: str,
    order_by: str = "row_id",
    *,
    keep_other_files: bool = False,
) -> int:
    """Write each file's rows to ``<path>/file_id=N``, sorted by integer column ``order_by``, and return the row count.

    A file with millions of rows is written by multiple tasks, as part files whose names preserve the sort order.
    """
    df = transactions.select("file_id", order_by, *TRANSACTION_COLUMNS)
    repartitioned_df = df.repartitionByRange(
        "file_id", integer_divide(col(order_by), _ROWS_PER_PART)
    )
    overwrite_mode = "dynamic" if keep_other_files else "static"

    def write(writer: DataFrameWriter) -> None:
        writer.options(
            partitionOverwriteMode=overwrite_mode, **_CSV_OPTIONS
        ).partitionBy("file_id").csv(path, "overwrite")

    return write_and_count(
        repartitioned_df.sortWithinPartitions("file_id", order_by).drop(order_by), write
    )


def write_headers_only(file_ids: DataFrame, path: str) -> None:
    """Write a header-only file to ``<path>/file_id=N`` for each id, leaving other partitions unchanged."""
    headers = file_ids.select(
        "file_id", *[lit(name).alias(name) for name in TRANSACTION_COLUMNS]
    )
    headers.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "file_id"
    ).csv(path, "overwrite")


def read_csv_per_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_csv_per_file``."""
    return _read_csv_with_schema(
        spark, path, f"{TRANSACTION_SCHEMA}, file_id bigint"
    ).select("file_id", *TRANSACTION_COLUMNS)


def _build_layout_struct(num_fields: Column, column_indices: Column) -> Column:
    return struct(num_fields.alias("width"), column_indices.alias("places")).alias(
        "layout"
    )


def _find_missing_columns(header_names: Column) -> Column:
    """Return the transaction columns that are absent or duplicated in the header, comma-separated, or null if none."""

    def is_missing(column: Column) -> Column:
        return ~size(F.filter(header_names, lambda name: name == column)).eqNullSafe(1)

    return nullif(
        array_join(F.filter(lit([*TRANSACTION_COLUMNS]), is_missing), ","), lit("")
    )


def _parse_fields(line: Column) -> Column:
    return transform(_split_fields(line), _unquote_field)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if a quoted field is malformed.

    ``from_csv`` would silently close an unterminated quote, and lets a U+FFFF in one line corrupt subsequent lines.
    """
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _read_csv_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    files.require_path(spark, path, "CSV files")
    return spark.read.options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS).csv(
        path, schema
    )
