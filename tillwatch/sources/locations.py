"""Resolve command-line location strings to tables, topics and transactions."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillwatch.errors import SetupError
from tillwatch.functions.predicates import all_not_null
from tillwatch.schema import FILE_TRANSACTION_SCHEMA
from tillwatch.scratch import materialize
from tillwatch.sources.csv_files import CsvFiles, to_file_rows, read_csv
from tillwatch.sources.jdbc import JDBC_CONF_PREFIX, Database, JdbcTable
from tillwatch.sources.tables import CatalogTable, ParquetTable, Table, cast_to_schema
from tillwatch.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic

# Maps each raw CSV location scheme to whether quoted values may span lines.
MULTILINE_BY_CSV_SCHEME = {"csv": False, "multiline-csv": True}


def open_database(spark: SparkSession) -> Database:
    """Return the database configured in the session."""
    database = Database.from_session(spark)
    if database is None:
        raise SetupError(f"A database table needs the setting {JDBC_CONF_PREFIX}url.")
    return database


def open_table(spark: SparkSession, location: str) -> Table:
    """Open ``db:NAME[?shard_by=SQL]`` in the session's database, ``catalog:NAME[?buckets=N]``, or a Parquet path."""
    uri = urlsplit(location)
    options = dict(parse_qsl(uri.query))
    if uri.scheme == "db":
        return JdbcTable(spark, open_database(spark), uri.path, options.get("shard_by"))
    if uri.scheme == "catalog":
        num_buckets = options.get("buckets")
        return CatalogTable(spark, uri.path, int(num_buckets) if num_buckets else None)
    return ParquetTable(spark, location)


def open_table_in_namespace(spark: SparkSession, namespace: str, name: str) -> Table:
    """Open the named table in a directory, a database schema ``db:SCHEMA``, or ``catalog:DATABASE``."""
    separator = "." if urlsplit(namespace).scheme in ("db", "catalog") else "/"
    return open_table(spark, f"{namespace}{separator}{name}")


def open_topic(
    spark: SparkSession, location: str, batch_size: int | None = None
) -> Topic:
    """Open ``kafka://SERVERS/TOPIC[?OPTION=VALUE]``, or a directory-backed topic for any other location.

    ``batch_size`` is the maximum number of Kafka messages or files per micro-batch.
    """
    uri = urlsplit(location)
    if uri.scheme == "kafka":
        topic_name = uri.path.strip("/") or DEFAULT_TOPIC
        return KafkaTopic(
            spark, uri.netloc, topic_name, batch_size, dict(parse_qsl(uri.query))
        )
    return FolderTopic(spark, location, batch_size)


def open_csv(spark: SparkSession, location: str) -> CsvFiles:
    """Open raw CSV files at a path, ``csv:PATH``, or ``multiline-csv:PATH`` if quoted values may span lines."""
    scheme, _, path = location.partition(":")
    return CsvFiles.from_folder(
        spark,
        path if scheme in MULTILINE_BY_CSV_SCHEME else location,
        multiline=MULTILINE_BY_CSV_SCHEME.get(scheme, False),
    )


def read_file_rows(
    spark: SparkSession, location: str, *, with_unreadable: bool = False
) -> DataFrame:
    """Read file transactions from a table or raw CSV files, including ``record_no`` if present.

    If ``with_unreadable`` is set, each rejected CSV line is included as a row with only ``file_id`` populated.
    """
    if location.partition(":")[0] in MULTILINE_BY_CSV_SCHEME:
        parsed_lines = materialize(open_csv(spark, location).parsed().drop("line_text"))
        rejected_df = parsed_lines.filter(
            all_not_null("reject_reason") & with_unreadable
        ).select("file_id")
        df = materialize(
            to_file_rows(parsed_lines).unionByName(
                rejected_df, allowMissingColumns=True
            )
        )
    else:
        df = open_table(spark, location).read()
    return cast_to_schema(
        df,
        FILE_TRANSACTION_SCHEMA
        + (", record_no bigint" if "record_no" in df.columns else ""),
    )


def read_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Read the valid records of raw files at ``csv:PATH``, all rows of a CSV export at ``export:PATH``, or a table."""
    scheme, _, path = location.partition(":")
    if scheme in MULTILINE_BY_CSV_SCHEME:
        return open_csv(spark, location).records()
    if scheme == "export":
        return read_csv(spark, path)
    return open_table(spark, location).read()
