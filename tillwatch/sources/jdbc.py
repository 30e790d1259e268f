"""Read and write relational database tables over JDBC."""

import dataclasses
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sha2

from tillwatch.errors import DataError, SetupError
from tillwatch.scratch import cached, is_local, materialize, new_scratch_path
from tillwatch.sources.tables import Schema, Table, cast_to_schema, create_empty_df

log = logging.getLogger(__name__)

JDBC_CONF_PREFIX = "spark.tillwatch.jdbc."
SHARD_COLUMN = "read_shard"
KEY_DIGEST_COLUMN = "key_digest"
_NUM_SHARDS = 4096
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits the concurrent connections per read or write."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Settings from ``spark.tillwatch.jdbc.*``: ``url``, ``connections`` and any JDBC property. None if unset."""
        jdbc_conf = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONF_PREFIX)
        }
        url = jdbc_conf.pop("url", None)
        max_connections = int(jdbc_conf.pop("connections", cls.connections))
        return cls(url, jdbc_conf, max_connections) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-process Derby database. Spark bundles Derby, so local runs need no server."""
        if not is_local(spark):
            raise SetupError(
                f"Executors can't reach an embedded database; set {JDBC_CONF_PREFIX}url."
            )
        scratch_uri = urlparse(new_scratch_path(spark, "database"))
        storage = "directory" if scratch_uri.scheme in ("", "file") else "memory"
        return cls(f"jdbc:derby:{storage}:{scratch_uri.path};create=true")

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's JDBC source; the caller's properties take precedence."""
        return {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    def execute(self, spark: SparkSession, statement: str) -> int:
        """Execute a statement in its own transaction and return the number of affected rows."""
        with self._connection(spark) as connection:
            return connection.createStatement().executeUpdate(statement)

    def create_schema_if_absent(self, spark: SparkSession, name: str) -> None:
        """Create the database schema if it does not exist."""
        with self._connection(spark) as connection:
            schemas = connection.getMetaData().getSchemas()
            while schemas.next():
                if schemas.getString(1).casefold() == name.casefold():
                    return
            connection.createStatement().executeUpdate(f"CREATE SCHEMA {name}")

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name using Spark's JDBC dialect for this database."""
        return self._dialect(spark).quoteIdentifier(column)

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a connection through Spark's connection factory, so it accepts the same settings as Spark's own."""
        properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                self.url, "none", properties
            )
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection


@dataclass(frozen=True)
class JdbcTable(Table):
    """A database table, read and written over parallel connections.

    Tables created by this class get a hidden column, ``read_shard``, a hash of the row's first column. Reads are
    partitioned on it, which avoids the skew of time or amount ranges. To partition reads of an externally created
    table, pass ``shard_by``: an integer expression in the database's SQL dialect, such as
    ``hashtext(transaction_id)``.

    A keyed table has a second hidden column as its primary key: ``key_digest``, the SHA-256 of the first column. A key
    on the raw string would limit its length, and many databases would ignore its case or trailing spaces.
    """

    database: Database
    name: str
    shard_by: str | None = None

    def read(self, schema: Schema | None = None) -> DataFrame:
        num_partitions = self.database.connections
        df = self._scan(self.name)
        if self.shard_by:
            partition_expr = f"COALESCE(ABS(MOD({self.shard_by}, {num_partitions})), 0)"
            df = self._scan(
                self.name,
                [
                    f"{partition_expr} = {partition_id}"
                    for partition_id in range(num_partitions)
                ],
            )
        elif SHARD_COLUMN in df.columns:
            partition_options = {
                "partitionColumn": SHARD_COLUMN,
                "lowerBound": "0",
                "upperBound": str(_NUM_SHARDS),
            }
            df = self._scan(
                self.name, numPartitions=str(num_partitions), **partition_options
            )
        else:
            log.warning(
                "Table %s is read over one connection; give shard_by to divide it",
                self.name,
            )
        return (
            df.drop(SHARD_COLUMN, KEY_DIGEST_COLUMN)
            if schema is None
            else cast_to_schema(df, schema)
        )

    def create_if_absent(self, schema: Schema) -> None:
        self._write(_add_shard_column(create_empty_df(self.spark, schema)), "ignore")

    def snapshot(self, schema: Schema) -> DataFrame:
        return materialize(self.read(schema))

    def create_keyed(self, schema: Schema) -> None:
        self.create_if_absent(schema)
        existing_df = self._scan(self.name)
        # Don't alter a table that was created externally or already populated without a primary key.
        if (
            SHARD_COLUMN in existing_df.columns
            and KEY_DIGEST_COLUMN not in existing_df.columns
            and existing_df.isEmpty()
        ):
            key_column = self.database.quoted(self.spark, KEY_DIGEST_COLUMN)
            self._execute(
                f"ALTER TABLE {self.name} ADD COLUMN {key_column} VARCHAR(64) DEFAULT '' NOT NULL PRIMARY KEY"
            )

    def is_keyed(self) -> bool:
        return KEY_DIGEST_COLUMN in self._scan(self.name).columns

    def append(self, df: DataFrame) -> int:
        self.create_if_absent(df.schema)
        if self.is_keyed():
            return self._insert_new_keys(df)
        with cached(
            _add_shard_column(df)
            if SHARD_COLUMN in self._scan(self.name).columns
            else df
        ) as output_df:
            row_count = output_df.count()
            self._write(output_df, "append")
        return row_count

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count.

        If an executor is lost just after committing, the task retry writes duplicates. The row count is therefore
        verified in the database, and the table is rewritten on a mismatch.
        """
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            self._write(_add_shard_column(df), "overwrite")
            actual_count = self._scan(
                f"(SELECT COUNT(*) AS stored_rows FROM {self.name}) counted"
            ).first()[0]
            if actual_count == expected_count:
                return expected_count
            log.warning(
                "Table %s holds %d rows after %d were sent",
                self.name,
                actual_count,
                expected_count,
            )
        raise DataError(
            f"Table {self.name} didn't hold the rows sent to it after {_MAX_WRITE_ATTEMPTS} attempts"
        )

    def _insert_new_keys(self, df: DataFrame) -> int:
        """Load ``df``, whose keys must be unique, into a staging table and insert the rows with new keys.

        The insert runs in a single transaction, probes only the primary key index, and is idempotent.
        """
        key_type_option = {"createTableColumnTypes": f"{KEY_DIGEST_COLUMN} VARCHAR(64)"}
        database = dataclasses.replace(
            self.database, properties={**self.database.properties, **key_type_option}
        )
        staging_table = JdbcTable(
            self.spark, database, f"{self.name}_{uuid.uuid4().hex[:12]}"
        )
        keyed_df = df.withColumn(KEY_DIGEST_COLUMN, sha2(df.columns[0], 256))
        quoted_names = [
            self.database.quoted(self.spark, name)
            for name in (KEY_DIGEST_COLUMN, SHARD_COLUMN, *df.columns)
        ]
        key_column = quoted_names[0]
        columns_sql = ", ".join(quoted_names)
        staging_table.create_if_absent(keyed_df.schema)
        try:
            with cached(keyed_df):
                staging_table.replace(keyed_df)
            return self._execute(
                f"INSERT INTO {self.name} ({columns_sql}) SELECT {columns_sql} FROM {staging_table.name} sent "
                f"WHERE NOT EXISTS (SELECT 1 FROM {self.name} held WHERE held.{key_column} = sent.{key_column})"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table.name}")

    def _execute(self, statement: str) -> int:
        return self.database.execute(self.spark, statement)

    def _scan(
        self, relation: str, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        properties = {**self.database.options, **options}
        return self.spark.read.jdbc(
            self.database.url, relation, predicates=predicates, properties=properties
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        if schema_name := self.name.rpartition(".")[0]:
            self.database.create_schema_if_absent(self.spark, schema_name)
        writer = df.write.option("numPartitions", self.database.connections)
        writer.jdbc(self.database.url, self.name, mode, self.database.options)


def _add_shard_column(df: DataFrame) -> DataFrame:
    return df.withColumn(SHARD_COLUMN, pmod(F.hash(df.columns[0]), lit(_NUM_SHARDS)))
