"""Tables backed by Parquet directories or the session catalog. Each table supports a single writer at a time."""

import secrets
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillwatch import files
from tillwatch.errors import DataError, MissingInputError
from tillwatch.session import setting

Schema = StructType | str


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Run a file write and return the number of rows written, without a second pass."""
    observation = Observation()
    # Hadoop commits everything under a job's attempt id, which Spark leaves at 0. A random id prevents this write
    # from committing task output left by an earlier application that was killed.
    with setting(
        df.sparkSession,
        "mapreduce.job.application.attempt.id",
        str(secrets.randbits(31)),
    ):
        write_fn(df.observe(observation, count("*").alias("rows")).write)
    return observation.get["rows"]


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0, numPartitions=1)
        .select(lit(None).cast(_to_struct_type(schema)).alias("row"))
        .select("row.*")
    )


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name and cast them to its types. Raise ``DataError`` if any are missing."""
    _require_columns(df.columns, schema, "The input")
    return df.select(
        *[
            col(field.name).cast(field.dataType).alias(field.name)
            for field in _to_struct_type(schema)
        ]
    )


def _require_columns(columns: list[str], schema: Schema, description: str) -> None:
    actual_columns = {name.lower() for name in columns}
    if missing_columns := [
        name
        for name in _to_struct_type(schema).names
        if name.lower() not in actual_columns
    ]:
        raise DataError(
            f"{description} lacks the column(s) {', '.join(missing_columns)}"
        )


def _marker(change_id: str) -> str:
    return f"_change-{quote(change_id, safe='')}"


def _to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


@dataclass(frozen=True)
class Table(ABC):
    """Base table interface. Jobs that use only these methods work with any storage backend."""

    spark: SparkSession

    @abstractmethod
    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read all rows, applying the columns and types of ``schema`` if given. The table must have those columns."""

    @abstractmethod
    def create_if_absent(self, schema: Schema) -> None:
        """Create an empty table with the given schema. An existing table keeps its data and schema."""

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""

    @abstractmethod
    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count. ``df`` must not read from this table."""

    def snapshot(self, schema: Schema) -> DataFrame:
        """Like ``read``, for jobs that need consistent results across multiple scans."""
        return self.read(schema)

    def create_keyed(self, schema: Schema) -> None:
        """Like ``create_if_absent``, but make the first column the primary key if the backend supports it."""
        self.create_if_absent(schema)

    def is_keyed(self) -> bool:
        """Return whether ``append`` automatically skips rows whose key already exists."""
        return False


@dataclass(frozen=True)
class ParquetTable(Table):
    """A directory of Parquet files, optionally partitioned by the ``partition_by`` column."""

    path: str
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def read(self, schema: Schema | None = None) -> DataFrame:
        files.require_path(self.spark, self.path, "table")
        if schema is None:
            return self.spark.read.parquet(self.path)
        expected_schema = _to_struct_type(schema)
        # Spark would fill a missing column with nulls. A table with no files has no schema to validate.
        with suppress(AnalysisException):
            _require_columns(
                self.spark.read.parquet(self.path).columns,
                expected_schema,
                f"The table at {self.path}",
            )
        return (
            self.spark.read.schema(expected_schema)
            .parquet(self.path)
            .select(*expected_schema.names)
        )

    def create_if_absent(self, schema: Schema) -> None:
        self._finish_update()
        # An interrupted create leaves a directory with only hidden files, so treat that as a missing table.
        if not files.exists(self.spark, f"{self.path}/[^_.]*"):
            self._write(create_empty_df(self.spark, schema), "append")

    def append(self, df: DataFrame) -> int:
        self._finish_update()
        return self._write(df, "append")

    def replace(self, df: DataFrame) -> int:
        self._finish_update()
        return self._write(df, "overwrite")

    def partitions_of(self, df: DataFrame) -> Column:
        """Return a predicate that prunes a table scan to the partitions present in ``df``."""
        if self.partition_by is None:
            return lit(True)
        partition_values = [
            value for (value,) in df.select(self.partition_by).distinct().collect()
        ]
        partition_column = col(self.partition_by)
        predicate = partition_column.isin(
            [value for value in partition_values if value is not None]
        )
        return (
            (predicate | partition_column.isNull())
            if None in partition_values
            else predicate
        )

    def update(
        self,
        change_id: str,
        schema: Schema,
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Idempotently apply a change computed from the table's current rows. Return False if already applied.

        ``update_fn`` maps the existing rows to the new contents of the affected partitions, or of the whole table if
        it is unpartitioned. The result is staged in ``<path>.updates`` before any existing file is overwritten. If
        the application stops during the overwrite, the next write completes it first.
        """
        self._finish_update()
        if self.has_applied(change_id):
            return False
        existing_df = (
            self.read(schema) if self.exists() else create_empty_df(self.spark, schema)
        )
        cast_to_schema(update_fn(existing_df), schema).write.parquet(
            self._staged, "overwrite"
        )
        files.touch(self.spark, f"{self._staged}/{_marker(change_id)}")
        self._finish_update(schema)
        return True

    def has_applied(self, change_id: str) -> bool:
        """Return whether ``update`` has completed the change."""
        return files.exists(self.spark, f"{self._updates}/applied/{_marker(change_id)}")

    @property
    def _updates(self) -> str:
        return f"{self.path.rstrip('/')}.updates"

    @property
    def _staged(self) -> str:
        return f"{self._updates}/staged"

    def _finish_update(self, schema: Schema | None = None) -> None:
        """Commit the staged update if it has a completion marker and has not been applied yet."""
        for marker in files.list_matching_names(
            self.spark, f"{self._staged}/{_marker('')}*"
        ):
            applied_marker_path = f"{self._updates}/applied/{marker}"
            if not files.exists(self.spark, applied_marker_path):
                self._write(
                    ParquetTable(self.spark, self._staged).read(schema),
                    "overwrite",
                    scope="dynamic",
                )
                files.touch(self.spark, applied_marker_path)

    def _write(self, df: DataFrame, mode: str, scope: str = "static") -> int:
        if self.partition_by:
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            df = df.hint("rebalance", self.partition_by)

        def write(writer: DataFrameWriter) -> None:
            writer.option("partitionOverwriteMode", scope).parquet(
                self.path, mode, self.partition_by
            )

        return write_and_count(df, write)


@dataclass(frozen=True)
class CatalogTable(Table):
    """A table in the session catalog, bucketed by transaction id if ``buckets`` is set.

    Bucketing helps when large batches are joined against a long history: only the batch is shuffled to match the
    buckets, never the history.
    """

    name: str
    buckets: int | None = None

    def read(self, schema: Schema | None = None) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            raise MissingInputError(f"No table named {self.name} found in the catalog")
        # Micro-batches write through a separate session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df if schema is None else cast_to_schema(df, schema)

    def create_if_absent(self, schema: Schema) -> None:
        self._write(create_empty_df(self.spark, schema).write, "ignore")

    def append(self, df: DataFrame) -> int:
        self.create_if_absent(df.schema)
        aligned_df = df.select(*self.spark.table(self.name).columns)
        return write_and_count(
            self._by_bucket(aligned_df), lambda writer: writer.insertInto(self.name)
        )

    def replace(self, df: DataFrame) -> int:
        return write_and_count(
            self._by_bucket(df), lambda writer: self._write(writer, "overwrite")
        )

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, "transaction_id") if self.buckets else df

    def _write(self, writer: DataFrameWriter, mode: str) -> None:
        table_writer = (
            writer.bucketBy(self.buckets, "transaction_id") if self.buckets else writer
        )
        table_writer.saveAsTable(self.name, mode=mode)
