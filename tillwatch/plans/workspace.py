"""Scratch workspace for everything written by a single query run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.scratch import new_scratch_path
from tillwatch.sources.dataset import ARRIVAL_COLUMNS, load
from tillwatch.sources.jdbc import Database
from tillwatch.sources.tables import ParquetTable
from tillwatch.streaming.progress import StreamCheckpoint
from tillwatch.streaming.replay import replay


def get_or_create_scratch_database(spark: SparkSession) -> Database:
    """The database in the session's ``spark.tillwatch.jdbc.*`` settings, or else a new embedded one."""
    return Database.from_session(spark) or Database.embedded(spark)


class QueryWorkspace:
    """A new scratch directory on shared cluster storage, paired with the query's input data directory."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_scratch_path(spark, label)
        self.progress = StreamCheckpoint(self.path("progress"))

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self.folder}/{name}"

    def table(self, table_name: str) -> ParquetTable:
        """Return a Parquet table inside the workspace."""
        return ParquetTable(self.spark, self.path(table_name))

    def working_copy(self, table_name: str) -> ParquetTable:
        """Copy an input table into the workspace so that a job can modify it."""
        table_copy = self.table(table_name)
        table_copy.replace(load(self.spark, self.data_dir, table_name))
        return table_copy

    def replay(
        self, table_name: str, start_job: Callable[[DataFrame], StreamingQuery]
    ) -> None:
        """Replay a full input table through a streaming job in arrival order."""
        replay(
            load(self.spark, self.data_dir, table_name),
            ARRIVAL_COLUMNS[table_name],
            self.path("inbox"),
            start_job,
        )
