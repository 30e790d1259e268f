"""Running totals for incremental and streaming jobs. Update cost scales with the change, not the full history."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch import files
from tillwatch.sources.tables import ParquetTable, cast_to_schema, create_empty_df


@dataclass(frozen=True)
class Ledger:
    """Running totals per key. Each change is written to its own directory, and the directories are merged on read.

    ``keys`` and ``sums`` are DDL column lists. The first sum is a count, and keys with a count of 0 are dropped.
    Tiered compaction merges 16 directories into one at the next tier, so there are never more than a few dozen.
    """

    spark: SparkSession
    path: str
    keys: str
    sums: str

    def add(self, change_id: str, totals: DataFrame) -> None:
        """Add the totals of a micro-batch or a delivery. Idempotent for a given ``change_id``."""
        if self.has_added(change_id):
            return
        change_count = self._changes()
        dirs_before = self._folders(change_count)
        dirs_after = self._folders(change_count + 1)
        (output_dir,) = dirs_after - dirs_before
        entries = self._entries(dirs_before - dirs_after)
        compacted = self._summed(entries.union(cast_to_schema(totals, entries.schema)))
        ParquetTable(self.spark, output_dir).replace(
            compacted.sortWithinPartitions(compacted.columns[0])
        )
        # The new directory is invisible to readers until this commit marker exists.
        files.touch(self.spark, self._marker(change_id))

    def has_added(self, change_id: str) -> bool:
        """Return whether ``add`` has committed the change."""
        return files.exists(self.spark, self._marker(change_id))

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda entries: entries
    ) -> DataFrame:
        """Return the current totals, optionally applying ``key_filter`` to the entries before aggregation."""
        return self._summed(key_filter(self._entries(self._folders(self._changes()))))

    def _changes(self) -> int:
        return files.count(self.spark, f"{self._marker('')}*")

    def _marker(self, change_id: str) -> str:
        return f"{self.path}/_ledger/added/change-{quote(change_id, safe='')}"

    def _folders(self, change_count: int) -> set[str]:
        """Return the active directories. Each hex digit of ``change_count`` is the directory count for one tier."""
        digits = enumerate(reversed(f"{change_count:x}"))
        return {
            f"{self.path}/_ledger/{16**tier}-{slot}"
            for tier, digit in digits
            for slot in range(int(digit, 16))
        }

    def _entries(self, paths: set[str]) -> DataFrame:
        schema = f"{self.keys}, {self.sums}"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _summed(self, entries: DataFrame) -> DataFrame:
        sums_schema = StructType.fromDDL(self.sums)
        agg_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in sums_schema
        ]
        return (
            entries.groupBy(*entries.drop(*sums_schema.names).columns)
            .agg(*agg_exprs)
            .filter(col(sums_schema.names[0]) != 0)
        )
