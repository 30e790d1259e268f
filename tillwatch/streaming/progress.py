"""Checkpoint, state and trigger management for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch import files
from tillwatch.errors import SetupError
from tillwatch.functions.predicates import all_not_null
from tillwatch.operators.dedup import deduplicate_by_key
from tillwatch.schema import ARRIVAL_ORDER_COLUMNS
from tillwatch.scratch import cached
from tillwatch.session import setting

# Takes a micro-batch and its id.
BatchHandler = Callable[[DataFrame, str], None]
# Takes a micro-batch, its first row for each previously unseen transaction id, and the batch id.
ArrivalHandler = Callable[[DataFrame, DataFrame, str], None]

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_IS_NOTICE_COLUMN = "_is_notice"


@dataclass(frozen=True)
class StreamCheckpoint:
    """A checkpoint directory on shared storage that lets a job resume. Each job needs its own.

    Without a trigger ``interval`` such as ``"5 minutes"``, the job processes all available input and then stops.
    """

    path: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a stream writer with this job's checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its id, committing the batch after the handler returns.

        On restart, an interrupted batch is replayed with the same rows and id.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution for stateful streams, but the handler's own queries are stateless.
            with setting(
                batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
            ), cached(batch_df) as cached_df:
                handler(cached_df, str(batch_id))

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def for_each_first_arrival(
        self,
        stream: DataFrame,
        handler: ArrivalHandler,
        order_by: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
        existing_ids: DataFrame | None = None,
    ) -> StreamingQuery:
        """Like ``for_each_batch``, but also pass ``handler`` the first row for each previously unseen transaction id.

        Only the ids, not the full rows, are kept in Spark's on-disk state store, so the cost per batch does not grow
        with history. Ids from the ``existing_ids`` stream are marked as seen without being emitted.
        """
        # In a streaming query, current_timestamp is the batch start time and stays the same on replay.
        seen_ids = stream.select("transaction_id", current_timestamp().alias("at"))
        if existing_ids is not None:
            seen_ids = seen_ids.union(
                existing_ids.select("transaction_id", timestamp_seconds(lit(0)))
            )
        # Unlike dropDuplicates, an aggregation combines duplicate ids map-side, before the shuffle.
        first_seen = (
            seen_ids.filter(all_not_null("transaction_id"))
            .groupBy("transaction_id")
            .agg(F.min("at").alias("at"))
        )
        new_id_markers = (
            first_seen.filter(col("at") == current_timestamp())
            .drop("at")
            .withColumn(_IS_NOTICE_COLUMN, lit(True))
        )

        def process_batch(combined_df: DataFrame, batch_id: str) -> None:
            # The state store commits a partition only after it has been fully consumed.
            combined_df.count()
            batch_df = combined_df.filter(~all_not_null(_IS_NOTICE_COLUMN)).drop(
                _IS_NOTICE_COLUMN
            )
            new_ids = combined_df.filter(_IS_NOTICE_COLUMN)
            deduplicated_df = deduplicate_by_key(batch_df, order_by).join(
                new_ids, "transaction_id", "left_semi"
            )
            handler(batch_df, deduplicated_df.select(*batch_df.columns), batch_id)

        spark = stream.sparkSession
        with (
            setting(
                spark, f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER
            ),
            setting(
                spark,
                f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
                "true",
            ),
        ):
            return self.for_each_batch(
                stream.unionByName(new_id_markers, allowMissingColumns=True),
                process_batch,
                "update",
            )

    def interrupted_batches(self, spark: SparkSession) -> set[str]:
        """Return the ids of batches that were started but not committed. Call this before starting the job."""
        started, committed = (
            files.list_matching_names(spark, f"{self._checkpoint}/{log}/*")
            for log in ("offsets", "commits")
        )
        return set(started) - set(committed)

    def claim(self, spark: SparkSession, path: str) -> str:
        """Return the path of an output keyed by batch id, raising ``SetupError`` if it exists without this checkpoint."""
        if files.exists(spark, path) and not files.exists(spark, self._checkpoint):
            raise SetupError(
                f"{path} was in use, but {self.path} has no progress for it; use a new target."
            )
        return path

    @property
    def _checkpoint(self) -> str:
        return f"{self.path}/checkpoint"
