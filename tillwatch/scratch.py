"""Scratch storage in the cluster's shared directory, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillwatch import files
from tillwatch.errors import SetupError
from tillwatch.session import setting

SHARED_DIR_CONF = "spark.checkpoint.dir"
_TEMP_ROOT_CONF = "spark.tillwatch.temporaryRoot"
_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Thread-local rather than session-scoped, so a step never deletes the tables of a concurrent query.
_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise SetupError(
            f"Set {SHARED_DIR_CONF} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, temporary within ``temporary_scratch`` or ``leaves_only_result``."""
    persistent_root = (
        f"{get_shared_dir(spark)}/tillwatch-{spark.sparkContext.applicationId}"
    )
    root = _step_dir.get() or spark.conf.get(_TEMP_ROOT_CONF, persistent_root)
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Final results must be written inside the block."""
    with files.temporary_folder(spark, get_shared_dir(spark)) as temp_dir, setting(
        spark, _TEMP_ROOT_CONF, temp_dir
    ):
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to the shared directory and read them back.

    This truncates the lineage. Unlike a checkpoint, a Parquet table also allows downstream column pruning and gives
    the optimizer actual sizes instead of estimates that compound with every iteration.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def leaves_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        result_path = new_scratch_path(spark, "step")
        with files.temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
            token = _step_dir.set(temp_dir)
            try:
                return _materialize_to_parquet(step(rows, *args, **kwargs), result_path)
            finally:
                _step_dir.reset(token)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    # By default a cached plan keeps every shuffle partition, so a small batch would be written as that many files.
    with setting(rows.sparkSession, _COALESCE_CACHED_CONF, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    # Shuffle files are not needed after the write, but would otherwise remain until the next garbage collection.
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
