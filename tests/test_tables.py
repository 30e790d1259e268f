import shutil
import uuid
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, spark_partition_id

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.made_up import create_df, txn
from tillwatch import files, scratch
from tillwatch.errors import SetupError
from tillwatch.operators.dedup import get_new_records
from tillwatch.schema import STAGED_TRANSACTION_SCHEMA
from tillwatch.sources.jdbc import Database, JdbcTable
from tillwatch.sources.locations import open_table, open_topic, open_table_in_namespace
from tillwatch.sources.tables import CatalogTable, ParquetTable
from tillwatch.sources.topics import FolderTopic, from_kafka_records

COUNTER_SCHEMA = "part int, total bigint"


def unique_table_name():
    return f"table_{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


@pytest.fixture(
    params=["folder", "partitioned folder", "catalog", "buckets", "database"]
)
def table(request, spark, tmp_path, database):
    return {
        "folder": ParquetTable(spark, str(tmp_path / "table")),
        "partitioned folder": ParquetTable(
            spark, str(tmp_path / "table"), partition_by="is_fraud"
        ),
        "catalog": CatalogTable(spark, unique_table_name()),
        "buckets": CatalogTable(spark, unique_table_name(), buckets=3),
        "database": JdbcTable(spark, database, f"staging.{unique_table_name()}"),
    }[request.param]


@pytest.mark.parametrize("table", ["folder", "catalog"], indirect=True)
def test_append_ignores_uncommitted_files_from_killed_job(spark, table):
    table.append(create_df(spark, [txn("a")]))
    part_files = [Path(urlparse(path).path) for path in table.read().inputFiles()]
    stale_task_dir = part_files[0].parent / "_temporary" / "0" / "task_of_a_killed_job"
    stale_task_dir.mkdir(parents=True)
    for part_file in part_files:
        shutil.copy(part_file, stale_task_dir / f"part-uncommitted-{part_file.name}")
    table.append(create_df(spark, [txn("b")]))
    assert collect_sorted_rows(table.read().select("transaction_id")) == [
        ("a",),
        ("b",),
    ]


def test_create_if_absent_recovers_from_interrupted_creation(new_table, tmp_path):
    (tmp_path / "table" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        new_table("table").create_if_absent(COUNTER_SCHEMA)
    assert new_table("table").read().columns == ["part", "total"]
    assert len(list((tmp_path / "table").glob("part-*"))) == 1


def test_jdbc_staging_creates_schema_and_enforces_exact_match_key(spark, database):
    schema = f"schema_{uuid.uuid4().hex}"
    df = create_df(spark, [txn(txn_id) for txn_id in ("a", "a ", "A", "x" * 40_000)])
    staging = JdbcTable(spark, database, f"{schema}.raw_transactions")
    for expected_inserts in (4, 0):
        staging.create_keyed(STAGED_TRANSACTION_SCHEMA)
        assert staging.append(df) == expected_inserts
    assert collect_sorted_rows(
        staging.read(STAGED_TRANSACTION_SCHEMA)
    ) == collect_sorted_rows(df)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute(
            spark, f"INSERT INTO {staging.name} SELECT * FROM {staging.name}"
        )

    snapshot = staging.snapshot(STAGED_TRANSACTION_SCHEMA)
    # Dropping the schema succeeds only if all temporary tables were cleaned up.
    for statement in (f"DROP TABLE {staging.name}", f"DROP SCHEMA {schema} RESTRICT"):
        database.execute(spark, statement)
    assert snapshot.count() == 4
    database.create_schema_if_absent(spark, schema)
    database.execute(spark, f"SET SCHEMA {schema}")


def test_jdbc_read_produces_balanced_partitions(spark, database):
    table = JdbcTable(spark, database, unique_table_name())
    table.replace(create_df(spark, [txn(str(i)) for i in range(800)]))
    sizes = [
        size for _, size in table.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == database.connections and sum(sizes) == 800 and max(sizes) < 150


def test_existing_jdbc_table_is_partitioned_by_expression_and_preserves_columns(
    spark, database
):
    name = unique_table_name()
    spark.createDataFrame([(None,)], "id bigint").write.jdbc(database.url, name)
    table = JdbcTable(spark, database, name, shard_by='"id"')
    table.append(spark.range(-20, 20))
    assert collect_sorted_rows(table.read()) == [
        (value,) for value in [*range(-20, 20), None]
    ]
    assert (
        table.read().select(spark_partition_id()).distinct().count()
        == database.connections
    )


def test_jdbc_replace_rewrites_rows_duplicated_by_task_retry(
    spark, database, monkeypatch
):
    table = JdbcTable(spark, database, unique_table_name())
    original_write = JdbcTable._write
    attempts = []

    def duplicate_first_write(self, df, mode):
        original_write(self, df if attempts else df.union(df), mode)
        attempts.append(mode)

    monkeypatch.setattr(JdbcTable, "_write", duplicate_first_write)
    assert table.replace(spark.range(5)) == table.read().count() == 5


def test_bucketed_history_avoids_shuffle_for_large_batch(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = CatalogTable(session, unique_table_name(), buckets=4)
    history.replace(create_df(session, [txn("a")]))
    plan = get_physical_plan(
        get_new_records(
            create_df(session, [txn("b")]),
            history.read(STAGED_TRANSACTION_SCHEMA),
            ["amount"],
        )
    )
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def add_one(stored):
    return stored.filter("part = 1").withColumn("total", col("total") + 1)


def test_update_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), "part")
    table.replace(spark.createDataFrame([(1, 10), (2, 20)], COUNTER_SCHEMA))
    other_partition_files = sorted((tmp_path / "table" / "part=2").iterdir())
    assert [
        table.update(update_id, COUNTER_SCHEMA, add_one)
        for update_id in ("a/*", "b", "a/*")
    ] == [True, True, False]
    assert collect_sorted_rows(table.read(COUNTER_SCHEMA)) == [(1, 12), (2, 20)]
    assert sorted((tmp_path / "table" / "part=2").iterdir()) == other_partition_files


def test_update_recovers_from_interrupted_overwrite(spark, tmp_path, monkeypatch):
    table = ParquetTable(spark, str(tmp_path / "table"))
    original_write = ParquetTable._write
    table.replace(spark.createDataFrame([(1, 10)], COUNTER_SCHEMA))

    def truncate_and_fail(self, df, *args, **kwargs):
        original_write(self, df.limit(0), *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "_write", truncate_and_fail)
        table.update("a", COUNTER_SCHEMA, add_one)
    table.update("a", COUNTER_SCHEMA, add_one)
    assert collect_sorted_rows(table.read(COUNTER_SCHEMA)) == [(1, 11)]


def test_repeated_publish_assigns_unique_offsets_per_partition(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    df = create_df(spark, [txn("a")] * 6).repartition(2)
    assert [topic.publish(df), topic.publish(df)] == [6, 6]
    assert (
        topic.messages().select("partition_id", "msg_offset").distinct().count() == 12
    )


def test_kafka_options_and_records_are_mapped(spark):
    # Dummy broker addresses; no connection is opened.
    topic = open_topic(
        spark,
        "kafka://one.invalid:9092,two.invalid:9092/payments?minPartitions=64",
        batch_size=10,
    )
    assert topic.read_options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
        "minPartitions": "64",
    }
    assert (topic.write_options["topic"], topic.write_options["kafka.acks"]) == (
        "payments",
        "all",
    )
    record = (3, 17, datetime(2024, 3, 10, 2, 30, tzinfo=UTC), "é".encode())
    records = spark.createDataFrame(
        [record], "partition int, offset bigint, timestamp timestamp, value binary"
    )
    assert collect_sorted_rows(from_kafka_records(records)) == [
        (3, 17, datetime(2024, 3, 10, 2, 30), "é")
    ]


def test_locations_resolve_to_tables_and_repr_omits_credentials(spark):
    assert open_table_in_namespace(spark, "s3a://bucket/out", "risk") == ParquetTable(
        spark, "s3a://bucket/out/risk"
    )
    assert open_table(spark, "catalog:staging.raw?buckets=64") == CatalogTable(
        spark, "staging.raw", 64
    )
    with pytest.raises(SetupError, match="jdbc.url"):
        open_table(spark, "db:staging.raw")
    session = spark.newSession()
    # Dummy connection settings for this test.
    for name, value in {
        "url": "jdbc:derby:unused",
        "password": "made-up",
        "connections": "3",
    }.items():
        session.conf.set(f"spark.tillwatch.jdbc.{name}", value)
    table = open_table_in_namespace(session, "db:analytics", "risk")
    assert (table.name, table.database) == (
        "analytics.risk",
        Database("jdbc:derby:unused", {"password": "made-up"}, 3),
    )
    assert "made-up" not in repr(table)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_temporary_scratch_deletes_only_files_created_in_scope(spark):
    def input_files_exist(df):
        return [files.exists(spark, path) for path in df.inputFiles()]

    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_scratch(spark):
        inner_df = scratch.materialize(spark.range(3))
        assert all(input_files_exist(inner_df))
    assert all(input_files_exist(outer_df)) and not any(input_files_exist(inner_df))


def test_leaves_only_result_deletes_intermediate_files(spark):
    intermediate_files = []

    @scratch.leaves_only_result
    def multiply_by_row_count(df):
        materialized, count = scratch.materialize_counted(df)
        intermediate_files.extend(materialized.inputFiles())
        return materialized.select(col("id") * count)

    assert collect_sorted_rows(multiply_by_row_count(spark.range(2))) == [(0,), (2,)]
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
