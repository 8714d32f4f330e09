"""Tests for keyed tables backed by folders, a SQL database and the Phoenix connector."""

import math
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from feedworks.session import overridden
from feedworks.tables import FolderTable, JdbcTable, Store, open_table
from feedworks.tables.external import open_embedded_table
from tests.connectors import FakePhoenixDataSource, read_captured, stage_source_rows
from tests.support import to_row_multiset, write_files, get_physical_plan, rows

SCHEMA = "id bigint, name string, version bigint"


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


@pytest.fixture(params=["folder", "database"])
def new_table(request, spark, tmp_path):
    def create_table(keys=("id",), sequence_by=()):
        if request.param == "folder":
            return FolderTable(spark, str(tmp_path / "table"), keys, sequence_by)
        return open_embedded_table(spark, "people", keys, sequence_by).create(
            StructType.fromDDL(SCHEMA)
        )

    return create_table


def test_upsert_updates_inserts_preserves_other_rows_and_is_idempotent(
    new_table, frame
):
    table = new_table()
    table.upsert(frame((1, "old", 9), (2, "keep", 1)))
    for _ in range(2):
        table.upsert(
            frame(
                (1, "mid", 1),
                (1, None, 2),
                (3, "add", 1),
                (3, "add", 1),
                (None, "no key", 1),
            ),
            ["version"],
        )
        assert rows(table.read()) == to_row_multiset(
            (1, None, 2), (2, "keep", 1), (3, "add", 1)
        )


def test_sequenced_table_ignores_older_rows(new_table, frame):
    table = new_table(sequence_by=["version"])
    table.upsert(frame((1, "stored", 5), (2, "stored", 5), (3, "stored", None)))
    table.upsert(frame((1, "older", 4), (2, "equal", 5), (3, "newer", 0)))
    assert rows(table.read()) == to_row_multiset(
        (1, "stored", 5), (2, "equal", 5), (3, "newer", 0)
    )


def test_string_keys_require_exact_match(new_table, frame):
    table = new_table(keys=["name", "id"])
    table.upsert(frame((1, "a", 1), (1, "A", 1), (1, "", 1)))
    table.upsert(frame((1, "a", 2)))
    assert rows(table.read()) == to_row_multiset((1, "a", 2), (1, "A", 1), (1, "", 1))


def test_failed_write_leaves_table_unchanged(new_table, frame):
    table = new_table()
    table.upsert(frame((1, "old", 1)))
    failing_expr = F.when(F.col("id") == 3, F.raise_error("made-up failure")).otherwise(
        "new"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        table.write(
            frame((1, "", 2), (2, "", 2), (3, "", 2)).withColumn("name", failing_expr)
        )
    assert rows(table.read()) == to_row_multiset((1, "old", 1))


def test_compaction_merges_writes_and_preserves_other_writers_folders(
    spark, frame, tmp_path
):
    FolderTable(spark, str(tmp_path), ["id"]).upsert(
        frame((99, "from an earlier run", 0))
    )
    (other_writer_dir,) = tmp_path.glob("writes-*")
    rng = random.Random(1)
    table = FolderTable(spark, str(tmp_path), ["id"])
    expected = {99: (99, "from an earlier run", 0)}
    for version in range(2, 26):
        changes = {
            key: (key, rng.choice("abc"), version) for key in rng.sample(range(12), 3)
        }
        table.write(frame(*changes.values()).coalesce(1))
        expected |= changes
    reopened_table = FolderTable(spark, str(tmp_path), ["id"])
    assert rows(reopened_table.read()) == to_row_multiset(*expected.values())
    assert (
        reopened_table.version() == 25 and len(reopened_table.read().inputFiles()) == 4
    )
    assert other_writer_dir.exists() and len(list(tmp_path.glob("writes-*"))) < 15


@pytest.mark.parametrize("sequence_by", [[], ["version"]])
def test_small_delta_merges_into_large_table_with_broadcast_join(
    spark, frame, tmp_path, sequence_by
):
    table = FolderTable(spark, str(tmp_path), ["id"], sequence_by, null_keys=True)
    table.write(
        spark.range(20_000).selectExpr(
            "nullif(id, 0) AS id", "'stored' AS name", "5L AS version"
        )
    )
    table.write(
        frame((None, "newer", 6), (1, "older", 4), (-1, "added", 0)).coalesce(1)
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        current_df = table.read()
        assert (
            "BroadcastHashJoin" in get_physical_plan(current_df)
            and current_df.count() == 20_001
        )
        expected = [(None, "newer", 6), (-1, "added", 0)] + [(1, "older", 4)] * (
            not sequence_by
        )
        assert rows(current_df.filter("name != 'stored'")) == to_row_multiset(*expected)


def test_folder_table_rejects_incompatible_config_schema_and_path(
    spark, frame, tmp_path
):
    table = FolderTable(spark, str(tmp_path / "table"), ["id"])
    plain_parquet_path = str(tmp_path / "plain")
    table.upsert(frame((1, "a", 1)))
    frame((1, "a", 1)).write.parquet(plain_parquet_path)
    with pytest.raises(ValueError, match="keyed by"):
        FolderTable(spark, table.path, ["name"])
    with pytest.raises(ValueError, match="no columns"):
        table.upsert(frame((1, "a", 1)).withColumn("extra", F.lit(1)))
    with pytest.raises(ValueError, match="sequenced by"):
        open_table(spark, table.path, ["id"], sequence_by=["version"])
    with pytest.raises(ValueError, match="null as a key"):
        open_table(spark, table.path, ["id"], null_keys=True)
    with pytest.raises(FileExistsError):
        FolderTable(spark, plain_parquet_path, ["id"]).upsert(frame((2, "b", 1)))


def test_jdbc_table_rejects_key_that_would_be_truncated(spark, frame):
    table = open_embedded_table(spark, "people", ["name"]).create(
        StructType.fromDDL(SCHEMA)
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="longer than"):
        table.upsert(frame((1, "x" * 4001, 1)))
    assert table.read().isEmpty()


def test_jdbc_table_round_trips_values_exactly(spark):
    doubles = [math.nan, math.inf, -math.inf, 5e-324, 0.1 + 0.2, None]
    records = [
        (index, "é " * 20_000 * index, double) for index, double in enumerate(doubles)
    ]
    input_df = spark.createDataFrame(records, "id bigint, name string, share double")
    table = open_embedded_table(spark, "people", ["id"]).create(input_df.schema)
    table.upsert(input_df)
    assert table.read().dtypes == input_df.dtypes and repr(
        sorted(map(tuple, table.read().collect()))
    ) == repr(records)


def test_discard_deletes_rows_by_key(new_table, frame):
    table = new_table()
    table.upsert(frame((1, "goes", 1), (2, "stays", 1)))
    table.discard(frame((1, None, None), (3, None, None)))
    assert rows(table.read()) == to_row_multiset((2, "stays", 1))


def test_sequenced_jdbc_upsert_avoids_full_table_read(spark, frame, monkeypatch):
    table = open_embedded_table(spark, "people", ["id"], ["version"]).create(
        StructType.fromDDL(SCHEMA)
    )
    with monkeypatch.context() as patch:
        patch.setattr(JdbcTable, "read", None)
        table.upsert(frame((1, "newer", 2), (2, "older", 1)))
        table.upsert(frame((1, "older", 1), (2, "newer", 2)))
    assert rows(table.read()) == to_row_multiset((1, "newer", 2), (2, "newer", 2))


@pytest.mark.parametrize("key", ["id", "name"])
def test_large_jdbc_table_is_read_in_balanced_range_partitions(spark, key):
    people_df = spark.range(25_000).selectExpr(
        "id * id * id AS id", 'concat("O\'", id) AS name', "id AS version"
    )
    table = open_embedded_table(spark, "people", [key]).create(people_df.schema)
    table.write(people_df)
    partition_sizes_df = (
        table.read()
        .groupBy(F.spark_partition_id())
        .agg(F.count_distinct("version").alias("size"))
    )
    assert sorted(row.size for row in partition_sizes_df.collect()) == [
        5_000,
        10_000,
        10_000,
    ]


def test_jdbc_write_deduplicates_rows_staged_by_task_retry(spark, frame):
    table = open_embedded_table(spark, "people", ["id"]).create(
        StructType.fromDDL(SCHEMA)
    )
    table.write(frame((1, "a", 1), (1, "a", 1)))
    assert rows(table.read()) == to_row_multiset((1, "a", 1))


def test_open_table_selects_backend_from_address(spark, frame, tmp_path):
    assert isinstance(
        open_table(spark, "jdbc:derby:memory:unused#people", ["id"]), JdbcTable
    )
    with pytest.raises(ValueError, match="name"):
        open_table(spark, "jdbc:derby:memory:unused", ["id"])

    spark.dataSource.register(FakePhoenixDataSource)
    table = open_table(
        spark,
        f"phoenix:{stage_source_rows(tmp_path, [(1, 'stored', 1)])}#PEOPLE",
        ["id"],
    )
    assert rows(table.read()) == to_row_multiset((1, "stored", 1))
    table.upsert(frame((2, "a", 1), (2, "b", 1), (None, "c", 1)))
    assert read_captured(tmp_path, "row") == [{"id": 2, "name": "b", "version": 1}]
    assert read_captured(tmp_path, "writer")[0] == {
        "table": "PEOPLE",
        "zkurl": str(tmp_path),
    }


def test_store_profile_options_apply_to_reads_and_writes(spark, frame, tmp_path):
    # These are dummy credentials for the test.
    address = (
        f"phoenix:{stage_source_rows(tmp_path, [(1, 'stored', 5), (2, 'stored', 5)])}"
    )
    profile = {
        "address": address,
        "driver": "a.B",
        "password": "made-up",
        "options": {"tenant": "t"},
    }
    write_files(tmp_path, {"profile": profile})
    spark.dataSource.register(FakePhoenixDataSource)
    open_table(spark, f"store:{tmp_path}/profile#PEOPLE", ["id"], ["version"]).upsert(
        frame((1, "a", 4), (2, "b", 6))
    )
    assert read_captured(tmp_path, "row") == [{"id": 2, "name": "b", "version": 6}]
    for role in ("reader", "writer"):
        assert (
            read_captured(tmp_path, role)[0].items()
            >= {"driver": "a.B", "password": "made-up", "tenant": "t"}.items()
        )
    assert "made-up" not in repr(Store.parse(f"store:{tmp_path}/profile"))
    with pytest.raises(ValueError, match="store profile"):
        Store("jdbc:derby:memory:unused;password=made-up")
