"""Tests for the performance properties of jobs on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from feedworks import scratch, session, storage
from feedworks.feeds.cases import credible_reports
from feedworks.operators.lookup import enrich
from feedworks.operators.messages import MESSAGE_ID, offset_block
from feedworks.operators.ranking import latest_per_key
from feedworks.operators.running import RunningAggregate, with_running_aggregates
from feedworks.operators.skew import SALT_COUNT, find_skewed_keys, with_salt_count
from feedworks.plans import places
from feedworks.streaming.memory import open_state_table
from tests.support import get_physical_plan


@pytest.fixture
def half_on_one_key(spark):
    settings = {
        session.SKEWED_KEY_ROWS: 1000,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with session.overridden(spark, settings):
        yield spark.range(0, 64_000, numPartitions=32).selectExpr(
            "id", "if(id % 2 = 0, 0, id) AS key"
        )


def get_largest_partition_share(df, column):
    partition_sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("size"), F.max(column))
        .collect()
    )
    return max(row.size for row in partition_sizes) / sum(
        row.size for row in partition_sizes
    )


def test_filters_do_not_reparse_json(spark, data_dir):
    reports_df = credible_reports(
        spark.read.parquet(str(data_dir / "sf0.001" / "case_messages.parquet")),
        ["confirmed"],
    )
    plan = get_physical_plan(reports_df.filter("confirmed > 0"))
    assert (
        plan.count("from_json") == 1
        and "recovered" not in plan
        and "msg_key" not in plan
    )


def test_partial_aggregation_and_group_limit_run_before_shuffle(
    spark, data_dir, half_on_one_key
):
    assert "partial_max" in get_physical_plan(latest_per_key(half_on_one_key, ["key"]))
    plan = get_physical_plan(places.top_growth_places(spark, str(data_dir / "sf0.001")))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_running_aggregate_distributes_skewed_key_across_tasks(half_on_one_key):
    result_df = with_running_aggregates(
        half_on_one_key, ["key"], ["id"], previous=RunningAggregate(F.max, F.col("id"))
    )
    assert get_largest_partition_share(result_df, "previous") < 0.15


def test_offset_blocks_distribute_skewed_key_from_single_topic_partition(
    half_on_one_key,
):
    messages_df = half_on_one_key.selectExpr(
        "key", "0L AS msg_partition", "id AS msg_offset"
    )
    result_df = with_running_aggregates(
        messages_df,
        ["key"],
        MESSAGE_ID,
        offset_block(1000),
        earlier=RunningAggregate(F.sum, F.lit(1)),
    )
    assert get_largest_partition_share(result_df, "earlier") < 0.15


def test_enrich_broadcasts_small_lookup_and_otherwise_salts_skewed_key(
    spark, half_on_one_key
):
    lookup_df = scratch.pin(
        spark.range(50_000).select(F.col("id").alias("key"), F.col("id").alias("value"))
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        enrich(half_on_one_key, lookup_df, ["key"])
    )
    with session.overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        joined_df = enrich(half_on_one_key, lookup_df, ["key"])
        assert set(
            re.findall(r"Broadcast\w*Join \[?(\w*)", get_physical_plan(joined_df))
        ) == {"_slot"}
        assert get_largest_partition_share(joined_df, "value") < 0.15


def test_pinned_data_is_stored_under_scratch_root_until_scope_exits(spark):
    scratch_root = storage.qualify_path(spark, scratch.get_scratch_root(spark))
    with scratch.scope():
        (file_path,) = scratch.pin(spark.range(5).coalesce(1)).inputFiles()
        assert storage.qualify_path(spark, file_path).startswith(
            scratch_root
        ) and storage.exists(spark, file_path)
    assert not storage.exists(spark, file_path) and storage.exists(spark, scratch_root)


def test_all_skewed_keys_are_salted_regardless_of_key_count(spark, as_if_large):
    df = spark.range(20_000).selectExpr("if(id < 15000, id % 3000, id) AS key")
    salted_df = with_salt_count(df, ["key"], find_skewed_keys(df, ["key"])).filter(
        F.col(SALT_COUNT) > 1
    )
    assert (
        salted_df.filter("key < 3000").count() == 15_000 and salted_df.count() < 15_100
    )


def test_small_batch_reads_and_writes_fraction_of_large_state_table(spark, tmp_path):
    def get_local_io_bytes():
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        return statistics.getLong("bytesRead") + statistics.getLong("bytesWritten")

    def make_digests(num_rows):
        return spark.range(num_rows).select(
            F.sha2(F.col("id").cast("string"), 256).alias("digest"), "id"
        )

    state_table = open_state_table(spark, str(tmp_path), ["digest"])
    state_table.write(make_digests(300_000))
    table_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    # Disable vectored reads because Hadoop's I/O statistics don't count them.
    with session.overridden(spark, {"parquet.hadoop.vectored.io.enabled": False}):
        bytes_before = get_local_io_bytes()
        matched_df = scratch.pin(state_table.read(matching=make_digests(2)))
        state_table.write(matched_df)
        assert (
            table_bytes / 100 < get_local_io_bytes() - bytes_before < table_bytes / 4
            and matched_df.count() == 2
        )
