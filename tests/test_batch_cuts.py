"""Tests that streaming results are independent of micro-batch boundaries and crash timing.

Each plan runs on a snapshot whose topics are split into many files, one file per micro-batch. The first write of the
run fails, then the second one after the restart, and so on in a cycle, so that every write is interrupted at some point.
"""

import itertools
import os
import shutil
import uuid
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedworks import storage
from feedworks.catalog import all_plans
from feedworks.operators.messages import ARRIVAL_ORDER
from feedworks.plans.sandbox import TOPICS
from feedworks.streaming import runner
from tests.support import assert_results_equal, run_plan_sql

PLANS = all_plans()

# Exceeds the eight writes that trigger table compaction.
NUM_BATCHES = 10

STREAMING_PLANS = [
    "archive_case_reports",
    "case_count_drop_alerts",
    "dedupe_case_stream",
    "enrich_cases",
    "fan_out_case_feed",
    "flagged_card_followups",
    "geocode_cases",
    "ingest_on_arrival",
    "join_case_geocode_streams",
    "late_case_reports",
    "merge_regional_sources",
    "quarantine_case_messages",
    "relay_messages",
    "silent_place_alerts",
    "topic_throughput",
    "trending_post_tags",
    "upsert_daily_counts",
    "upsert_enriched_cases",
    "upsert_latest_cases",
    "windowed_case_counts",
]

# These plans don't require batches to be in arrival order.
ORDER_INDEPENDENT_PLANS = [
    "merge_regional_sources",
    "upsert_enriched_cases",
    "upsert_latest_cases",
]


# These plans keep state across batches, so they are sensitive to lag between partitions.
STATEFUL_PLANS = [
    "case_count_drop_alerts",
    "dedupe_case_stream",
    "fan_out_case_feed",
    "flagged_card_followups",
    "join_case_geocode_streams",
    "late_case_reports",
    "silent_place_alerts",
    "topic_throughput",
    "trending_post_tags",
    "upsert_enriched_cases",
    "windowed_case_counts",
]


def as_stored(table, batches=NUM_BATCHES):
    batch_size = -(-table.num_rows // batches)
    return [
        table.slice(batch_index * batch_size, batch_size)
        for batch_index in range(batches)
    ]


def in_arrival_order(table):
    return as_stored(table.sort_by([(name, "ascending") for name in ARRIVAL_ORDER]))


def split_by_partition(table):
    partition_ids = table["msg_partition"].unique().sort()
    return [
        table.filter(pc.field("msg_partition") == partition_id).sort_by("msg_offset")
        for partition_id in partition_ids
    ]


def a_third_of_each_partition(table):
    """Split each partition across three batches to simulate a rate-limited consumer catching up."""
    return [
        pa.concat_tables(slices)
        for slices in zip(
            *(as_stored(partition, 3) for partition in split_by_partition(table))
        )
    ]


def one_partition_last(table):
    lagging_partition, *other_partitions = split_by_partition(table)
    return [
        *(
            pa.concat_tables(slices)
            for slices in zip(
                *(as_stored(partition, 2) for partition in other_partitions)
            )
        ),
        lagging_partition,
    ]


def split_snapshot(snapshot, folder, cut):
    """Copy a snapshot, splitting each topic into files with ``cut``. Notifications and landed files stay unsorted."""
    folder.mkdir()
    for path in snapshot.glob("*.parquet"):
        if path.stem not in (*TOPICS, "arrival_notices", "landed_files"):
            shutil.copy(path, folder)
            continue
        (folder / path.name).mkdir()
        for batch_index, batch in enumerate(
            (cut if path.stem in TOPICS else as_stored)(pq.read_table(path))
        ):
            batch_path = folder / path.name / f"{batch_index}.parquet"
            pq.write_table(batch, batch_path)
            os.utime(batch_path, (batch_index + 1, batch_index + 1))
    return str(folder)


def assert_cut_changes_nothing(spark, name, snapshot, folder, cut):
    # Batches are small, and each shuffle partition adds a file per write.
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    assert_results_equal(
        PLANS[name](spark, split_snapshot(snapshot, folder / name, cut)),
        run_plan_sql(snapshot, name),
    )


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    original_options = runner.DataStreamReader.options
    monkeypatch.setattr(
        runner.DataStreamReader,
        "options",
        lambda reader, **options: original_options(
            reader, maxFilesPerTrigger=1, **options
        ),
    )


@pytest.fixture
def keep_crashing(monkeypatch):
    """Return a function that patches the streaming plans to repeatedly crash after a commit and restart until done."""
    original_commit_folder = storage.commit_folder
    countdowns = {}

    def commit_then_crash(spark, *args):
        folder = original_commit_folder(spark, *args)
        if (
            next(countdowns.get(spark.conf.get("test.attempt", None), iter(())), None)
            == 1
        ):
            raise RuntimeError("made-up crash")
        return folder

    def drain_with_restarts(batches, job, spark, *args, **options):
        for crash_after_writes in itertools.cycle([1, 2, 3, 5]):
            attempt_id = uuid.uuid4().hex
            spark.conf.set("test.attempt", attempt_id)
            countdowns[attempt_id] = itertools.count(crash_after_writes, -1)
            try:
                query = job(spark, *args, **options, trigger=runner.AVAILABLE_NOW)
                runner.run_stream(query)
            except (RuntimeError, StreamingQueryException) as error:
                assert "made-up crash" in str(error)
            else:
                assert query.lastProgress["batchId"] >= batches - 1
                return
            finally:
                del countdowns[attempt_id]

    def inject_crashes(batches):
        monkeypatch.setattr(storage, "commit_folder", commit_then_crash)
        for name in STREAMING_PLANS:
            monkeypatch.setattr(
                f"{PLANS[name].__module__}.drain", partial(drain_with_restarts, batches)
            )

    return inject_crashes


@pytest.mark.parametrize("name", STREAMING_PLANS)
def test_results_unchanged_by_batching_and_crashes(
    side_by_side, odd_snapshot, tmp_path, keep_crashing, name
):
    keep_crashing(NUM_BATCHES)
    side_by_side(
        partial(
            assert_cut_changes_nothing,
            snapshot=odd_snapshot,
            folder=tmp_path,
            cut=in_arrival_order,
        )
    )


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_PLANS)
def test_sequenced_tables_handle_out_of_order_batches(
    side_by_side, odd_snapshot, tmp_path, name
):
    side_by_side(
        partial(
            assert_cut_changes_nothing,
            snapshot=odd_snapshot,
            folder=tmp_path,
            cut=as_stored,
        )
    )


@pytest.mark.parametrize("name", STATEFUL_PLANS)
def test_results_unchanged_by_lagging_partition(side_by_side, data_dir, tmp_path, name):
    snapshot = data_dir / "sf0.01"
    side_by_side(
        partial(
            assert_cut_changes_nothing,
            snapshot=snapshot,
            folder=tmp_path,
            cut=one_partition_last,
        )
    )


@pytest.mark.parametrize("name", STATEFUL_PLANS)
def test_results_unchanged_by_crashes_during_catch_up(
    side_by_side, odd_snapshot, tmp_path, keep_crashing, name
):
    keep_crashing(3)
    split_fn = a_third_of_each_partition
    side_by_side(
        partial(
            assert_cut_changes_nothing,
            snapshot=odd_snapshot,
            folder=tmp_path,
            cut=split_fn,
        )
    )
