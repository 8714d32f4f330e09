"""Test how much data the case jobs read and shuffle. All messages, including malformed ones, are synthetic."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from feedworks import session
from feedworks.jobs import alerts
from feedworks.plans import archives, enrichment
from feedworks.sinks.archives import read_archive
from feedworks.sources.topics import FolderBrokers
from feedworks.streaming.runner import AVAILABLE_NOW, run_stream
from tests.support import (
    ENVELOPE_SCHEMA,
    assert_results_equal,
    at,
    to_row_multiset,
    make_case_report,
    message,
    get_physical_plan,
    rows,
    send,
    run_plan_sql,
)


@pytest.fixture
def messages():
    """Return out-of-order reports, half from one location, plus null keys, malformed payloads and a duplicate message."""
    payloads = [
        make_case_report("Alda" if n % 2 else f"P{n % 50}", at(-(n * 7 % 90)))
        for n in range(990)
    ]
    payloads += [
        make_case_report(None),
        make_case_report(""),
        make_case_report(eventTimeLong=None),
        make_case_report(country_code=None),
    ]
    payloads += ["{}", "junk", b"\xff", "", None]
    records = [
        message(n // 3, payload, at(minutes=n), partition=n % 3)
        for n, payload in enumerate(payloads)
    ]
    return [*records, records[7]]


@pytest.fixture
def cases(tmp_path, messages):
    """Write ``messages`` to a snapshot directory and return its path."""
    pq.write_table(
        pa.Table.from_pylist(messages, ENVELOPE_SCHEMA),
        tmp_path / "case_messages.parquet",
    )
    return tmp_path


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every DataFrame that a test writes as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def divert_late_reports(spark, folder):
    """Consume the ``cases`` topic one file per micro-batch. Return the late reports and each batch's input row count."""
    brokers = FolderBrokers(str(folder), files_per_batch=1)
    target = str(folder / "late")
    query = alerts.divert_late_case_reports(
        spark, "cases", brokers, target, str(folder / "c"), trigger=AVAILABLE_NOW
    )
    run_stream(query)
    return read_archive(spark, target), [
        progress.numInputRows for progress in query.recentProgress
    ]


def test_republish_numbers_messages_without_sampling_or_copying_hot_key(
    spark, cases, written
):
    with session.overridden(spark, {session.SKEWED_KEY_ROWS: 100}):
        result_df = archives.republish_case_archive(spark, str(cases))
    assert_results_equal(result_df, run_plan_sql(cases, "republish_case_archive"))
    assert len(written) == 1 and "rangepartitioning" not in get_physical_plan(result_df)
    assert all("/refilled/" in file for file in result_df.inputFiles())


def test_republish_serializes_messages_only_after_range_shuffle(spark, cases, written):
    assert_results_equal(
        archives.republish_case_archive(spark, str(cases)),
        run_plan_sql(cases, "republish_case_archive"),
    )
    after_shuffle, before_shuffle = written[0].split("rangepartitioning")
    assert "StructsToJson" in after_shuffle and "StructsToJson" not in before_shuffle


def test_republish_empty_archive_produces_no_messages(spark, tmp_path):
    pq.write_table(ENVELOPE_SCHEMA.empty_table(), tmp_path / "case_messages.parquet")
    assert archives.republish_case_archive(spark, str(tmp_path)).count() == 0


def test_diverting_late_reports_reads_each_message_once(
    spark, cases, messages, at_any_size
):
    send(cases / "cases", messages)
    late_df, input_row_counts = divert_late_reports(spark, cases)
    assert_results_equal(late_df, run_plan_sql(cases, "late_case_reports"))
    assert input_row_counts == [len(messages)]


def test_pending_reports_are_read_once_and_not_blocked_by_invalid_messages(
    spark, tmp_path
):
    batches = [
        [
            message(1, make_case_report(event=at(0)), at(0)),
            message(2, make_case_report(event=at(1)), at(5)),
        ],
        [],
        [
            message(1, make_case_report(event=at(2)), at(2), partition=1),
            message(2, "junk", at(3), partition=1),
        ],
        [message(1, make_case_report(None), at(4), partition=2)],
    ]
    for batch in batches:
        send(tmp_path / "cases", batch)
    for mtime, file in enumerate(sorted((tmp_path / "cases").iterdir()), start=1):
        os.utime(file, (mtime, mtime))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    late_df, input_row_counts = divert_late_reports(spark, tmp_path)
    assert rows(late_df) == to_row_multiset((0, 2, "Alda", "aa", 3_600_000))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert input_row_counts == [len(batch) for batch in batches]


def test_fan_out_prunes_unused_columns_before_selecting_latest_reports(
    spark, data_dir, cases, written
):
    for table in ("country_lookup", "case_store"):
        shutil.copy(data_dir / "sf0.001" / f"{table}.parquet", cases)
    assert_results_equal(
        enrichment.fan_out_case_feed(spark, str(cases)),
        run_plan_sql(cases, "fan_out_case_feed"),
    )
    (aggregate_node,) = [
        line for plan in written for line in plan.splitlines() if "partial_max" in line
    ]
    assert (
        "confirmed" in aggregate_node
        and "recovered" not in aggregate_node
        and "updated_date" not in aggregate_node
    )
