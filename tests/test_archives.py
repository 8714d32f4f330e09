"""Tests for streaming archives: restarts, conflict checks and compaction."""

import shutil
import time

import pytest
from pyspark.sql import functions as F

from feedworks.jobs import archives
from feedworks.sinks.archives import ArchiveConflict, append_parquet, read_archive
from feedworks.sinks.compaction import write_compacted
from feedworks.sources.offsets import EARLIEST
from feedworks.streaming.runner import drain, running
from tests.support import at, to_row_multiset, make_case_report, message, rows, send


@pytest.fixture
def run(spark, tmp_path):
    """Seed the ``cases`` topic and return a function that archives it to ``archive`` and reads the result."""

    def run_job(job=archives.archive_case_reports, checkpoint="checkpoint", **options):
        target = str(tmp_path / "archive")
        drain(
            job,
            spark,
            "cases",
            f"folder:{tmp_path}",
            EARLIEST,
            target,
            str(tmp_path / checkpoint),
            **options,
        )
        return read_archive(spark, target)

    send(tmp_path / "cases", [message(1, make_case_report("Alda")), message(2, "junk")])
    return run_job


def test_restart_appends_only_new_messages_and_preserves_timestamps(run, tmp_path):
    initial_rows = rows(run(archives.archive_stamped_locations))
    assert rows(run(archives.archive_stamped_locations)) == initial_rows
    send(tmp_path / "cases", [message(3, make_case_report("Bel"))])
    final_rows = rows(run(archives.archive_stamped_locations))
    ((location, new_ts),) = final_rows - initial_rows
    assert (
        initial_rows < final_rows
        and location == "Bel"
        and all(new_ts > old_ts for _, old_ts in initial_rows)
    )


def test_archive_rejects_writers_that_would_lose_rows(spark, run, tmp_path):
    archive_df = run()
    with pytest.raises(ArchiveConflict, match="another checkpoint"):
        run(checkpoint="fresh")
    with pytest.raises(ArchiveConflict, match="belongs to a stream"):
        append_parquet(archive_df, str(tmp_path / "archive"))
    with pytest.raises(ArchiveConflict, match="columns"):
        run(keep=["msg_offset"])
    assert run().count() == 2


def test_new_archive_rejects_reused_checkpoint(spark, run, tmp_path):
    run()
    paths = str(tmp_path / "another archive"), str(tmp_path / "checkpoint")
    with pytest.raises(ArchiveConflict, match="already been used"):
        drain(
            archives.archive_case_reports,
            spark,
            "cases",
            f"folder:{tmp_path}",
            EARLIEST,
            *paths,
        )


def test_stream_rejects_folder_written_by_batch_load(spark, run, tmp_path):
    append_parquet(spark.range(1), str(tmp_path / "archive"))
    with pytest.raises(ArchiveConflict, match="did not write"):
        run()


def test_schema_is_inferred_from_custom_sample(run):
    archive_df = run(sample='{"dead": 0.5, "location": "x"}')
    assert archive_df.dtypes == [("dead", "double"), ("location", "string")]
    assert rows(archive_df) == to_row_multiset((1.0, "Alda"), (None, None))


def test_partitioned_archive_preserves_column_order(run, tmp_path):
    archive_df = run(partition_by=["country_code"])
    assert (tmp_path / "archive" / "country_code=aa").is_dir() and archive_df.columns[
        :2
    ] == ["location", "country_code"]
    assert rows(archive_df.select("country_code")) == to_row_multiset(("aa",), (None,))


def test_archive_defaults_to_processing_time_trigger(spark, run, tmp_path):
    paths = str(tmp_path / "archive"), str(tmp_path / "checkpoint")
    with running(
        archives.archive_case_reports(
            spark, "cases", f"folder:{tmp_path}", EARLIEST, *paths
        )
    ) as query:
        deadline = time.monotonic() + 60
        while (
            query.status["message"] != "Waiting for next trigger"
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        assert query._jsq.streamingQuery().trigger().intervalMs() == 20_000
    assert read_archive(spark, paths[0]).count() == 2


def test_quarantine_preserves_raw_messages(spark, tmp_path):
    # The invalid bytes are synthetic test data.
    send(
        tmp_path / "cases",
        [
            message(1, make_case_report()),
            message(2, b"\xff{", key=b"\xfe", partition=3),
        ],
    )
    accepted_path, rejected_path, checkpoint = (
        str(tmp_path / name) for name in ("accepted", "rejected", "checkpoint")
    )
    brokers = f"folder:{tmp_path}"
    drain(
        archives.quarantine_case_messages,
        spark,
        "cases",
        brokers,
        EARLIEST,
        accepted_path,
        rejected_path,
        checkpoint,
    )
    assert rows(
        read_archive(spark, accepted_path).select("msg_offset", "location", "confirmed")
    ) == to_row_multiset((1, "Alda", 5))
    assert rows(read_archive(spark, rejected_path)) == to_row_multiset(
        (3, 2, at(), b"\xfe", b"\xff{", "malformed")
    )


def test_preview_prints_parsed_rows(spark, tmp_path, capsys):
    send(
        tmp_path / "replies",
        [message(1, {"city": "Alda", "lat": "1.50"}), message(2, {"city": "Bel"})],
    )
    drain(
        archives.preview_geocode_stream, spark, "replies", f"folder:{tmp_path}", rows=1
    )
    stdout = capsys.readouterr().out
    assert "Batch 0" in stdout and "1.50" in stdout and "Bel" not in stdout


def test_compaction_skips_uncommitted_files_and_is_idempotent(spark, run, tmp_path):
    committed_rows = rows(run())
    archive_path = tmp_path / "archive"
    target = str(tmp_path / "compacted")
    shutil.copy(
        next(archive_path.glob("part-*")),
        archive_path / "part-left-by-a-failed-task.parquet",
    )
    for _ in range(2):
        archives.compact_case_archive(spark, str(archive_path), target)
        assert rows(spark.read.parquet(target).drop("event_date")) == committed_rows


def test_compaction_splits_only_large_partitions_and_rejects_conflicting_data(
    spark, tmp_path
):
    source_df = spark.range(100).select(
        F.when(F.col("id") < 90, "large").alias("part"), F.lit("same").alias("value")
    )
    target = tmp_path / "compacted"
    write_compacted(source_df, str(target), "part", rows_per_file=20)
    file_counts = {
        folder.name: len(list(folder.glob("*.parquet")))
        for folder in target.glob("part=*")
    }
    assert file_counts.pop("part=large") > 1 and list(file_counts.values()) == [1]
    with pytest.raises(ArchiveConflict):
        write_compacted(
            source_df.withColumn("value", F.lit("other")), str(target), "part"
        )
