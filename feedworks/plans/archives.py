"""Plans that archive a topic and return the archive or a summary of it."""

import json
from collections.abc import Callable
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.feeds.cases import CASE_REPORTS
from feedworks.functions.text import decode_utf8
from feedworks.functions.times import timestamp_literal
from feedworks.jobs import archives
from feedworks.operators.messages import MESSAGE_ID, from_json_messages, offset_block
from feedworks.operators.running import RunningAggregate, with_running_aggregates
from feedworks.plans.sandbox import Sandbox
from feedworks.scratch import pin
from feedworks.session import SKEWED_KEY_ROWS, limit
from feedworks.sources.offsets import EARLIEST, StartingOffsets, offsets_at
from feedworks.streaming.runner import drain


def archive_case_reports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Archive the twelve fields of every case message."""
    sandbox = Sandbox(spark, snapshot)
    return _run_archive_job(
        archives.archive_case_reports, sandbox, sandbox.source("case_messages")
    )


def archive_regional_reports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Archive the fifteen string fields of every regional message."""
    sandbox = Sandbox(spark, snapshot)
    return _run_archive_job(
        archives.archive_regional_reports, sandbox, sandbox.source("regional_messages")
    )


def archive_geocodes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Archive every geocoder response, with its coordinate columns renamed."""
    sandbox = Sandbox(spark, snapshot)
    return _run_archive_job(
        archives.archive_geocodes, sandbox, sandbox.source("geocode_messages")
    )


def archive_stamped_locations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Archive every case message's location with its processing timestamp."""
    sandbox = Sandbox(spark, snapshot)
    return _run_archive_job(
        archives.archive_stamped_locations, sandbox, sandbox.source("case_messages")
    )


def replay_from_offsets(
    spark: SparkSession, snapshot: str, since: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Backfill the case archive by replaying each partition from its offset at ``since``."""
    sandbox = Sandbox(spark, snapshot)
    offsets = offsets_at(sandbox.messages("case_messages"), since)
    return _run_archive_job(
        archives.archive_case_reports,
        sandbox,
        sandbox.source("case_messages"),
        offsets,
        keep=MESSAGE_ID,
    )


def resume_case_archive(
    spark: SparkSession, snapshot: str, paused_at: datetime = datetime(2024, 3, 25)
) -> DataFrame:
    """Archive the case messages in three runs, and summarise the whole archive by partition after each.

    The first run reads the messages before ``paused_at``, the second reads the rest, and the third has no new input.
    """
    sandbox = Sandbox(spark, snapshot)
    messages = sandbox.messages("case_messages")
    before_pause = F.col("msg_time") < timestamp_literal(paused_at)
    summaries = []
    for run_no, batch_filter in enumerate((before_pause, ~before_pause, None), start=1):
        if batch_filter is not None:
            sandbox.send("cases", messages.filter(batch_filter))
        archive_df = _run_archive_job(
            archives.archive_case_reports, sandbox, "cases", keep=MESSAGE_ID
        )
        summary_df = archive_df.groupBy(
            F.lit(run_no).alias("run_no"), "msg_partition"
        ).agg(
            F.count("*").alias("archived_rows"),
            F.max("msg_offset").alias("last_offset"),
            F.sum("confirmed").alias("confirmed_sum"),
        )
        summaries.append(pin(summary_df))
    return reduce(DataFrame.unionByName, summaries)


def evolve_case_archive(
    spark: SparkSession, snapshot: str, changed_at: datetime = datetime(2024, 4, 8)
) -> DataFrame:
    """Archive case messages, adding ``tested`` to the schema at ``changed_at``, and return both versions merged."""
    sandbox = Sandbox(spark, snapshot)
    messages = sandbox.messages("case_messages")
    before_change = F.col("msg_time") < timestamp_literal(changed_at)
    evolved_sample = json.dumps(json.loads(CASE_REPORTS.sample) | {"tested": 500})
    for batch_filter, sample in (
        (before_change, CASE_REPORTS.sample),
        (~before_change, evolved_sample),
    ):
        sandbox.send("cases", messages.filter(batch_filter))
        drain(
            archives.evolve_case_archive,
            spark,
            "cases",
            sandbox.brokers,
            sandbox.path("archive"),
            sandbox.checkpoint,
            sample,
        )
    return sandbox.archived("archive")


def republish_case_archive(spark: SparkSession, snapshot: str) -> DataFrame:
    """Archive the case messages, republish them to a topic, and return each with its position within its key."""
    sandbox = Sandbox(spark, snapshot)
    _run_archive_job(
        archives.archive_case_reports,
        sandbox,
        sandbox.source("case_messages"),
        keep=MESSAGE_ID,
    )
    archives.republish_case_archive(
        spark, sandbox.path("archive"), "refilled", sandbox.brokers
    )
    block = offset_block(limit(spark, SKEWED_KEY_ROWS))
    counted_df = with_running_aggregates(
        sandbox.published("refilled"),
        ["msg_key"],
        MESSAGE_ID,
        block,
        earlier=RunningAggregate(F.sum, F.lit(1)),
    )
    metadata_columns = {
        "key": decode_utf8("msg_key"),
        "key_position": F.when(
            F.isnotnull("msg_key"), F.coalesce("earlier", F.lit(0)) + 1
        ),
        "json_fields": F.array_join(
            F.json_object_keys(F.col("msg_value").cast("string")), ","
        ),
    }
    schema = CASE_REPORTS.schema(spark)
    reports = from_json_messages(
        counted_df.withColumns(metadata_columns), schema, keep=list(metadata_columns)
    )
    return reports.select("key", "key_position", *schema.names, "json_fields")


def quarantine_case_messages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Route each case message to the archive or quarantine, and return the verdicts read back from both."""
    sandbox = Sandbox(spark, snapshot)
    _run_quarantine_job(sandbox)
    valid_df = sandbox.archived("archive").select(
        *MESSAGE_ID, F.lit("ok").alias("verdict")
    )
    return valid_df.unionByName(
        sandbox.archived("quarantine").select(*MESSAGE_ID, "verdict")
    )


def redrive_quarantined_cases(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine invalid case messages, then repair and return those that have an unambiguous fix."""
    sandbox = Sandbox(spark, snapshot)
    _run_quarantine_job(sandbox)
    drain(
        archives.redrive_quarantined_cases,
        spark,
        sandbox.path("quarantine"),
        sandbox.path("repaired"),
        sandbox.path("redrive"),
    )
    return sandbox.archived("repaired")


def compact_case_archive(spark: SparkSession, snapshot: str) -> DataFrame:
    """Archive the case messages, compact the archive by event date, and summarise each compacted partition."""
    sandbox = Sandbox(spark, snapshot)
    archive_df = _run_archive_job(
        archives.archive_case_reports, sandbox, sandbox.source("case_messages")
    )
    archives.compact_case_archive(
        spark, sandbox.path("archive"), sandbox.path("compacted")
    )
    compacted_df = spark.read.schema(
        f"{archive_df.schema.toDDL()}, event_date date"
    ).parquet(sandbox.path("compacted"))
    return compacted_df.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.sum("confirmed").alias("confirmed_sum"),
        F.count_distinct("_metadata.file_name").alias("file_count"),
    )


def preview_geocode_stream(spark: SparkSession, snapshot: str) -> DataFrame:
    """Print the parsed geocoder responses, and return how often each field is populated across the topic."""
    sandbox = Sandbox(spark, snapshot)
    topic = sandbox.source("geocode_messages")
    drain(
        archives.preview_geocode_stream,
        spark,
        topic,
        sandbox.brokers,
        profile_folder=sandbox.path("profiles"),
    )
    by_field = sandbox.archived("profiles").groupBy("field_name")
    return by_field.agg(
        F.sum("records").alias("records"), F.sum("filled").alias("filled")
    )


def _run_archive_job(
    job: Callable[..., StreamingQuery],
    sandbox: Sandbox,
    topic: str,
    offsets: StartingOffsets = EARLIEST,
    **options: Any,
) -> DataFrame:
    drain(
        job,
        sandbox.spark,
        topic,
        sandbox.brokers,
        offsets,
        sandbox.path("archive"),
        sandbox.checkpoint,
        **options,
    )
    return sandbox.archived("archive")


def _run_quarantine_job(sandbox: Sandbox) -> None:
    topic = sandbox.source("case_messages")
    targets = (sandbox.path("archive"), sandbox.path("quarantine"))
    drain(
        archives.quarantine_case_messages,
        sandbox.spark,
        topic,
        sandbox.brokers,
        EARLIEST,
        *targets,
        sandbox.checkpoint,
    )
