"""Jobs that write a topic's parsed messages to an append-only Parquet archive.

Each message is written exactly once, even across restarts. Late, duplicate and malformed messages are all retained.
``sample`` overrides the message used to infer a feed's schema, and ``partition_by`` sets the archive's partition
columns.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedworks import scratch
from feedworks.feeds.cases import CASE_REPORTS, parse_and_repair_reports, verdict
from feedworks.feeds.geocodes import GEOCODER_REPLIES
from feedworks.feeds.regional import REGIONAL_REPORTS
from feedworks.functions.payloads import encode_payload
from feedworks.functions.text import named
from feedworks.functions.times import epoch_day
from feedworks.operators.messages import ARRIVAL_ORDER, ENVELOPE_SCHEMA, MESSAGE_ID
from feedworks.operators.profiling import count_populated_fields
from feedworks.operators.stamps import with_batch_time
from feedworks.sinks.archives import (
    BatchArchive,
    archive_stream,
    claim_folder,
    read_archive,
    evolve_archive_schema,
)
from feedworks.sinks.compaction import ROWS_PER_FILE, write_compacted
from feedworks.sinks.console import print_batch
from feedworks.sources.offsets import EARLIEST, StartingOffsets
from feedworks.sources.topics import Brokers, open_topic
from feedworks.streaming.runner import (
    Trigger,
    cached,
    foreach_batch,
    file_stream_reader,
)

# Long enough to avoid small files, short enough to keep the archive fresh.
ARCHIVE_TRIGGER = "20 seconds"


def archive_case_reports(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    starting_offsets: StartingOffsets,
    target: str,
    checkpoint: str,
    *,
    keep: Sequence[str] = (),
    sample: str | None = None,
    partition_by: Sequence[str] = (),
    trigger: Trigger = ARCHIVE_TRIGGER,
) -> StreamingQuery:
    """Archive the twelve fields of each case report, preceded by any envelope columns listed in ``keep``."""
    messages = open_topic(spark, brokers, topic).stream(checkpoint, starting_offsets)
    reports = CASE_REPORTS.with_sample(sample).parse(messages, keep=keep)
    return archive_stream(reports, target, checkpoint, trigger, partition_by)


def evolve_case_archive(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    target: str,
    checkpoint: str,
    sample: str | None = None,
    *,
    trigger: Trigger = ARCHIVE_TRIGGER,
) -> StreamingQuery:
    """Archive case reports with additive schema evolution. To add fields, restart with a sample that includes them.

    Each row records its Kafka partition and offset and the ``schema_version`` used to parse it. There is no backfill,
    so new fields are null in existing rows. A sample that drops a field or changes its type is rejected.
    """
    claim_folder(spark, target, checkpoint)
    messages = (
        open_topic(spark, brokers, topic)
        .stream(checkpoint)
        .withColumn("schema_version", F.lit(0))
    )
    reports = CASE_REPORTS.with_sample(sample).parse(
        messages, keep=[*MESSAGE_ID, "schema_version"]
    )
    versioned_reports = reports.withColumn(
        "schema_version", F.lit(evolve_archive_schema(spark, target, reports.schema))
    )
    columns = map(named, read_archive(spark, target).columns)
    return archive_stream(
        versioned_reports.select(*columns), target, checkpoint, trigger
    )


def archive_regional_reports(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    starting_offsets: StartingOffsets,
    target: str,
    checkpoint: str,
    *,
    sample: str | None = None,
    partition_by: Sequence[str] = (),
    trigger: Trigger = ARCHIVE_TRIGGER,
) -> StreamingQuery:
    """Archive the fifteen string fields of each regional report."""
    messages = open_topic(spark, brokers, topic).stream(checkpoint, starting_offsets)
    reports = REGIONAL_REPORTS.with_sample(sample).parse(messages)
    return archive_stream(reports, target, checkpoint, trigger, partition_by)


def archive_geocodes(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    starting_offsets: StartingOffsets,
    target: str,
    checkpoint: str,
    *,
    sample: str | None = None,
    partition_by: Sequence[str] = (),
    trigger: Trigger = ARCHIVE_TRIGGER,
) -> StreamingQuery:
    """Archive geocoder replies, with the coordinate columns renamed to match the other feeds."""
    messages = open_topic(spark, brokers, topic).stream(checkpoint, starting_offsets)
    replies = GEOCODER_REPLIES.with_sample(sample).parse(messages)
    return archive_stream(replies, target, checkpoint, trigger, partition_by)


def archive_stamped_locations(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    starting_offsets: StartingOffsets,
    target: str,
    checkpoint: str,
    *,
    trigger: Trigger = ARCHIVE_TRIGGER,
) -> StreamingQuery:
    """Archive each case report's location with the processing timestamp of its micro-batch."""
    messages = open_topic(spark, brokers, topic).stream(checkpoint, starting_offsets)
    return archive_stream(
        with_batch_time(CASE_REPORTS.parse(messages, ["location"])),
        target,
        checkpoint,
        trigger,
    )


def preview_geocode_stream(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    *,
    rows: int = 20,
    profile_folder: str | None = None,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Print the first rows of each micro-batch of geocoder replies, to inspect the feed before archiving it.

    Also prints each field's populated count over the whole batch, which makes renamed fields easy to spot. The counts
    are saved to ``profile_folder``, if given. Every run starts from a new checkpoint.
    """
    checkpoint = scratch.new_folder(spark, "preview")
    profiles = BatchArchive(
        spark, profile_folder or scratch.new_folder(spark, "profiles"), checkpoint
    )

    def preview_batch(replies: DataFrame, batch_id: int) -> None:
        print_batch(replies, batch_id, rows)
        profiles.append(count_populated_fields(replies), batch_id)
        profiles.read(batch_id).show(len(replies.columns))

    messages = open_topic(spark, brokers, topic).stream(checkpoint, starting_offsets)
    return foreach_batch(
        GEOCODER_REPLIES.parse(messages), preview_batch, checkpoint, trigger
    )


def quarantine_case_messages(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    starting_offsets: StartingOffsets,
    target: str,
    quarantine: str,
    checkpoint: str,
    *,
    trigger: Trigger = ARCHIVE_TRIGGER,
) -> StreamingQuery:
    """Archive valid case reports and quarantine invalid messages unparsed, with the rejection reason in ``verdict``."""
    valid_archive = BatchArchive(spark, target, checkpoint)
    quarantine_archive = BatchArchive(spark, quarantine, checkpoint)
    raw_columns = ("msg_key", "msg_value")
    is_valid = F.col("verdict") == "ok"

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid_archive.append(
                batch.filter(is_valid).drop("msg_time", *raw_columns, "verdict"),
                batch_id,
            )
            quarantine_archive.append(
                batch.filter(~is_valid).select(
                    *MESSAGE_ID, "msg_time", *raw_columns, "verdict"
                ),
                batch_id,
            )

    messages = open_topic(spark, brokers, topic).stream(checkpoint, starting_offsets)
    reports = CASE_REPORTS.parse(
        messages, keep=[*ARRIVAL_ORDER, *raw_columns]
    ).withColumn("verdict", verdict())
    # Only rejected messages need the raw payload. Null it out for valid rows to keep the cached batch small.
    pruned_reports = reports.withColumns(
        {name: F.when(~is_valid, F.col(name)) for name in raw_columns}
    )
    return foreach_batch(pruned_reports, route_batch, checkpoint, trigger)


def redrive_quarantined_cases(
    spark: SparkSession,
    quarantine: str,
    target: str,
    checkpoint: str,
    *,
    trigger: Trigger = ARCHIVE_TRIGGER,
) -> StreamingQuery:
    """Stream quarantined messages and archive the reports that can be repaired, keeping their original ``verdict``."""
    quarantined = (
        file_stream_reader(spark)
        .schema(f"{ENVELOPE_SCHEMA}, verdict string")
        .parquet(quarantine)
    )
    return archive_stream(
        parse_and_repair_reports(quarantined, keep=[*MESSAGE_ID, "verdict"]),
        target,
        checkpoint,
        trigger,
    )


def compact_case_archive(
    spark: SparkSession,
    archive: str,
    target: str,
    *,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact a streaming archive's small files into a copy partitioned by ``event_date``."""
    reports = read_archive(spark, archive).withColumn(
        "event_date", epoch_day(F.col("eventTimeLong"))
    )
    write_compacted(reports, target, "event_date", rows_per_file)


def republish_case_archive(
    spark: SparkSession, archive: str, target_topic: str, brokers: Brokers
) -> None:
    """Backfill a topic from the archive after its messages have expired, in event-time order per location.

    Each row becomes a JSON message keyed by ``country_code:location``. Ties on event time are broken by the original
    partition and offset, if archived. Rerun the job after a failure. Delivery to Kafka is at-least-once, so a rerun
    may publish duplicates.
    """
    reports = read_archive(spark, archive)
    sort_columns = [
        "eventTimeLong",
        *(name for name in MESSAGE_ID if name in reports.columns),
    ]
    payload_fields = reports.drop(
        *StructType.fromDDL(ENVELOPE_SCHEMA).names, "schema_version"
    ).columns
    key = F.concat("country_code", F.lit(":"), "location").cast("binary").alias("key")
    value = encode_payload(payload_fields).cast("binary").alias("value")
    delivery_id = hashlib.sha256(
        "\n".join(sorted(reports.inputFiles())).encode()
    ).hexdigest()
    open_topic(spark, brokers, target_topic).fill(
        reports, sort_columns, delivery_id, (key, value)
    )
