"""Jobs that relay messages to another topic, optionally filtering or transforming them."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedworks.feeds.cards import card_payments, is_flagged
from feedworks.feeds.posts import POST_MARKER, extract_post_texts
from feedworks.functions.payloads import fingerprint
from feedworks.functions.times import DAY, add_duration
from feedworks.operators.messages import ARRIVAL_ORDER, MESSAGE_ID, as_messages
from feedworks.redaction import format_redacted_options
from feedworks.scratch import pin
from feedworks.sources.files import FileSource, open_files
from feedworks.sources.offsets import EARLIEST, StartingOffsets
from feedworks.sources.security import SecurityProfile, record_connection
from feedworks.sources.topics import Brokers, open_topic, parse_brokers
from feedworks.streaming.memory import DEFAULT_STATE_TRIGGER, RunningMaxState
from feedworks.streaming.ordering import OrderedTopic
from feedworks.streaming.runner import Trigger


def relay_messages(
    spark: SparkSession,
    source_topic: str,
    target_topic: str,
    brokers: Brokers,
    checkpoint: str,
    *,
    keep_order: bool = True,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Relay every message from one topic to another, preserving keys, values and per-key ordering.

    Preserving order requires one task per partition. With ``keep_order=False``, a hot partition is split across tasks.
    """
    messages = open_topic(spark, brokers, source_topic).stream(
        checkpoint, starting_offsets, ordered=keep_order
    )
    return open_topic(spark, brokers, target_topic).publish(
        _passthrough(messages), checkpoint, trigger
    )


def relay_secured_topics(
    spark: SparkSession,
    source_topic: str,
    target_topic: str,
    brokers: Brokers,
    checkpoint: str,
    security: SecurityProfile,
    *,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Relay a topic over TLS, authenticating the consumer and producer with the same security profile.

    On each start, both connectors' options are saved to the checkpoint with secrets redacted, to help debug
    authentication failures. Read them with ``feedworks.sources.security.read_last_connection``. Folder-backed topics
    also receive the options but do not authenticate: access is controlled by file system permissions.
    """
    brokers = replace(parse_brokers(brokers), security=security)
    source = open_topic(spark, brokers, source_topic)
    target = open_topic(spark, brokers, target_topic)
    redacted_options = {
        "source_options": format_redacted_options(source.reading_options),
        "target_options": format_redacted_options(target.writing_options),
    }
    record_connection(spark, checkpoint, redacted_options)
    return target.publish(
        _passthrough(source.stream(checkpoint, starting_offsets, ordered=True)),
        checkpoint,
        trigger,
    )


def relay_values(
    spark: SparkSession,
    source_topic: str,
    target_topic: str,
    brokers: Brokers,
    checkpoint: str,
    *,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Relay every message value from one topic to another, dropping the key."""
    messages = open_topic(spark, brokers, source_topic).stream(
        checkpoint, starting_offsets
    )
    values = as_messages(messages, F.col("msg_value"))
    return open_topic(spark, brokers, target_topic).publish(values, checkpoint, trigger)


def extract_post_text(
    spark: SparkSession,
    source_topic: str,
    target_topic: str,
    brokers: Brokers,
    checkpoint: str,
    *,
    marker: str = POST_MARKER,
    sample: str | None = None,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish the text of each message that contains ``marker``, which distinguishes posts from service notices."""
    messages = open_topic(spark, brokers, source_topic).stream(
        checkpoint, starting_offsets
    )
    texts = as_messages(extract_post_texts(messages, marker, sample), F.col("text"))
    return open_topic(spark, brokers, target_topic).publish(texts, checkpoint, trigger)


def route_flagged_transactions(
    spark: SparkSession,
    source_topic: str,
    target_topic: str,
    brokers: Brokers,
    checkpoint: str,
    *,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Route card payments flagged as fraud to a dedicated topic. Malformed records are skipped."""
    messages = open_topic(spark, brokers, source_topic).stream(
        checkpoint, starting_offsets
    )
    flagged = as_messages(card_payments(messages).filter(is_flagged()), F.col("value"))
    return open_topic(spark, brokers, target_topic).publish(
        flagged, checkpoint, trigger
    )


def publish_csv_text(
    spark: SparkSession,
    source: FileSource,
    target_topic: str,
    brokers: Brokers,
    checkpoint: str,
    *,
    id_as_key: bool = False,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Watch a folder for headerless CSV files with id and text columns, and publish each row's text."""
    rows = open_files(spark, source, watch=True).csv(
        StructType.fromDDL("id string, text string"), header=False
    )
    texts = as_messages(rows, F.col("text"), F.col("id") if id_as_key else None)
    return open_topic(spark, brokers, target_topic).publish(texts, checkpoint, trigger)


def dedupe_stream(
    spark: SparkSession,
    source_topic: str,
    target_topic: str,
    brokers: Brokers,
    checkpoint: str,
    *,
    within: timedelta = DAY,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = DEFAULT_STATE_TRIGGER,
) -> StreamingQuery:
    """Relay a topic, dropping duplicate messages resent by producers.

    A message is dropped if one with a byte-identical key and value arrived at most ``within`` earlier, even if that one
    was also dropped. Duplicates are detected by digest, and the state stores only digests and timestamps.
    """
    publish = open_topic(spark, brokers, target_topic).publisher(checkpoint)
    source = OrderedTopic(
        open_topic(spark, brokers, source_topic),
        checkpoint,
        starting_offsets,
        _passthrough,
    )
    last_seen_state = RunningMaxState(
        source, ["digest"], F.col("msg_time"), forget_after=within
    )

    def publish_deduplicated(messages: DataFrame, batch_id: int) -> None:
        digests = messages.select(
            *ARRIVAL_ORDER, fingerprint("key", "value").alias("digest")
        )
        with last_seen_state.added_to(digests, "last_seen") as with_last_seen:
            # The lower bound avoids dropping an out-of-order message whose timestamp is far earlier than last_seen.
            is_duplicate = F.col("msg_time").between(
                add_duration("last_seen", -within), add_duration("last_seen", within)
            )
            # Materialize for size statistics. Duplicates are usually few enough to broadcast, avoiding a payload shuffle.
            duplicates = pin(with_last_seen.filter(is_duplicate).select(*MESSAGE_ID))
            publish(messages.join(duplicates, list(MESSAGE_ID), "left_anti"), batch_id)

    return last_seen_state.start(publish_deduplicated, trigger)


def _passthrough(messages: DataFrame) -> DataFrame:
    return as_messages(messages, F.col("msg_value"), F.col("msg_key"))
