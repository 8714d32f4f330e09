"""Plans that relay a topic's messages and return the contents of the target."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.feeds.cards import card_payments
from feedworks.functions.times import timestamp_literal
from feedworks.jobs import keyed_loads, relays
from feedworks.operators.messages import MESSAGE_ID, decode_messages
from feedworks.plans.sandbox import TEXT_BUCKET, Sandbox
from feedworks.sources.offsets import LATEST
from feedworks.sources.security import SecurityProfile, read_last_connection
from feedworks.streaming.runner import drain

_TARGET = "target"

# Dummy credentials for sandbox runs.
_TEST_SECURITY_PROFILE = SecurityProfile(
    "password", truststore="brokers.jks", username="relay", password="made-up"
)


def relay_messages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Relay every case message with its key and value unchanged."""
    sandbox = Sandbox(spark, snapshot)
    drain(
        relays.relay_messages,
        spark,
        sandbox.source("case_messages"),
        _TARGET,
        sandbox.brokers,
        sandbox.checkpoint,
    )
    return decode_messages(sandbox.published(_TARGET))


def relay_secured_topics(
    spark: SparkSession,
    snapshot: str,
    security: SecurityProfile = _TEST_SECURITY_PROFILE,
) -> DataFrame:
    """Simulate the secured relay of case messages, and return them with the source and sink connection options."""
    sandbox = Sandbox(spark, snapshot)
    source_topic = sandbox.source("case_messages")
    drain(
        relays.relay_secured_topics,
        spark,
        source_topic,
        _TARGET,
        sandbox.brokers,
        sandbox.checkpoint,
        security,
    )
    option_columns = {
        name: F.lit(options)
        for name, options in read_last_connection(spark, sandbox.checkpoint).items()
    }
    return decode_messages(sandbox.published(_TARGET)).withColumns(option_columns)


def relay_values(spark: SparkSession, snapshot: str) -> DataFrame:
    """Relay the value of every post message, without its key."""
    sandbox = Sandbox(spark, snapshot)
    drain(
        relays.relay_values,
        spark,
        sandbox.source("post_messages"),
        _TARGET,
        sandbox.brokers,
        sandbox.checkpoint,
    )
    return decode_messages(sandbox.published(_TARGET))


def extract_post_text(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the text of each post, filtering out service notifications."""
    sandbox = Sandbox(spark, snapshot)
    drain(
        relays.extract_post_text,
        spark,
        sandbox.source("post_messages"),
        _TARGET,
        sandbox.brokers,
        sandbox.checkpoint,
    )
    return decode_messages(sandbox.published(_TARGET)).select("value")


def route_flagged_transactions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the card payments flagged as fraud, and return each with its card number and flag."""
    sandbox = Sandbox(spark, snapshot)
    drain(
        relays.route_flagged_transactions,
        spark,
        sandbox.source("card_messages"),
        _TARGET,
        sandbox.brokers,
        sandbox.checkpoint,
    )
    return card_payments(sandbox.published(_TARGET)).select(
        "value", "cc_num", "is_fraud"
    )


def publish_csv_text(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the landed text files from a directory, and publish each row's text."""
    sandbox = Sandbox(spark, snapshot)
    landing_bucket = sandbox.bucket_copy(sandbox.landed_files(TEXT_BUCKET))
    drain(
        relays.publish_csv_text,
        spark,
        landing_bucket,
        _TARGET,
        sandbox.brokers,
        sandbox.checkpoint,
    )
    return decode_messages(sandbox.published(_TARGET))


def dedupe_case_stream(spark: SparkSession, snapshot: str) -> DataFrame:
    """Relay the case messages, dropping duplicates resent within a day."""
    sandbox = Sandbox(spark, snapshot)
    drain(
        relays.dedupe_stream,
        spark,
        sandbox.source("case_messages"),
        _TARGET,
        sandbox.brokers,
        sandbox.checkpoint,
    )
    return decode_messages(sandbox.published(_TARGET), keep=MESSAGE_ID)


def snapshot_topic_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store the latest case message per key, and return those that are not tombstones (null values)."""
    sandbox = Sandbox(spark, snapshot)
    topic = sandbox.source("case_messages")
    drain(
        keyed_loads.snapshot_topic_keys,
        spark,
        topic,
        sandbox.brokers,
        sandbox.path("latest"),
        sandbox.checkpoint,
    )
    return decode_messages(
        sandbox.keyed_table("latest", ["msg_key"]).read().dropna(subset="msg_value"),
        keep=MESSAGE_ID,
    )


def relay_from_latest(
    spark: SparkSession,
    snapshot: str,
    started_at: datetime = datetime(2024, 3, 18),
    stopped_at: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Start a card payment relay from the latest offsets, stop it, and restart it after more payments arrive.

    The backlog before ``started_at`` is skipped. Messages that arrive after ``stopped_at`` are relayed on restart.
    """
    sandbox = Sandbox(spark, snapshot)
    messages = sandbox.messages("card_messages")
    arrival_time = F.col("msg_time")
    before_start = arrival_time < timestamp_literal(started_at)
    after_stop = arrival_time >= timestamp_literal(stopped_at)
    for batch_filter in (before_start, ~before_start & ~after_stop, after_stop):
        sandbox.send("cards", messages.filter(batch_filter))
        drain(
            relays.relay_messages,
            spark,
            "cards",
            _TARGET,
            sandbox.brokers,
            sandbox.checkpoint,
            starting_offsets=LATEST,
        )
    return decode_messages(sandbox.published(_TARGET))
