"""Plans that monitor topic volume over time and data quality."""

from pyspark.sql import DataFrame, SparkSession

from feedworks.jobs import audits, windows
from feedworks.plans.sandbox import Sandbox
from feedworks.streaming.runner import drain


def windowed_case_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count case reports per country in hourly event-time windows, accepting reports up to a day late."""
    sandbox = Sandbox(spark, snapshot)
    topic = sandbox.source("case_messages")
    lookup = sandbox.source("country_lookup")
    drain(
        windows.windowed_case_counts,
        spark,
        topic,
        sandbox.brokers,
        lookup,
        sandbox.path("hours"),
        sandbox.checkpoint,
    )
    return sandbox.keyed_table("hours", windows.HOURLY_COUNT_KEY).read()


def topic_throughput(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the messages, bytes and empty payloads of all topics in sliding one-hour windows."""
    sandbox = Sandbox(spark, snapshot)
    drain(
        windows.topic_throughput,
        spark,
        sandbox.all_topics(),
        sandbox.brokers,
        sandbox.path("throughput"),
        sandbox.checkpoint,
    )
    return sandbox.keyed_table("throughput", windows.THROUGHPUT_KEY).read()


def trending_post_tags(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank the ten most frequent post tags per day."""
    sandbox = Sandbox(spark, snapshot)
    topic = sandbox.source("post_messages")
    drain(
        windows.trending_post_tags,
        spark,
        topic,
        sandbox.brokers,
        sandbox.path("ranking"),
        sandbox.checkpoint,
    )
    return sandbox.keyed_table("ranking", windows.RANKING_KEY).read()


def offset_gap_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the offset ranges that are missing from each topic."""
    sandbox = Sandbox(spark, snapshot)
    return audits.offset_gap_audit(
        spark, sandbox.all_topics(), sandbox.brokers, fail_on_gap=False
    )


def hot_message_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find hot keys, which account for at least 1% of their topic and cause partition skew."""
    sandbox = Sandbox(spark, snapshot)
    return audits.hot_message_keys(spark, sandbox.all_topics(), sandbox.brokers)


def partition_balance(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report how evenly each topic's messages are distributed across its partitions."""
    sandbox = Sandbox(spark, snapshot)
    return audits.partition_balance(spark, sandbox.all_topics(), sandbox.brokers)


def ingest_lag_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of the lag between a case report's event time and its arrival."""
    sandbox = Sandbox(spark, snapshot)
    return audits.ingest_lag_quantiles(
        spark, sandbox.source("case_messages"), sandbox.brokers
    )


def schema_drift_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report schema drift in the case messages by day."""
    sandbox = Sandbox(spark, snapshot)
    return audits.schema_drift_report(
        spark, sandbox.source("case_messages"), sandbox.brokers
    )
