"""Batch jobs that run data quality checks on topics, buckets and tables and return the results."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.feeds.arrivals import NOTIFICATION_SCHEMA
from feedworks.feeds.cases import CASE_REPORTS, COUNTRY_KEY
from feedworks.feeds.daily import SERIES_DAY_KEY
from feedworks.feeds.geocodes import GEOCODER_REPLIES, reverse_geocodes
from feedworks.feeds.regional import (
    REPORT_KEY,
    read_file_versions,
    parse_topic_versions,
)
from feedworks.reports import cases, daily, landing, regional, schemas
from feedworks.reports import topics as topic_reports
from feedworks.sources.buckets import Bucket, resolve_bucket
from feedworks.sources.files import FileSource, open_files
from feedworks.sources.topics import Brokers, open_topic, read_topics
from feedworks.tables import Table, open_table


class DataLoss(RuntimeError):
    """Raised when an offset gap shows that a topic has lost messages."""


def offset_gap_audit(
    spark: SparkSession,
    topics: Mapping[str, str],
    brokers: Brokers,
    *,
    fail_on_gap: bool = False,
) -> DataFrame:
    """Find missing offset ranges in the topics, which streams that tolerate data loss skip silently."""
    gaps = topic_reports.offset_gaps(read_topics(spark, brokers, topics))
    if fail_on_gap and (gap := gaps.first()):
        missing_range = f"offsets {gap.first_missing} to {gap.last_missing}"
        raise DataLoss(
            f"{gap.feed} partition {gap.msg_partition} lacks {missing_range}"
        )
    return gaps


def hot_message_keys(
    spark: SparkSession,
    topics: Mapping[str, str],
    brokers: Brokers,
    *,
    percent: int = 1,
) -> DataFrame:
    """Find hot keys that account for at least ``percent`` of a topic's messages and cause partition skew."""
    return topic_reports.hot_keys(read_topics(spark, brokers, topics), percent)


def partition_balance(
    spark: SparkSession, topics: Mapping[str, str], brokers: Brokers
) -> DataFrame:
    """Report how evenly each topic's messages are distributed across its partitions."""
    return topic_reports.partition_balance(read_topics(spark, brokers, topics))


def ingest_lag_quantiles(
    spark: SparkSession, topic: str, brokers: Brokers
) -> DataFrame:
    """Estimate the daily median and tail quantiles of case report ingestion lag, from event time to arrival."""
    return topic_reports.lag_quantiles(open_topic(spark, brokers, topic).contents())


def schema_drift_report(
    spark: SparkSession, topic: str, brokers: Brokers, *, sample: str | None = None
) -> DataFrame:
    """Report daily schema drift in a topic's JSON relative to a sample message, which defaults to a case report."""
    return schemas.schema_drift(
        open_topic(spark, brokers, topic).contents(), CASE_REPORTS.with_sample(sample)
    )


def unmatched_country_codes(
    spark: SparkSession, topic: str, brokers: Brokers, lookup_table: Table
) -> DataFrame:
    """List country codes with no match in the enrichment lookup, with their impact and a suggested correction."""
    countries = open_table(spark, lookup_table, COUNTRY_KEY).read()
    return cases.unmatched_country_codes(
        open_topic(spark, brokers, topic).contents(), countries
    )


def geocode_backlog(
    spark: SparkSession,
    case_topic: str,
    geocode_topic: str,
    brokers: Brokers,
    geocode_files: FileSource,
) -> DataFrame:
    """List reported coordinates with no geocoder reply or landed geocode, so each is geocoded only once."""
    replies = GEOCODER_REPLIES.parse(
        open_topic(spark, brokers, geocode_topic).contents(), ["lat", "long"]
    )
    landed_geocodes = reverse_geocodes(open_files(spark, geocode_files))
    return cases.geocode_backlog(
        open_topic(spark, brokers, case_topic).contents(), replies, landed_geocodes
    )


def reconcile_regional_sources(
    spark: SparkSession, history: FileSource, topic: str, brokers: Brokers
) -> DataFrame:
    """Reconcile the regional feed's CSV files against its topic, report by report."""
    messages = open_topic(spark, brokers, topic).contents()
    return regional.reconcile_sources(
        read_file_versions(open_files(spark, history)), parse_topic_versions(messages)
    )


def missing_regional_days(spark: SparkSession, regional_table: Table) -> DataFrame:
    """Find the missing report dates for each region in the regional reports table."""
    return regional.missing_days(open_table(spark, regional_table, REPORT_KEY).read())


def daily_difference_audit(spark: SparkSession, count_table: Table) -> DataFrame:
    """Find days where a daily count's reported delta is inconsistent with its cumulative totals."""
    return daily.audit_daily_differences(
        open_table(spark, count_table, SERIES_DAY_KEY).read()
    )


def infer_feed_schema(spark: SparkSession, source: FileSource) -> DataFrame:
    """Infer the schema of JSON Lines files from all their records, so later loads can declare it explicitly."""
    return schemas.infer_fields(open_files(spark, source))


def unreadable_landed_lines(spark: SparkSession, source: FileSource) -> DataFrame:
    """List JSON Lines files containing malformed lines that the load jobs can't parse."""
    return landing.unreadable_lines(open_files(spark, source))


def landing_inventory(
    spark: SparkSession, store: str, buckets: Sequence[str]
) -> DataFrame:
    """Summarise the files in the given buckets of a store, such as ``s3a://``, by top-level prefix and extension."""
    return landing.inventory(_union_buckets(spark, store, buckets, Bucket.listing))


def reconcile_arrivals(
    spark: SparkSession, notices: str, store: str, buckets: Sequence[str]
) -> DataFrame:
    """Reconcile a folder of storage notifications against the bucket listings.

    Finds missing notifications, duplicate notifications and missing files.
    """
    listing = _union_buckets(spark, store, buckets, Bucket.listing)
    reconciled = landing.reconcile_arrivals(
        spark.read.schema(NOTIFICATION_SCHEMA).parquet(notices), listing
    )
    return reconciled.filter(F.col("bucket").isin(*buckets))


def duplicate_landed_files(
    spark: SparkSession, store: str, buckets: Sequence[str]
) -> DataFrame:
    """Find duplicate files uploaded to a bucket under different keys, which append-only loads would double-count."""

    def list_with_digests(bucket: Bucket) -> DataFrame:
        return bucket.with_digests(bucket.listing().filter("size_bytes > 0"))

    return landing.find_duplicate_files(
        _union_buckets(spark, store, buckets, list_with_digests)
    )


def _union_buckets(
    spark: SparkSession,
    store: str,
    buckets: Sequence[str],
    read_bucket: Callable[[Bucket], DataFrame],
) -> DataFrame:
    bucket_dfs = [
        read_bucket(resolve_bucket(spark, store, name)).withColumn(
            "bucket", F.lit(name)
        )
        for name in buckets
    ]
    return reduce(DataFrame.unionByName, bucket_dfs)
