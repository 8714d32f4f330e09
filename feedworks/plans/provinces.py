"""Plans for the two province-level data sources: the regional reports and the daily counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedworks.feeds.daily import SERIES_DAY_KEY
from feedworks.feeds.regional import (
    FIELDS,
    REPORT_KEY,
    read_file_versions,
    parse_topic_versions,
)
from feedworks.jobs import keyed_loads
from feedworks.plans.sandbox import DAILY_BUCKET, REGIONAL_BUCKET, Sandbox
from feedworks.reports import daily, regional
from feedworks.sources.files import PackedFiles
from feedworks.streaming.runner import drain


def merge_regional_sources(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill a regional report table from the CSV history, upsert updates from the topic, and return the table."""
    sandbox = Sandbox(spark, snapshot)
    history_files = sandbox.landed_files(REGIONAL_BUCKET)
    topic = sandbox.source("regional_messages")
    drain(
        keyed_loads.merge_regional_sources,
        spark,
        history_files,
        topic,
        sandbox.brokers,
        sandbox.path("reports"),
        sandbox.checkpoint,
    )
    return sandbox.keyed_table("reports", REPORT_KEY).read().select(*FIELDS, "origin")


def reconcile_regional_sources(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile each report between the CSV files and the topic."""
    return regional.reconcile_sources(*_regional_versions(Sandbox(spark, snapshot)))


def regional_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Roll up weekly new cases and deaths at province, country and global level."""
    versions = _regional_versions(Sandbox(spark, snapshot), regional.ROLLUP_FIELDS)
    return regional.weekly_rollup(regional.current_reports(*versions))


def missing_regional_days(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the days on which a region's report is missing from both the files and the topic."""
    versions = _regional_versions(Sandbox(spark, snapshot), regional.AREA_FIELDS)
    return regional.missing_days(regional.current_reports(*versions))


def upsert_daily_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream the daily count files into a table with the latest value per series and day, and return that table.

    The files are streamed in packed form, because unpacking them would lose the timestamps used to order them.
    """
    sandbox = Sandbox(spark, snapshot)
    files = sandbox.landed_files(DAILY_BUCKET, watch=True)
    drain(
        keyed_loads.upsert_daily_counts,
        spark,
        files,
        sandbox.path("counts"),
        sandbox.checkpoint,
    )
    return (
        sandbox.keyed_table("counts", SERIES_DAY_KEY)
        .read()
        .select(*SERIES_DAY_KEY, "type_count", "difference", "object_key")
    )


def daily_difference_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the days on which the reported daily change does not match the feed's own running totals."""
    return daily.audit_daily_differences(_daily_values(Sandbox(spark, snapshot)))


def country_daily_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the dashboard table: pivoted totals per country and day, with a seven-day moving average of new cases."""
    return daily.country_trend(_daily_values(Sandbox(spark, snapshot)))


def compare_province_sources(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare the two sources' confirmed totals per province and day."""
    sandbox = Sandbox(spark, snapshot)
    reports = regional.current_reports(
        *_regional_versions(sandbox, regional.COMPARISON_FIELDS)
    )
    return regional.compare_with_daily_counts(reports, _daily_values(sandbox))


def _regional_versions(
    sandbox: Sandbox, fields: Sequence[str] = FIELDS
) -> tuple[DataFrame, DataFrame]:
    files = PackedFiles(sandbox.landed_files(REGIONAL_BUCKET))
    return read_file_versions(files, fields), parse_topic_versions(
        sandbox.messages("regional_messages"), fields
    )


def _daily_values(sandbox: Sandbox) -> DataFrame:
    return daily.current_values(PackedFiles(sandbox.landed_files(DAILY_BUCKET)))
