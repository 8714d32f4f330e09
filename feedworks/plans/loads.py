"""Plans that load landed files into archives and return the archived data."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.feeds.arrivals import FILE_ID
from feedworks.functions.times import timestamp_literal
from feedworks.jobs import arrivals, audits, loads
from feedworks.plans.sandbox import (
    DAILY_BUCKET,
    GEO_BUCKET,
    REGIONAL_BUCKET,
    TRAVEL_BUCKET,
    Sandbox,
)
from feedworks.sources.buckets import WorkingBucket
from feedworks.streaming.runner import drain


def load_regional_reports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Convert the regional report CSV files to a Parquet archive with fifteen string columns."""
    sandbox = Sandbox(spark, snapshot)
    loads.load_regional_reports(
        spark,
        sandbox.bucket_copy(sandbox.landed_files(REGIONAL_BUCKET)),
        sandbox.path("archive"),
    )
    return sandbox.archived("archive")


def load_daily_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Convert the daily count JSON files to a Parquet archive, dropping records with no country."""
    sandbox = Sandbox(spark, snapshot)
    landing_bucket = sandbox.bucket_copy(sandbox.landed_files(DAILY_BUCKET))
    loads.load_daily_counts(spark, landing_bucket, sandbox.path("archive"))
    return sandbox.archived("archive")


def preview_daily_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Preview the first five rows that loading the daily counts would add, with the total row count."""
    return loads.preview_daily_counts(
        spark, Sandbox(spark, snapshot).landed_files(DAILY_BUCKET)
    )


def load_travel_notices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Convert the travel notice JSON documents to a Parquet archive, adding the load time."""
    sandbox = Sandbox(spark, snapshot)
    landing_bucket = sandbox.bucket_copy(sandbox.landed_files(TRAVEL_BUCKET))
    loads.load_travel_notices(spark, landing_bucket, sandbox.path("archive"))
    return sandbox.archived("archive")


def convert_reverse_geocodes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Convert the many small reverse geocode JSON files to ORC."""
    sandbox = Sandbox(spark, snapshot)
    loads.convert_reverse_geocodes(
        spark,
        sandbox.bucket_copy(sandbox.landed_files(GEO_BUCKET)),
        sandbox.path("geocodes"),
    )
    return spark.read.orc(sandbox.path("geocodes"))


def typed_regional_reports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Convert the all-string regional reports to a typed table partitioned by day."""
    sandbox = Sandbox(spark, snapshot)
    files = sandbox.landed_files(REGIONAL_BUCKET)
    loads.load_typed_regional_reports(
        spark, files, sandbox.path("typed"), sandbox.path("rejects")
    )
    return sandbox.archived("typed")


def watch_landing_folder(
    spark: SparkSession, snapshot: str, paused_at: datetime = datetime(2024, 3, 18)
) -> DataFrame:
    """Stream the regional files in two runs, split at ``paused_at``, and archive each row with its source file."""
    sandbox = Sandbox(spark, snapshot)
    files = sandbox.landed_files(REGIONAL_BUCKET)
    before_pause = F.col("modified_at") < timestamp_literal(paused_at)
    landing_bucket = WorkingBucket(spark)
    for batch_filter in (before_pause, ~before_pause):
        landing_bucket.put(files.filter(batch_filter))
        drain(
            arrivals.watch_landing_folder,
            spark,
            landing_bucket,
            "regional",
            sandbox.path("archive"),
            sandbox.checkpoint,
        )
    return sandbox.archived("archive")


def ingest_on_arrival(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load each regional, daily and travel file once on its arrival notification, and return the ingestion ledger."""
    sandbox = Sandbox(spark, snapshot)
    buckets = {
        "regional": REGIONAL_BUCKET,
        "daily": DAILY_BUCKET,
        "travel": TRAVEL_BUCKET,
    }
    targets = {feed: sandbox.path(feed) for feed in buckets}
    notifications_path = sandbox.source("arrival_notices")
    files = sandbox.landed_files()
    drain(
        arrivals.ingest_on_arrival,
        spark,
        notifications_path,
        files,
        buckets,
        targets,
        sandbox.path("ledger"),
        sandbox.checkpoint,
    )
    return sandbox.keyed_table("ledger", FILE_ID).read()


def infer_feed_schema(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer the schemas of the landed daily counts and geocodes from all their records."""
    return _audit_json_lines_buckets(Sandbox(spark, snapshot), audits.infer_feed_schema)


def unreadable_landed_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the daily count and geocode files with malformed lines that the load jobs can't parse."""
    return _audit_json_lines_buckets(
        Sandbox(spark, snapshot), audits.unreadable_landed_lines
    )


def _audit_json_lines_buckets(
    sandbox: Sandbox, audit: Callable[[SparkSession, DataFrame], DataFrame]
) -> DataFrame:
    daily_df, geo_df = (
        audit(sandbox.spark, sandbox.json_files(bucket)).select(
            F.lit(bucket).alias("bucket"), "*"
        )
        for bucket in (DAILY_BUCKET, GEO_BUCKET)
    )
    return daily_df.unionByName(geo_df)
