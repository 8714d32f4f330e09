"""Batch jobs that convert landed files to columnar archives."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.feeds import regional
from feedworks.feeds.daily import DAILY_SCHEMA, daily_counts
from feedworks.feeds.geocodes import reverse_geocodes
from feedworks.feeds.travel import TRAVEL_SCHEMA, travel_notices
from feedworks.operators.ranking import preview
from feedworks.operators.records import infer_schema
from feedworks.scratch import pin
from feedworks.session import tuned_for_small_files
from feedworks.sinks.archives import append_parquet, read_archive_schema, write_orc
from feedworks.sources.files import ORIGIN_COLUMNS, FileSource, open_files


def load_regional_reports(spark: SparkSession, source: FileSource, target: str) -> None:
    """Append regional reports from CSV files to a Parquet archive, with all columns as strings."""
    with tuned_for_small_files(spark):
        append_parquet(
            regional.regional_reports(open_files(spark, source)).drop(*ORIGIN_COLUMNS),
            target,
        )


def load_daily_counts(
    spark: SparkSession,
    source: FileSource,
    target: str,
    *,
    schema: StructType | str | None = None,
) -> str | None:
    """Append daily counts from JSON Lines files to a Parquet archive, dropping records with no country.

    By default, records are parsed with the archive's schema (``DAILY_SCHEMA`` for a new archive) regardless of the
    source types, and the inferred source schema is returned. An explicit ``schema`` takes precedence and skips the
    inference pass, in which case the return value is ``None``.
    """
    with tuned_for_small_files(spark):
        files = open_files(spark, source)
        target_schema = schema or read_archive_schema(spark, target) or DAILY_SCHEMA
        inferred_schema = None if schema else infer_schema(files.lines())
        append_parquet(daily_counts(files, target_schema).drop(*ORIGIN_COLUMNS), target)
    return inferred_schema


def preview_daily_counts(
    spark: SparkSession,
    source: FileSource,
    *,
    rows: int = 5,
    schema: StructType | str = DAILY_SCHEMA,
) -> DataFrame:
    """Return the first rows, in sorted order, that a daily counts load would append, with the total ``row_count``."""
    records = daily_counts(open_files(spark, source), schema).drop(*ORIGIN_COLUMNS)
    return preview(records, rows, records.columns)


def load_travel_notices(
    spark: SparkSession,
    source: FileSource,
    target: str,
    *,
    schema: StructType | str | None = None,
    now: datetime | None = None,
) -> str | None:
    """Append travel notices from JSON documents to a Parquet archive, adding a load timestamp.

    Records are parsed with ``schema`` if given, otherwise the archive's schema. In a new archive, ``data`` defaults to
    a string. If ``schema`` is omitted, the source schema is inferred and returned.
    """
    with tuned_for_small_files(spark):
        files = open_files(spark, source)
        target_schema = schema or read_archive_schema(spark, target) or TRAVEL_SCHEMA
        inferred_schema = None if schema else infer_schema(files.documents())
        append_parquet(
            travel_notices(files, target_schema, now).drop(*ORIGIN_COLUMNS), target
        )
    return inferred_schema


def convert_reverse_geocodes(
    spark: SparkSession, source: FileSource, target: str, *, sample: str | None = None
) -> None:
    """Convert reverse geocodes from JSON Lines to ORC in a new folder, using the schema of one sample record.

    Only files with ``.json`` in their key are loaded, so logs and other unrelated files in the folder are ignored.
    """
    with tuned_for_small_files(spark):
        write_orc(
            reverse_geocodes(open_files(spark, source), sample).drop(*ORIGIN_COLUMNS),
            target,
        )


def load_typed_regional_reports(
    spark: SparkSession, source: FileSource, target: str, rejects: str
) -> None:
    """Cast regional reports to numeric and date types and append them to a Parquet table partitioned by report date.

    A field that fails to cast is written as null, and the full raw report is also appended to ``rejects``.
    """
    with tuned_for_small_files(spark):
        reports = pin(
            regional.typed(regional.regional_reports(open_files(spark, source)))
        )
    append_parquet(
        reports.drop("raw").hint("rebalance", "report_date"),
        target,
        partition_by=["report_date"],
    )
    append_parquet(
        reports.filter(F.col("bad_fields") > 0).select("raw.*", "bad_fields"), rejects
    )
