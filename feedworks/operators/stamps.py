"""Load-time audit columns. Both columns are constant within a query or micro-batch."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.times import timestamp_literal


def with_load_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``insert_date`` in epoch seconds. ``now`` overrides the current time, e.g. for a backfill."""
    return df.withColumn("insert_date", F.unix_seconds(_processing_time(now)))


def with_batch_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``insert_timestamp``. Spark checkpoints each micro-batch's timestamp, so a replay gets the same value."""
    return df.withColumn("insert_timestamp", _processing_time(now))


def _processing_time(now: datetime | None) -> Column:
    return F.current_timestamp() if now is None else timestamp_literal(now)
