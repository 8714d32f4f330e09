"""Hourly message volume baselines and anomaly detection per topic."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.times import HOUR, timestamp_literal, to_micros, period_number

_HOURS_PER_DAY = 24

# An hour is anomalous if it differs from the baseline by more than this factor and this many Poisson standard deviations.
_ANOMALY_FACTOR = 3
_ANOMALY_DEVIATIONS = 4


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per ``feed`` and ``hour`` since the epoch."""
    return messages.groupBy("feed", period_number("msg_time", HOUR).alias("hour")).agg(
        F.count("*").alias("messages")
    )


def learn_volumes(counts: DataFrame, feeds: list[str], until: datetime) -> DataFrame:
    """Compute the ``expected`` message count per feed and ``hour_of_day``, from each feed's first day up to ``until``.

    Missing hours count as 0, and the median makes the baseline robust to past outages and spikes. A feed with no
    messages in that period gets a baseline of 0.
    """
    end = period_number(timestamp_literal(until), HOUR)
    day_start = F.col("hour") - _hour_of_day()
    feed_starts = (
        counts.filter(F.col("hour") < end)
        .groupBy("feed")
        .agg(F.min(day_start).alias("start"))
    )
    hours = feed_starts.select(
        "feed", F.explode(F.sequence("start", end - 1)).alias("hour")
    )
    baseline = (
        _fill_missing_hours(hours, counts)
        .groupBy("feed", "hour_of_day")
        .agg(F.median("messages").alias("expected"))
    )
    hours_of_day = counts.sparkSession.range(0, _HOURS_PER_DAY, numPartitions=1)
    feed_hours = hours_of_day.select(
        F.explode(F.lit(feeds)).alias("feed"), F.col("id").alias("hour_of_day")
    )
    return feed_hours.join(baseline, ["feed", "hour_of_day"], "left").fillna(
        {"expected": 0.0}
    )


def compare_hourly_volumes(
    counts: DataFrame, baseline: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compare every hour in [``start``, ``end``) with the baseline, including hours with no messages."""
    start_hour = period_number(timestamp_literal(start), HOUR)
    end_hour = period_number(timestamp_literal(end), HOUR)
    hours = (
        baseline.select("feed")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(start_hour, end_hour - 1, F.lit(1))))
    )
    actual = F.col("messages")
    expected = F.col("expected")
    exceeds_factor = (actual * _ANOMALY_FACTOR < expected) | (
        actual > expected * _ANOMALY_FACTOR
    )
    is_significant = F.abs(actual - expected) > _ANOMALY_DEVIATIONS * F.sqrt(
        expected + 1
    )
    return (
        _fill_missing_hours(hours, counts)
        .join(baseline, ["feed", "hour_of_day"])
        .select(
            "feed",
            F.timestamp_micros(F.col("hour") * to_micros(HOUR)).alias("hour_start"),
            actual,
            expected,
            (exceeds_factor & is_significant).alias("anomalous"),
        )
    )


def _fill_missing_hours(hours: DataFrame, counts: DataFrame) -> DataFrame:
    filled = hours.join(counts, ["feed", "hour"], "left").fillna({"messages": 0})
    return filled.withColumn("hour_of_day", _hour_of_day())


def _hour_of_day() -> Column:
    return F.pmod("hour", F.lit(_HOURS_PER_DAY))
