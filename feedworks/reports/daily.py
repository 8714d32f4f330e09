"""Analyses of the daily counts. Each series has one row per day, so window partitions don't grow with data volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.feeds.daily import SERIES_KEY, SERIES_DAY_KEY, read_series_values
from feedworks.operators.ranking import latest_per_key
from feedworks.sources.files import FILE_ORDER, Files, with_file_order


def current_values(files: Files) -> DataFrame:
    """Deduplicate values by series and day, keeping the last one in file order."""
    latest = latest_per_key(
        with_file_order(read_series_values(files)), SERIES_DAY_KEY, FILE_ORDER
    )
    return latest.select(*SERIES_DAY_KEY, "type_count", "difference")


def audit_daily_differences(daily_values: DataFrame) -> DataFrame:
    """Find days whose reported difference is null or doesn't match the day-over-day change in the total."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("report_date")
    is_consecutive_day = F.lag("report_date").over(series_window) == F.date_sub(
        "report_date", 1
    )
    actual_diff = F.when(
        is_consecutive_day,
        F.try_subtract("type_count", F.lag("type_count").over(series_window)),
    )
    stated_diff = F.col("difference").alias("stated_difference")
    differences = daily_values.select(
        *SERIES_DAY_KEY, stated_diff, actual_diff.alias("actual_difference")
    )
    is_match = F.col("stated_difference").eqNullSafe(F.col("actual_difference"))
    return differences.filter(F.col("actual_difference").isNotNull() & ~is_match)


def country_trend(daily_values: DataFrame) -> DataFrame:
    """Pivot totals by count type per country and day, adding new cases and their 7-calendar-day rolling average."""

    def sum_for_type(count_type: str, column: str) -> Column:
        return F.sum(F.when(F.col("count_type") == count_type, F.col(column)))

    totals = daily_values.groupBy("country", "report_date").agg(
        sum_for_type("Confirmed", "type_count").alias("confirmed"),
        sum_for_type("Deaths", "type_count").alias("deaths"),
        sum_for_type("Recovered", "type_count").alias("recovered"),
        sum_for_type("Confirmed", "difference").alias("new_confirmed"),
    )
    rolling_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-6, 0)
    )
    return totals.withColumn(
        "new_confirmed_avg7", F.avg("new_confirmed").over(rolling_window)
    )
