"""Batch jobs that compute outbreak metrics from Kafka topics and keyed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.feeds.cases import COUNTRY_KEY, LOCATION_KEY, COORDINATE_COLUMNS
from feedworks.feeds.daily import SERIES_DAY_KEY
from feedworks.feeds.regional import REPORT_KEY
from feedworks.feeds.travel import VERSION_KEY
from feedworks.reports import cases, daily, employees, places, regional
from feedworks.scratch import pin
from feedworks.sources.topics import Brokers, open_topic
from feedworks.tables import Table, open_table

EMPLOYEE_KEY = ("employee_id",)
SUMMARY_KEY = ("arrival_date", "country_code")


def country_daily_totals(
    spark: SparkSession, topic: str, brokers: Brokers, lookup_table: Table
) -> DataFrame:
    """Aggregate irregular cumulative totals per location into daily totals per country, forward-filling gaps."""
    countries = open_table(spark, lookup_table, COUNTRY_KEY).read()
    return cases.country_daily_totals(
        open_topic(spark, brokers, topic).contents(), countries
    )


def top_growth_places(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    lookup_table: Table,
    *,
    size: int = 10
) -> DataFrame:
    """Rank the locations with the fastest current case growth in each country."""
    countries = open_table(spark, lookup_table, COUNTRY_KEY).read()
    return cases.top_growth_places(
        open_topic(spark, brokers, topic).contents(), countries, size
    )


def hotspot_clusters(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    *,
    min_velocity: int = 5,
    radius_km: float = 10.0
) -> DataFrame:
    """Cluster neighbouring locations with growing case counts into connected outbreak areas."""
    return places.hotspot_clusters(
        open_topic(spark, brokers, topic).contents(), min_velocity, radius_km
    )


def store_place_aliases(
    spark: SparkSession, topic: str, brokers: Brokers, alias_table: Table
) -> None:
    """Write a lookup table that maps each reported name to its canonical name, keyed by location and country code."""
    aliases = places.place_alias_groups(open_topic(spark, brokers, topic).contents())
    open_table(spark, alias_table, LOCATION_KEY).write(aliases)


def summarise_reporting_places(
    spark: SparkSession, topic: str, brokers: Brokers, summary_table: Table
) -> None:
    """Upsert mergeable summaries of reporting locations per day and country, for estimates over longer periods.

    A summary is only replaced by one with at least as many reports, so days that have partly expired from the topic
    keep their complete summaries.
    """
    summaries = places.daily_place_summaries(
        open_topic(spark, brokers, topic).contents()
    )
    open_table(spark, summary_table, SUMMARY_KEY, sequence_by=["reports"]).write(
        summaries
    )


def estimate_reporting_places(
    spark: SparkSession,
    summary_table: Table,
    *,
    first_day: date = date.min,
    last_day: date = date.max
) -> DataFrame:
    """Estimate distinct reporting locations in a date range from the summaries, per day and country and overall."""
    in_period = F.col("arrival_date").between(
        first_day.isoformat(), last_day.isoformat()
    )
    return places.estimate_reporting_places(
        open_table(spark, summary_table, SUMMARY_KEY).read().filter(in_period)
    )


def regional_rollup(spark: SparkSession, regional_table: Table) -> DataFrame:
    """Roll up weekly new cases and deaths from the regional reports at province, country and global level."""
    return regional.weekly_rollup(open_table(spark, regional_table, REPORT_KEY).read())


def country_daily_trend(spark: SparkSession, count_table: Table) -> DataFrame:
    """Pivot the daily counts to one row per country and day, with a seven-day moving average of new cases."""
    return daily.country_trend(open_table(spark, count_table, SERIES_DAY_KEY).read())


def compare_province_sources(
    spark: SparkSession, regional_table: Table, count_table: Table
) -> DataFrame:
    """Compare confirmed totals between the regional reports and the daily counts per province and day."""
    reports = open_table(spark, regional_table, REPORT_KEY)
    counts = open_table(spark, count_table, SERIES_DAY_KEY)
    return regional.compare_with_daily_counts(reports.read(), counts.read())


def employee_nearest_cases(
    spark: SparkSession,
    employee_table: Table,
    topic: str,
    brokers: Brokers,
    *,
    radius_km: float = 25.0
) -> DataFrame:
    """Return the current case count of each employee's nearest reporting location within ``radius_km``."""
    home_coords = pin(
        open_table(spark, employee_table, EMPLOYEE_KEY)
        .read()
        .select(*EMPLOYEE_KEY, *COORDINATE_COLUMNS)
    )
    return employees.employee_nearest_cases(
        home_coords, open_topic(spark, brokers, topic).contents(), radius_km
    )


def employee_travel_notices(
    spark: SparkSession, employee_table: Table, history_table: Table
) -> DataFrame:
    """Join each employee to their city's current travel notice and the notice as of their record's last update."""
    employee_records = open_table(spark, employee_table, EMPLOYEE_KEY)
    history = open_table(spark, history_table, VERSION_KEY)
    return employees.employee_travel_notices(employee_records.read(), history.read())
