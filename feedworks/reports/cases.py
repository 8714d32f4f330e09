"""Aggregations and data quality checks for the case reports topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.feeds.cases import (
    CASE_REPORTS,
    COUNTRY_KEY,
    RECENCY_ORDER,
    LOCATION_KEY,
    COORDINATE_COLUMNS,
    credible_reports,
    newest_reports,
    with_country_name,
)
from feedworks.feeds.geocodes import with_numeric_coordinates
from feedworks.functions.geo import is_valid_position
from feedworks.functions.times import utc_day
from feedworks.operators.lookup import enrich
from feedworks.operators.ranking import latest_per_key, top_per_key

_TOTAL_COLUMNS = ("confirmed", "dead")


def country_daily_totals(messages: DataFrame, countries: DataFrame) -> DataFrame:
    """Sum each location's latest report as of the end of the day, per country and for every day that has messages.

    To avoid a cross join of locations and days, this computes the deltas between each location's consecutive
    reporting days and takes their cumulative sum per country.
    """
    reports = credible_reports(messages, _TOTAL_COLUMNS).withColumn(
        "day", utc_day(F.timestamp_millis("eventTimeLong"))
    )
    end_of_day_reports = latest_per_key(reports, [*LOCATION_KEY, "day"], RECENCY_ORDER)

    metrics = {"places": F.lit(1)}
    for name in _TOTAL_COLUMNS:
        metrics[name] = F.coalesce(name, F.lit(0)).cast("decimal(20,0)")
        metrics[f"{name}_known"] = F.col(name).isNotNull().cast("int")
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy("day")
    deltas = [
        (metric - F.lag(metric, 1, 0).over(location_window)).alias(name)
        for name, metric in metrics.items()
    ]
    deltas_by_day = end_of_day_reports.select("country_code", "day", *deltas).groupBy(
        "country_code", "day"
    )

    country_window = Window.partitionBy("country_code").orderBy("day")
    running_totals = deltas_by_day.agg(
        *[F.sum(name).alias(name) for name in metrics]
    ).select(
        "country_code",
        "day",
        F.lead("day").over(country_window).alias("next_day"),
        *[F.sum(name).over(country_window).alias(name) for name in metrics],
    )
    daily_totals = running_totals.withColumn(
        "message_days", _message_days(messages)
    ).select(
        F.explode(F.filter("message_days", _is_effective_on)).alias("report_date"),
        "country_code",
        "places",
        *[
            F.when(F.col(f"{name}_known") > 0, F.col(name).cast("bigint")).alias(name)
            for name in _TOTAL_COLUMNS
        ],
    )
    return with_country_name(daily_totals, countries).select(
        "report_date", "country_code", "country_name", "places", *_TOTAL_COLUMNS
    )


def top_growth_places(
    messages: DataFrame, countries: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` locations per known country, ranked by the daily change in their latest report."""
    latest = newest_reports(messages, ["velocity_confirmed", "confirmed"]).dropna(
        subset="velocity_confirmed"
    )
    ranked = top_per_key(
        latest,
        COUNTRY_KEY,
        [F.desc("velocity_confirmed"), F.asc("location")],
        top_n,
        "growth_rank",
    )
    enriched = with_country_name(ranked, countries, how="inner")
    return enriched.select(
        "country_code",
        "growth_rank",
        "country_name",
        "location",
        "velocity_confirmed",
        "confirmed",
    )


def unmatched_country_codes(messages: DataFrame, countries: DataFrame) -> DataFrame:
    """List country codes missing from the lookup, with usage counts and a suggestion if the normalized code matches."""
    known_codes = countries.select(
        "country_code", F.col("country_code").alias("suggested_code")
    )
    reports = CASE_REPORTS.parse(messages, LOCATION_KEY, keep=["msg_time"]).dropna(
        subset="country_code"
    )
    location_stats = reports.groupBy(*LOCATION_KEY).agg(
        F.count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    code_stats = location_stats.groupBy("country_code").agg(
        F.sum("messages").alias("messages"),
        F.count("location").alias("locations"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    unmatched = code_stats.join(known_codes, "country_code", "left_anti").withColumn(
        "tidied", F.lower(F.trim("country_code"))
    )
    return enrich(
        unmatched, known_codes.withColumnRenamed("country_code", "tidied"), ["tidied"]
    ).drop("tidied")


def geocode_backlog(messages: DataFrame, *geocodes: DataFrame) -> DataFrame:
    """List valid reported coordinates found in none of the ``geocodes`` lookups, which store coordinates as strings."""
    reports = CASE_REPORTS.parse(
        messages, COORDINATE_COLUMNS, keep=["msg_time"]
    ).filter(is_valid_position())
    backlog = reports.groupBy(*COORDINATE_COLUMNS).agg(
        F.count("*").alias("reports"), F.min("msg_time").alias("first_seen")
    )
    for lookup in geocodes:
        backlog = backlog.join(
            with_numeric_coordinates(lookup.select(*COORDINATE_COLUMNS)).distinct(),
            list(COORDINATE_COLUMNS),
            "left_anti",
        )
    return backlog


def reconcile_deliveries(
    archived: DataFrame, published: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count the records delivered to the archive, the enriched topic and the keyed table, per country code."""
    archive_rows = archived.select("country_code", F.lit(1).alias("archived"))
    topic_rows = published.select(
        "country_code",
        F.lit(1).alias("published"),
        F.col("country_name").alias("named"),
    )
    table_rows = stored.select("country_code", F.lit(1).alias("stored"), "confirmed")
    deliveries = archive_rows.unionByName(topic_rows, allowMissingColumns=True)
    deliveries = deliveries.unionByName(table_rows, allowMissingColumns=True)
    counts = [
        F.count(name).alias(name)
        for name in ("archived", "published", "named", "stored")
    ]
    return deliveries.groupBy("country_code").agg(
        *counts, F.sum("confirmed").alias("stored_confirmed")
    )


def _message_days(messages: DataFrame) -> Column:
    """Return the distinct message dates as one array. Its size is bounded by the date range, not the data volume."""
    return (
        messages.select(utc_day("msg_time").alias("day"))
        .distinct()
        .agg(F.collect_list("day"))
        .scalar()
    )


def _is_effective_on(day: Column) -> Column:
    return (day >= F.col("day")) & (F.isnull("next_day") | (day < F.col("next_day")))
