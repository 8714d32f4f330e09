"""Analyses of the regional reports from the file and topic sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.feeds.regional import FIELDS, PRECEDENCE, REPORT_KEY
from feedworks.functions.payloads import differing_fields
from feedworks.functions.text import month_day_year, whole_number
from feedworks.operators.messages import ARRIVAL_ORDER
from feedworks.operators.ranking import latest_per_key
from feedworks.sources.files import FILE_ORDER

# The fields each analysis needs, for column pruning: deduplication carries every input field through.
AREA_FIELDS = ("ID", "Updated", "Country_Region", "AdminRegion1", "AdminRegion2")
ROLLUP_FIELDS = (*AREA_FIELDS, "ConfirmedChange", "DeathsChange")
COMPARISON_FIELDS = (*AREA_FIELDS, "Confirmed")


def current_reports(file_versions: DataFrame, topic_versions: DataFrame) -> DataFrame:
    """Return the current version of each report: its latest message, falling back to its last row in the files."""
    versions = file_versions.unionByName(topic_versions, allowMissingColumns=True)
    return latest_per_key(versions, REPORT_KEY, PRECEDENCE).drop(*PRECEDENCE)


def reconcile_sources(file_versions: DataFrame, topic_versions: DataFrame) -> DataFrame:
    """Compare each report's latest file version with its latest topic version, field by field as strings."""

    def select_latest(
        versions: DataFrame, order_by: tuple[str, ...], alias: str
    ) -> DataFrame:
        return latest_per_key(versions, REPORT_KEY, order_by).select(
            "ID", F.struct(*FIELDS).alias(alias)
        )

    file_row = F.col("filed")
    topic_row = F.col("sent")
    joined = select_latest(file_versions, FILE_ORDER, "filed").join(
        select_latest(topic_versions, ARRIVAL_ORDER, "sent"), "ID", "full"
    )
    status = (
        F.when(topic_row.isNull(), "file_only")
        .when(file_row.isNull(), "topic_only")
        .when(file_row == topic_row, "same")
    )
    differences = F.when(
        file_row != topic_row, differing_fields(file_row, topic_row, FIELDS)
    )
    return joined.select(
        "ID",
        status.otherwise("different").alias("status"),
        differences.alias("differing_fields"),
    )


def weekly_rollup(reports: DataFrame) -> DataFrame:
    """Roll up weekly new cases and deaths from province reports to province, country and world level.

    District-level and country-level reports are excluded to avoid double counting.
    """
    report_date = month_day_year("Updated")
    province_reports = reports.filter(F.isnull("AdminRegion2")).select(
        F.date_sub(report_date, F.weekday(report_date)).alias("week_start"),
        F.col("Country_Region").alias("country"),
        F.col("AdminRegion1").alias("province"),
        whole_number("ConfirmedChange").alias("new_confirmed"),
        whole_number("DeathsChange").alias("new_deaths"),
    )
    grouping_sets = [
        ["week_start", "country", "province"],
        ["week_start", "country"],
        ["week_start"],
    ]
    totals = (
        province_reports.dropna(subset=grouping_sets[0])
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.count("*").alias("reports"),
            F.sum("new_confirmed").alias("new_confirmed"),
            F.sum("new_deaths").alias("new_deaths"),
        )
    )
    area_level = (
        F.when(F.isnull("country"), "world")
        .when(F.isnull("province"), "country")
        .otherwise("province")
    )
    return totals.select(
        "week_start", area_level.alias("area_level"), *totals.columns[1:]
    )


def compare_with_daily_counts(reports: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Compare the daily and regional feeds' confirmed totals per province and day, with the difference as ``gap``."""
    group_keys = ("country", "province", "report_date")
    daily = daily_values.filter(F.col("count_type") == "Confirmed").select(
        *group_keys, F.col("type_count").alias("daily_confirmed")
    )
    regional = reports.filter(F.isnull("AdminRegion2")).select(
        F.col("Country_Region").alias("country"),
        F.col("AdminRegion1").alias("province"),
        month_day_year("Updated").alias("report_date"),
        whole_number("Confirmed").alias("regional_confirmed"),
    )
    totals = daily.dropna(subset="daily_confirmed").unionByName(
        regional.dropna(subset=["country", "report_date", "regional_confirmed"]),
        allowMissingColumns=True,
    )
    comparison = totals.groupBy(*group_keys).agg(
        F.max("daily_confirmed").alias("daily_confirmed"),
        F.max("regional_confirmed").alias("regional_confirmed"),
    )
    return comparison.withColumn(
        "gap", F.try_subtract("daily_confirmed", "regional_confirmed")
    )


def missing_days(reports: DataFrame) -> DataFrame:
    """Find date gaps between consecutive reports for the same country, province or district."""
    region_keys = ("country", "province", "district")
    report_days = reports.select(
        F.col("Country_Region").alias("country"),
        F.col("AdminRegion1").alias("province"),
        F.col("AdminRegion2").alias("district"),
        month_day_year("Updated").alias("day"),
    )
    previous_day = F.lag("day").over(Window.partitionBy(*region_keys).orderBy("day"))
    gaps = (
        report_days.dropna(subset=["country", "day"])
        .distinct()
        .select(
            *region_keys,
            F.date_add(previous_day, 1).alias("first_missing"),
            F.date_sub("day", 1).alias("last_missing"),
            (F.datediff("day", previous_day) - 1).alias("missing_days"),
        )
    )
    return gaps.filter("missing_days > 0")
