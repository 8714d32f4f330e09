"""Reports that join the outbreak feeds to each employee's home location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.feeds.cases import COORDINATE_COLUMNS, newest_reports
from feedworks.operators.history import join_as_of
from feedworks.operators.lookup import enrich
from feedworks.operators.proximity import find_nearest_sites


def employee_nearest_cases(
    employees: DataFrame, case_messages: DataFrame, radius_km: float
) -> DataFrame:
    """Return the current case count at each employee's nearest location within the radius, or nulls if there is none.

    Distance ties are broken by the latest report, then by the smallest country code and location.
    """
    site = F.struct(
        (-F.col("eventTimeLong")).alias("age"), "country_code", "location", "confirmed"
    )
    sites = newest_reports(case_messages, [*COORDINATE_COLUMNS, "confirmed"]).select(
        *COORDINATE_COLUMNS, site.alias("site")
    )
    nearest = find_nearest_sites(employees, "employee_id", sites, radius_km)
    joined = employees.select("employee_id").join(nearest, "employee_id", "left")
    return joined.select(
        "employee_id",
        "site.location",
        "site.country_code",
        "site.confirmed",
        "distance_km",
    )


def employee_travel_notices(
    employees: DataFrame, notice_history: DataFrame
) -> DataFrame:
    """Return the current travel notice for each employee's city, and the one in effect when their record was updated.

    ``notice_history`` holds the stored versions of each notice.
    """
    city_notices = notice_history.withColumnRenamed("location", "city")
    current_notices = city_notices.filter(F.isnull("valid_to")).select(
        "city",
        F.col("data").alias("notice_now"),
        F.col("valid_from").alias("notice_since"),
    )
    enriched = enrich(
        employees.select("employee_id", "city", "updated_at"), current_notices, ["city"]
    )
    joined = join_as_of(
        enriched,
        city_notices.select("city", "valid_from", "data"),
        ["city"],
        "updated_at",
        "in_force",
    )
    notice_at_update = F.col("in_force.data").alias("notice_then")
    return joined.select(
        "employee_id", "city", notice_at_update, "notice_now", "notice_since"
    )
