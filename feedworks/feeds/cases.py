"""Case reports: cumulative totals and daily changes per location, delivered as JSON messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from feedworks.feeds.json_feed import JsonFeed
from feedworks.functions.geo import is_valid_position
from feedworks.functions.payloads import is_json_object
from feedworks.functions.text import decode_utf8, non_empty
from feedworks.functions.times import is_within_time_bounds
from feedworks.operators.lookup import enrich
from feedworks.operators.messages import ARRIVAL_ORDER
from feedworks.operators.ranking import latest_per_key
from feedworks.operators.records import parse_record_lists

# The sample defines the field names, types and order. Its values are placeholders.
CASE_REPORTS = JsonFeed(
    """{"location": "Eastwick", "country_code": "xa", "latitude": 12.5, "longitude": -45.25,
        "confirmed": 120, "dead": 3, "recovered": 40,
        "velocity_confirmed": 7, "velocity_dead": 1, "velocity_recovered": 2,
        "updated_date": "2024-01-01 00:00:00.000000+00:00", "eventTimeLong": 1704067200000}"""
)

LOCATION_KEY = ("location", "country_code")
COORDINATE_COLUMNS = ("latitude", "longitude")
COUNTRY_KEY = ("country_code",)

# Input and output fields of case enrichment.
CASE_FIELDS = (*LOCATION_KEY, *COORDINATE_COLUMNS, "confirmed", "dead")
ENRICHED_CASE_FIELDS = (
    *LOCATION_KEY,
    "country_name",
    *COORDINATE_COLUMNS,
    "confirmed",
    "dead",
)

# Corrections share the original report's event time, so arrival order breaks ties.
RECENCY_ORDER = ("eventTimeLong", *ARRIVAL_ORDER)

# How far a valid event time may fall before and after the message's arrival time.
MAX_EVENT_AGE = timedelta(days=30)
CLOCK_SKEW = timedelta(hours=1)


def has_location_key() -> Column:
    return non_empty("location") & non_empty("country_code")


def has_valid_event_time(oldest: timedelta = MAX_EVENT_AGE) -> Column:
    return is_within_time_bounds(
        "eventTimeLong", "msg_time", before=oldest, after=CLOCK_SKEW
    )


def credible_reports(
    messages: DataFrame, fields: Sequence[str] = (), mark_as: str | None = None
) -> DataFrame:
    """Parse reports with a location key and a valid event time, keeping those and the arrival-order columns.

    If ``mark_as`` is set, keep invalid rows too and add a boolean column of that name that is false for them.
    """
    reports = CASE_REPORTS.parse(
        messages, [*LOCATION_KEY, "eventTimeLong", *fields], keep=ARRIVAL_ORDER
    )
    is_valid = has_location_key() & has_valid_event_time()
    return (
        reports.withColumn(mark_as, is_valid) if mark_as else reports.filter(is_valid)
    )


def newest_reports(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the latest valid report for each location."""
    return latest_per_key(
        credible_reports(messages, fields), LOCATION_KEY, RECENCY_ORDER
    )


def with_country_name(
    df: DataFrame, countries: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``country_name`` by joining on an exact ``country_code`` match."""
    return enrich(
        df, countries.select("country_code", "country_name"), COUNTRY_KEY, how
    )


def verdict() -> Column:
    """Return a parsed report's first validation error, or ``ok``. Requires ``msg_value`` and ``msg_time``."""
    counts_valid = F.coalesce(
        (F.col("confirmed") >= 0) & (F.col("dead") >= 0), F.lit(False)
    )
    # A non-null location implies the payload was a JSON object, so few payloads need to be parsed again.
    is_malformed = F.isnull("location") & ~is_json_object(decode_utf8("msg_value"))
    return (
        F.when(~non_empty("msg_value"), "empty")
        .when(is_malformed, "malformed")
        .when(~has_location_key(), "missing_key")
        .when(~counts_valid, "bad_count")
        .when(~is_valid_position(), "bad_position")
        .when(~has_valid_event_time(), "bad_time")
        .otherwise("ok")
    )


def parse_and_repair_reports(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse reports leniently and return those that pass validation, with the ``keep`` columns first.

    Only unambiguous errors are repaired: a report wrapped in a single-element array, quoted numbers, integers
    written with a decimal point, and event times in seconds or microseconds.
    """
    schema = CASE_REPORTS.schema(messages.sparkSession)
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    decoded_df = messages.select(
        *dict.fromkeys([*keep, "msg_time", "msg_value"]),
        decode_utf8("msg_value").alias("text")
    )
    reports = parse_record_lists(decoded_df, string_schema).filter(
        F.array_size("records") == 1
    )
    reports = reports.withColumns(
        {
            field.name: _coerce_field(F.col("records")[0][field.name], field)
            for field in schema
        }
    )

    raw_time = F.col("eventTimeLong")
    candidate_times = [
        raw_time,
        F.try_multiply(raw_time, F.lit(1000)),
        F.call_function("div", raw_time, F.lit(1000)),
    ]
    valid_times = [
        F.when(
            is_within_time_bounds(millis, "msg_time", MAX_EVENT_AGE, CLOCK_SKEW), millis
        )
        for millis in candidate_times
    ]
    repaired_df = reports.withColumn("eventTimeLong", F.coalesce(*valid_times))
    return repaired_df.filter(verdict() == "ok").select(*keep, *schema.names)


def _coerce_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, LongType):
        number = text.try_cast("decimal(38,18)")
        return F.when(number == F.floor(number), number.try_cast("bigint"))
    return text.try_cast("double") if isinstance(field.dataType, DoubleType) else text
