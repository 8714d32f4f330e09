"""Regional reports: daily metrics per region, delivered as string fields in CSV files and JSON messages."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedworks.feeds.json_feed import JsonFeed
from feedworks.functions.text import (
    decimal_number,
    empty_as_null,
    month_day_year,
    whole_number,
)
from feedworks.operators.messages import ARRIVAL_ORDER
from feedworks.sources.files import FILE_ORDER, Files, with_file_order

# The sample defines the field names and order. Its values are placeholders.
REGIONAL_REPORTS = JsonFeed(
    """{"ID": "1001", "Updated": "01/31/2024", "Confirmed": "120", "ConfirmedChange": "7",
        "Deaths": "3", "DeathsChange": "1", "Recovered": "40", "RecoveredChange": "2",
        "Latitude": "12.5", "Longitude": "-45.25", "ISO2": "XA", "ISO3": "XAA",
        "Country_Region": "Examplia", "AdminRegion1": "North", "AdminRegion2": "Eastwick"}"""
)

# The CSV files have the same fields in the same order.
FIELDS = tuple(json.loads(REGIONAL_REPORTS.sample))
CSV_SCHEMA = StructType([StructField(name, StringType()) for name in FIELDS])

REPORT_KEY = ("ID",)

# Version ordering. File rows have null arrival columns and nulls sort lowest, so messages always override files.
PRECEDENCE = (*ARRIVAL_ORDER, *FILE_ORDER)

# Maps each typed output column to its source field and parser.
_TYPED_COLUMNS = {
    "report_id": ("ID", whole_number),
    "report_date": ("Updated", month_day_year),
    "confirmed": ("Confirmed", whole_number),
    "confirmed_change": ("ConfirmedChange", whole_number),
    "deaths": ("Deaths", whole_number),
    "deaths_change": ("DeathsChange", whole_number),
    "recovered": ("Recovered", whole_number),
    "recovered_change": ("RecoveredChange", whole_number),
    "latitude": ("Latitude", decimal_number),
    "longitude": ("Longitude", decimal_number),
}
_STRING_COLUMNS = {
    "iso2": "ISO2",
    "iso3": "ISO3",
    "country_region": "Country_Region",
    "admin_region1": "AdminRegion1",
    "admin_region2": "AdminRegion2",
}


def regional_reports(files: Files) -> DataFrame:
    """Read CSV files with a header row. Header names are ignored and columns are mapped by position."""
    return files.csv(CSV_SCHEMA, header=True)


def read_file_versions(files: Files, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Read ``fields`` and the file-order columns, dropping reports without an ID."""
    return (
        with_file_order(regional_reports(files))
        .select(*fields, *FILE_ORDER)
        .dropna(subset="ID")
    )


def parse_topic_versions(
    messages: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return ``fields`` and the arrival-order columns of messages with an ID. Empty strings become null, as in CSV."""
    reports = REGIONAL_REPORTS.parse(messages, fields, keep=ARRIVAL_ORDER)
    return reports.select(
        *[empty_as_null(F.col(name)).alias(name) for name in fields], *ARRIVAL_ORDER
    ).dropna(subset="ID")


def typed(reports: DataFrame) -> DataFrame:
    """Cast report fields to numeric and date types. Failed casts become null and are counted in ``bad_fields``.

    The ``raw`` struct preserves the original strings for rows with at least one failed cast.
    """
    raw = F.col("raw")
    typed_df = reports.select(F.struct(*FIELDS).alias("raw")).select(
        *[
            parse(raw[field]).alias(name)
            for name, (field, parse) in _TYPED_COLUMNS.items()
        ],
        *[raw[field].alias(name) for name, field in _STRING_COLUMNS.items()],
        raw,
    )
    failures = [
        (raw[field].isNotNull() & F.isnull(name)).cast("int")
        for name, (field, _) in _TYPED_COLUMNS.items()
    ]
    return typed_df.withColumn("bad_fields", sum(failures)).withColumn(
        "raw", F.when(F.col("bad_fields") > 0, raw)
    )
