"""Reverse geocodes: the city and postal code for a coordinate pair, from geocoder replies and landed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.feeds.cases import COORDINATE_COLUMNS
from feedworks.feeds.json_feed import JsonFeed
from feedworks.functions.text import decimal_number
from feedworks.operators.messages import ARRIVAL_ORDER
from feedworks.operators.records import parse_records
from feedworks.sources.files import Files

# The samples define the field names and order for replies and landed records. Their values are placeholders.
GEOCODER_REPLIES = JsonFeed(
    """{"city": "Eastwick", "countryCode": "XAA", "postalCode": "01234-567", "countryName": "Examplia",
        "lat": "12.50000", "long": "-45.25000"}""",
    renames={"lat": "latitude", "long": "longitude"},
)

REVERSE_GEOCODES = JsonFeed(
    """{"api_timestamp": "1704067200000", "city": "Eastwick", "countryCode": "XAA", "countryName": "Examplia",
        "latitude": "12.50000", "longitude": "-45.25000", "postalCode": "01234-567"}"""
)

# A landed file is treated as geocode data if its object key contains this substring.
JSON_FILE_MARKER = ".json"


def reverse_geocodes(files: Files, sample: str | None = None) -> DataFrame:
    """Read files whose key contains ``.json`` using the sample's schema. Malformed lines produce all-null rows."""
    lines = files.lines().filter(F.col("object_key").contains(JSON_FILE_MARKER))
    return parse_records(
        lines,
        REVERSE_GEOCODES.with_sample(sample).schema(lines.sparkSession),
        keep_unreadable=True,
    )


def with_numeric_coordinates(geocodes: DataFrame) -> DataFrame:
    """Cast string coordinates to doubles so that 12.50 equals 12.5, dropping rows that fail to parse."""
    return geocodes.withColumns(
        {name: decimal_number(name) for name in COORDINATE_COLUMNS}
    ).dropna(subset=list(COORDINATE_COLUMNS))


def parse_geocoder_replies(messages: DataFrame) -> DataFrame:
    """Parse replies with numeric coordinates into arrival-order columns, coordinates, ``city`` and ``postal_code``."""
    replies = GEOCODER_REPLIES.parse(
        messages, ["lat", "long", "city", "postalCode"], keep=ARRIVAL_ORDER
    )
    return with_numeric_coordinates(replies).select(
        *ARRIVAL_ORDER,
        *COORDINATE_COLUMNS,
        "city",
        F.col("postalCode").alias("postal_code")
    )
