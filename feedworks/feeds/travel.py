"""Travel notices: advisories per location, delivered as one JSON document per file."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedworks.operators.history import build_version_history
from feedworks.operators.ranking import latest_per_key
from feedworks.operators.records import as_schema, parse_records
from feedworks.operators.stamps import with_load_time
from feedworks.sources.files import FILE_ORDER, Files, with_file_order

# If ``data`` is a nested object, it is kept as a JSON string.
TRAVEL_SCHEMA = "location string, data string"

NOTICE_KEY = ("location", "modified_at")
VERSION_KEY = ("location", "version_no")


def travel_notices(
    files: Files, schema: StructType | str = TRAVEL_SCHEMA, now: datetime | None = None
) -> DataFrame:
    """Read notices and add a load timestamp. A malformed file produces one row of nulls for traceability."""
    return with_load_time(
        parse_records(files.documents(), as_schema(schema), keep_unreadable=True), now
    )


def read_dated_notices(files: Files) -> DataFrame:
    """Return the last notice in file order for each location and file modification time, with its ``object_key``."""
    notices = (
        with_file_order(travel_notices(files))
        .select("location", "data", *FILE_ORDER)
        .dropna(subset="location")
    )
    return latest_per_key(notices, NOTICE_KEY, FILE_ORDER).select(
        *NOTICE_KEY, "object_key", "data"
    )


def build_notice_history(notices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from stored, dated notices. A version is valid from first seen until it changes."""
    return build_version_history(notices, ["location"], "modified_at", "data")
