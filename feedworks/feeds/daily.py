"""Daily counts: cumulative totals per province, day and count type, delivered as JSON Lines files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedworks.functions.times import epoch_day
from feedworks.operators.records import as_schema, parse_records
from feedworks.sources.files import ORIGIN_COLUMNS, Files

# Source schema, using the publisher's field names. The first six fields form a time series data point.
_VALUE_SCHEMA = "Country string, Province string, Date bigint, Type string, Count bigint, Difference double"
DAILY_SCHEMA = f"{_VALUE_SCHEMA}, Source string, `Country Latest` bigint, Latitude double, Longitude double"

# Rename fields that are SQL keywords or contain a space.
_RENAMES = {
    "Date": "epoch_date",
    "Count": "type_count",
    "Country Latest": "Country_Latest",
}

# A null province denotes a country-level series.
SERIES_KEY = ("country", "province", "count_type")
SERIES_DAY_KEY = (*SERIES_KEY, "report_date")


def daily_counts(files: Files, schema: StructType | str = DAILY_SCHEMA) -> DataFrame:
    """Read records that have a country, skipping malformed lines. ``schema`` may use source or renamed field names."""
    source_names = {column: field for field, column in _RENAMES.items()}
    fields = [
        StructField(source_names.get(field.name, field.name), field.dataType)
        for field in as_schema(schema)
    ]
    records = parse_records(files.lines(), StructType(fields), keep_unreadable=False)
    return records.filter(F.col("Country").isNotNull()).withColumnsRenamed(_RENAMES)


def read_series_values(files: Files) -> DataFrame:
    """Read records with a series key and a valid report date, including their lineage columns."""
    series_df = daily_counts(files, _VALUE_SCHEMA).select(
        F.col("Country").alias("country"),
        F.col("Province").alias("province"),
        F.col("Type").alias("count_type"),
        epoch_day(F.col("epoch_date")).alias("report_date"),
        "type_count",
        F.col("Difference").alias("difference"),
        *ORIGIN_COLUMNS,
    )
    return series_df.dropna(subset=["count_type", "report_date"])
