"""Data profiling for feeds: completeness, field types and cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.payloads import json_kind
from feedworks.functions.text import named


def count_populated_fields(df: DataFrame) -> DataFrame:
    """Return each column's ``field_name``, total row count (``records``) and non-null count (``filled``)."""
    counts = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("records"),
            F.count(named(name)).alias("filled"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def count_field_types(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``records`` per top-level ``field_name`` and ``json_kind``, grouped by the columns in ``by``.

    The input column ``record`` maps field names to variants.
    """
    fields = records.select(*by, F.explode("record"))
    # A nested type's name includes all its members, so keep only the outer type before grouping.
    type_name = F.substring_index(F.schema_of_variant("value"), "<", 1)
    by_type = fields.groupBy(
        *by, F.col("key").alias("field_name"), type_name.alias("type_name")
    ).count()
    by_kind = by_type.groupBy(
        *by, "field_name", json_kind(F.col("type_name")).alias("json_kind")
    )
    return by_kind.agg(F.sum("count").alias("records"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the total ``row_count``, ``null_count`` and exact ``distinct_values`` count for each ``column_name``."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(named(name).isNull()).alias("null_count"),
            F.count_distinct(named(name)).alias("distinct_values"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
