"""Finding out which fields and types JSON feeds really have."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.feeds.json_feed import JsonFeed
from feedworks.functions.text import as_text
from feedworks.functions.times import utc_day
from feedworks.operators.profiling import field_kinds
from feedworks.operators.records import as_json_array, evaluated_once
from feedworks.sources.files import Files

# The JSON kinds, apart from null, that a column of each type takes as they are meant.
_FITTING_KINDS = {
    "string": ("string",),
    "long": ("integer",),
    "double": ("integer", "float"),
    "boolean": ("boolean",),
    "struct": ("object",),
    "array": ("array",),
}

# The type to declare for a field whose values are all of these kinds. Any other mix needs a string.
_TYPE_OF_KINDS = {
    "integer": "bigint",
    "float": "double",
    "float,integer": "double",
    "boolean": "boolean",
    "object": "struct",
    "array": "array",
}


def inferred_fields(files: Files) -> DataFrame:
    """Give each top-level field of JSON lines files its ``data_type``, and count the records where it is ``filled``."""
    as_objects = F.try_variant_get(
        F.try_parse_json(as_json_array(F.col("text"))),
        "$",
        "array<map<string,variant>>",
    )
    lines = files.lines().select(evaluated_once(as_objects).alias("records"))
    readable = lines.filter(F.forall("records", F.isnotnull))
    kinds = field_kinds(readable.select(F.explode("records").alias("record")), by=[])

    is_value = F.col("json_kind") != "null"
    fields = kinds.groupBy("field_name").agg(
        F.array_join(
            F.sort_array(F.collect_set(F.when(is_value, F.col("json_kind")))), ","
        ).alias("kinds"),
        F.sum(F.when(is_value, F.col("records")).otherwise(0)).alias("filled"),
    )
    types = F.create_map(
        *[F.lit(text) for pair in _TYPE_OF_KINDS.items() for text in pair]
    )
    data_type = F.coalesce(F.try_element_at(types, F.col("kinds")), F.lit("string"))
    return fields.select("field_name", data_type.alias("data_type"), "filled")


def schema_drift(messages: DataFrame, feed: JsonFeed) -> DataFrame:
    """Count per arrival day the kinds of value that each field has, and check them against the feed's schema.

    A status of ``unknown`` or ``wrong_type`` marks values that the feed's parser loses or changes without a word.
    """
    record = F.try_variant_get(
        F.try_parse_json(as_text("msg_value")), "$", "map<string,variant>"
    )
    records = messages.select(
        utc_day("msg_time").alias("arrival_date"),
        evaluated_once(record).alias("record"),
    )
    status = F.lit("unknown")
    for field in feed.schema(messages.sparkSession):
        fits = F.col("json_kind").isin(
            "null", *_FITTING_KINDS.get(field.dataType.typeName(), ())
        )
        judged = F.when(fits, "expected").otherwise("wrong_type")
        status = F.when(F.col("field_name") == field.name, judged).otherwise(status)
    return field_kinds(records, by=["arrival_date"]).select(
        "arrival_date",
        "field_name",
        "json_kind",
        status.alias("status"),
        F.col("records").alias("messages"),
    )
