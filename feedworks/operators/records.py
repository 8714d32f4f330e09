"""Parse JSON strings into typed columns, for both batch and streaming DataFrames."""

import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedworks.functions.payloads import starts_with_bracket
from feedworks.functions.text import named

_CORRUPT_RECORD_COLUMN = "_flawed_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Regexes for a JSON string, and for an object or array nested up to eight levels deep.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NESTED_JSON_PATTERN = reduce(
    lambda inner, _: rf'[\[{{](?:{_JSON_STRING_PATTERN}|{inner}|[^"\[\]{{}}]++)*+[\]}}]',
    range(8),
    "(?!)",
)


def schema_from_sample(spark: SparkSession, sample: str) -> StructType:
    """Infer a record schema from a sample JSON object or array of objects, preserving field order."""
    parsed = json.loads(sample)
    records = parsed if isinstance(parsed, list) else [parsed]
    if not records or not all(isinstance(record, dict) for record in records):
        raise ValueError("a sample must be a JSON object or an array of objects")
    json_array = json.dumps(records)
    inferred = (
        spark.range(0)
        .select(F.from_json(F.lit(json_array), F.schema_of_json(json_array)))
        .schema[0]
        .dataType
    )
    names = dict.fromkeys(name for record in records for name in record)
    return StructType([inferred.elementType[name] for name in names])


def infer_schema(df: DataFrame) -> str:
    """Infer the merged schema of all parseable records in column ``text``, in a single pass on the executors.

    Returns a string like ``OBJECT<a: BIGINT, b: VOID, c: VARIANT>``, where ``b`` is all null and ``c`` has mixed types.
    """
    records = F.try_variant_get(
        F.try_parse_json(as_json_array(F.col("text"))), "$", "array<variant>"
    )
    values = df.select(F.explode_outer(records).alias("record"))
    objects = values.filter(
        F.try_variant_get("record", "$", "map<string,variant>").isNotNull()
    )
    return objects.agg(F.schema_of_variant_agg("record")).first()[0]


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters reuse its result instead of recomputing it."""
    return F.explode(F.array(expr))


def parse_object(
    df: DataFrame, text: Column, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse one JSON object per row, returning the columns in ``keep`` followed by the columns of ``schema``.

    No rows are dropped. A missing field or type mismatch nulls only that field. If the text is not a single
    well-formed object, all fields are null.
    """
    parse_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = df.select(
        *keep, F.inline(F.array(F.from_json(text, parse_schema, _STRICT_JSON_OPTIONS)))
    )
    # Spark returns partial results after type errors, but also after some syntax errors. Revalidate only corrupt records.
    is_well_formed = (
        F.col(_CORRUPT_RECORD_COLUMN).isNull()
        | F.try_parse_json(_CORRUPT_RECORD_COLUMN).isNotNull()
    )
    return parsed.select(
        *keep,
        *[F.when(is_well_formed, named(name)).alias(name) for name in schema.names],
    )


def quote_decimals_in_string_fields(text: Column, schema: StructType) -> Column:
    """Quote decimal literals in the JSON fields that ``schema`` declares as strings.

    The parser would otherwise read them as doubles and reformat them, turning ``-0.0001`` into ``-1.0E-4``. The regex
    skips strings and nested values, so only top-level fields are affected.
    """
    names = "|".join(
        re.escape(field.name)
        for field in schema
        if isinstance(field.dataType, StringType)
    )
    if not names:
        return text
    field = rf'"(?:{names})"\s*+:\s*+'
    decimal = r"-?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)"
    skipped = rf'(?:(?!{field}{decimal})(?:{_JSON_STRING_PATTERN}|:\s*+{_NESTED_JSON_PATTERN}|[^"]))*+'
    quoted = F.regexp_replace(text, rf"\G({skipped}{field})({decimal})", '$1"$2"')
    # Run the cheapest check first to short-circuit on messages whose numbers are all quoted already.
    return F.when(
        text.rlike(rf":\s*+{decimal}") & text.rlike(field + decimal), quoted
    ).otherwise(text)


def parse_records(
    df: DataFrame, schema: StructType, keep_unreadable: bool
) -> DataFrame:
    """Parse column ``text`` into one row per record. Malformed input is dropped, or yields one row of nulls if kept."""
    parsed = parse_record_lists(df, schema)
    records = (
        F.coalesce("records", F.array(F.lit(None).cast(schema)))
        if keep_unreadable
        else F.col("records")
    )
    return parsed.select(*parsed.drop("records").columns, F.inline(records))


def parse_record_lists(df: DataFrame, schema: StructType) -> DataFrame:
    """Replace column ``text``, a JSON object or an array of objects, with the parsed array ``records``.

    Any other input is treated as malformed, and the whole array is null.
    """
    keep = df.drop("text").columns
    df = df.withColumn("text", quote_decimals_in_string_fields(F.col("text"), schema))
    wrapped = F.concat(F.lit('{"records":'), as_json_array(F.col("text")), F.lit("}"))
    parsed = parse_object(
        df, wrapped, StructType([StructField("records", ArrayType(schema))]), keep
    )
    return parsed.withColumn(
        "records", F.when(F.forall("records", F.isnotnull), F.col("records"))
    )


def as_json_array(text: Column) -> Column:
    """Wrap a single JSON object in an array and pass arrays through. Returns null if the text starts like neither."""
    return F.when(starts_with_bracket(text, "["), text).when(
        starts_with_bracket(text, "{"), F.concat(F.lit("["), text, F.lit("]"))
    )
