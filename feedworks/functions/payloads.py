"""Serialize, validate and fingerprint message payloads."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import named

# Spark's default format would truncate timestamps to milliseconds.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Maps Spark variant type names to JSON types.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "BIGINT": "integer",
    "DECIMAL": "float",
    "DOUBLE": "float",
    "OBJECT": "object",
    "ARRAY": "array",
}


def encode_payload(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` to a JSON object in the given order, omitting nulls."""
    return F.to_json(
        F.struct(*map(named, columns)),
        {"ignoreNullFields": "true", **JSON_TIME_OPTIONS},
    )


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the JSON text starts with ``bracket``, ignoring leading whitespace."""
    return text.rlike(r"\A[ \t\r\n]*" + re.escape(bracket))


def is_json_object(text: Column) -> Column:
    """Check whether the text is a single well-formed JSON object. Never returns null."""
    return F.when(
        starts_with_bracket(text, "{"), F.try_parse_json(text).isNotNull()
    ).otherwise(False)


def json_kind(variant_type: Column) -> Column:
    """Map a ``schema_of_variant`` result to a JSON type. An ``integer`` is 64-bit with no decimal point or exponent."""
    type_expr = F.lit(None)
    for spark_type, json_type in _JSON_TYPES.items():
        type_expr = F.when(variant_type.startswith(spark_type), json_type).otherwise(
            type_expr
        )
    return type_expr


def fingerprint(*columns: Column | str) -> Column:
    """Return the SHA-256 hash of binary columns, length-prefixed so that null and empty values hash differently."""
    lengths = F.concat_ws(
        ",",
        *[F.coalesce(F.octet_length(column), F.lit(-1)) for column in columns],
        F.lit("")
    )
    coalesced_cols = [F.coalesce(column, F.lit(b"")) for column in columns]
    return F.unhex(F.sha2(F.concat(lengths.cast("binary"), *coalesced_cols), 256))


def differing_fields(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return F.concat_ws(
        ",",
        *[F.when(~left[name].eqNullSafe(right[name]), name) for name in field_names]
    )
