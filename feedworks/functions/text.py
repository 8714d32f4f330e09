"""Decode strings and parse numbers and dates. Invalid values become null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_NUMBER = r"\A\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"
_MONTH_DAY_YEAR = r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})\z"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def decode_utf8(column: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(_to_column(column).cast("string"))


def non_empty(text: Column | str) -> Column:
    """Check that a string or binary value is neither null nor empty."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def whole_number(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign as a bigint, ignoring surrounding whitespace."""
    return _null_unless_matches(text, _WHOLE_NUMBER).try_cast("bigint")


def decimal_number(text: Column | str) -> Column:
    """Parse a number with an optional fractional part as a double. Scientific notation and ``NaN`` become null."""
    return _null_unless_matches(text, _DECIMAL_NUMBER).try_cast("double")


def month_day_year(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``MM/dd/yyyy`` format."""
    return F.regexp_replace(
        _null_unless_matches(text, _MONTH_DAY_YEAR), _MONTH_DAY_YEAR, "$3-$1-$2"
    ).try_cast("date")


def split_fields(text: Column | str, separator: str) -> Column:
    """Split delimited text, preserving empty fields. Quoting is not supported."""
    return F.split(text, re.escape(separator), -1)


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    return F.when(_to_column(text).rlike(pattern), _to_column(text))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
