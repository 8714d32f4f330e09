"""The message envelope shared by all topics, with helpers to decode messages and format rows for publishing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.functions.payloads import JSON_TIME_OPTIONS, encode_payload
from feedworks.functions.text import decode_utf8

ENVELOPE_SCHEMA = "msg_offset bigint, msg_partition bigint, topic string, msg_time timestamp, msg_key binary, msg_value binary"

# The unique key of a message within its topic, and the sort key that defines arrival order.
MESSAGE_ID = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", *MESSAGE_ID)


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the envelope columns in ``keep``, followed by ``key`` and ``value`` decoded as UTF-8."""
    return messages.select(
        *keep,
        decode_utf8("msg_key").alias("key"),
        decode_utf8("msg_value").alias("value")
    )


def filter_by_marker(messages: DataFrame, marker: str) -> DataFrame:
    """Keep the messages whose raw payload contains ``marker``, which is far cheaper than parsing them."""
    return messages.filter(F.col("msg_value").cast("string").contains(marker))


def offset_block(size: int) -> Column:
    """Return a block key that is non-decreasing in ``MESSAGE_ID`` and covers at most ``size`` messages of a topic."""
    return F.struct(
        "msg_partition",
        F.call_function("div", F.col("msg_offset"), F.lit(size)).alias("block"),
    )


def has_arrival_columns(df: DataFrame) -> bool:
    return set(ARRIVAL_ORDER) <= set(df.columns)


def with_null_arrival(df: DataFrame) -> DataFrame:
    """Add null arrival columns to rows that were not read from a topic, so they sort before all messages."""
    envelope = StructType.fromDDL(ENVELOPE_SCHEMA)
    return df.withColumns(
        {name: F.lit(None).cast(envelope[name].dataType) for name in ARRIVAL_ORDER}
    )


def as_messages(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Format rows for publishing. Arrival columns are kept, if present, to preserve message order."""
    columns = [value.cast("binary").alias("value")]
    if key is not None:
        columns.insert(0, key.cast("binary").alias("key"))
    return df.select(*(ARRIVAL_ORDER if has_arrival_columns(df) else ()), *columns)


def as_json_messages(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Serialise rows for publishing as JSON objects, with no message key."""
    return as_messages(df, encode_payload(fields))


def from_json_messages(
    messages: DataFrame, schema: StructType | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Deserialise messages from :func:`as_json_messages` into their fields, followed by the columns in ``keep``."""
    record = F.from_json(F.col("msg_value").cast("string"), schema, JSON_TIME_OPTIONS)
    return messages.withColumn("record", record).select("record.*", *keep)
