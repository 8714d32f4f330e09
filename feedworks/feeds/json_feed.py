"""Parsing for topics whose messages are JSON objects with a common schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.operators.records import (
    parse_object,
    schema_from_sample,
    quote_decimals_in_string_fields,
)


@dataclass(frozen=True)
class JsonFeed:
    """A feed whose schema (field names, types and order) is inferred from one sample message.

    ``renames`` maps source field names to output column names.
    """

    sample: str
    renames: Mapping[str, str] = field(default_factory=dict)

    def with_sample(self, sample: str | None) -> "JsonFeed":
        """Return a copy of the feed that uses ``sample``, or this feed if ``sample`` is None."""
        return self if sample is None else replace(self, sample=sample)

    def schema(self, spark: SparkSession) -> StructType:
        return schema_from_sample(spark, self.sample)

    def parse(
        self,
        messages: DataFrame,
        fields: Sequence[str] | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per message: the envelope columns in ``keep``, followed by ``fields`` (all by default).

        Specifying ``fields`` lets the parser skip the rest. Malformed messages produce null fields.
        """
        schema = self.schema(messages.sparkSession)
        if fields is not None:
            schema = StructType([schema[name] for name in dict.fromkeys(fields)])
        # The JSON parser already replaces invalid UTF-8, so no separate validation pass is needed.
        payload = quote_decimals_in_string_fields(
            F.col("msg_value").cast("string"), schema
        )
        return parse_object(messages, payload, schema, keep).withColumnsRenamed(
            dict(self.renames)
        )
