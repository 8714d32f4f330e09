"""Change detection between an incoming batch and its target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.payloads import differing_fields
from feedworks.functions.text import named


def build_change_log(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the change log for upserting ``source``, which has one row per key, into ``target``.

    Returns the keys, ``change_type`` (``insert``, ``update`` or ``unchanged``), ``changed_columns`` for updates, any
    source-only columns, and the structs ``old`` and ``new``.
    """
    value_columns = [
        name for name in source.columns if name in target.columns and name not in keys
    ]
    extra_columns = [
        named(name) for name in source.columns if name not in target.columns
    ]
    key_columns = list(map(named, keys))
    values = F.struct(*map(named, value_columns))
    joined = source.select(*key_columns, *extra_columns, values.alias("new")).join(
        target.select(*key_columns, values.alias("old")), list(keys), "left"
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(old == new, "unchanged").otherwise("update")
    )
    changed_columns = F.when(
        change_type == "update", differing_fields(old, new, value_columns)
    )
    return joined.select(
        *key_columns,
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        *extra_columns,
        old,
        new
    )
