"""Skew-aware joins against lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import named
from feedworks.operators.sizing import fits_broadcast
from feedworks.operators.skew import SALT_COUNT, find_skewed_keys, with_salt_count

_SALT_COLUMN = "_salt"


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` using the join keys ``on`` and the optional join condition ``where``.

    Null keys never match. The lookup is broadcast if it is within the session's broadcast threshold. Size statistics
    are exact only for stored tables, so materialise a derived lookup with ``pin`` first. A larger lookup uses a shuffle
    join: one pass over ``df`` detects skewed keys, which are salted across several tasks, and only their lookup rows
    are replicated. Streaming DataFrames can't be counted, so they rely on Spark's adaptive skew handling.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    if fits_broadcast(lookup):
        return _join(df, F.broadcast(lookup), on, how, where)
    # Skewed keys are identified by hash, so the key types must match for both sides to hash the same.
    key_types_match = all(
        dict(df.dtypes)[key] == dict(lookup.dtypes)[key] for key in on
    )
    skewed_keys = (
        find_skewed_keys(df, on) if key_types_match and not df.isStreaming else None
    )
    if skewed_keys is None:
        return _join(df, lookup, on, how, where)
    salted = with_salt_count(df, on, skewed_keys).withColumn(
        _SALT_COLUMN, F.spark_partition_id() % F.col(SALT_COUNT)
    )
    replicated = with_salt_count(lookup, on, skewed_keys).withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT) - 1))
    )
    return _join(
        salted.drop(SALT_COUNT),
        replicated.drop(SALT_COUNT),
        [*on, _SALT_COLUMN],
        how,
        where,
    ).drop(_SALT_COLUMN)


def _join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, where: Column | None
) -> DataFrame:
    lookup_keys = {key: f"_lookup_key_{index}" for index, key in enumerate(on)}
    conditions = [
        named(key) == F.col(lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    return df.join(lookup.withColumnsRenamed(lookup_keys), conditions, how).drop(
        *lookup_keys.values()
    )
