"""Detect skewed keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks import session
from feedworks.functions.text import named

SALT_COUNT = "_ways"
_SLOT = "_slot"

# Skewed keys are tracked by hash slot, which caps the lookup at this many 8-byte rows however many keys are skewed.
# A non-skewed key that collides with a skewed one is salted too, which is harmless.
_SLOTS = 1 << 22


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return a lookup of all skewed keys for :func:`with_salt_count`, or None if no key is skewed.

    This triggers one count job over ``df``, so it should be materialized or cached. Null is treated as a regular key.
    """
    spark = df.sparkSession
    skew_threshold = session.limit(spark, session.SKEWED_KEY_ROWS)
    key_counts = (
        df.groupBy(F.xxhash64(*map(named, keys)).alias("digest"))
        .count()
        .filter(F.col("count") > skew_threshold)
    )
    salt_count = F.least(
        F.ceil(F.max("count") / skew_threshold),
        F.lit(session.shuffle_partitions(spark)),
    ).cast("int")
    skewed_keys = (
        key_counts.groupBy(_slot(F.col("digest")).alias(_SLOT))
        .agg(salt_count.alias(SALT_COUNT))
        .toArrow()
    )
    return spark.createDataFrame(skewed_keys) if skewed_keys.num_rows else None


def with_salt_count(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    """Add the ``SALT_COUNT`` column: the number of tasks to split the row's key across, or 1 if it is not skewed."""
    slotted_df = df.withColumn(_SLOT, _slot(F.xxhash64(*map(named, keys))))
    return (
        slotted_df.join(F.broadcast(skewed_keys), _SLOT, "left")
        .drop(_SLOT)
        .withColumn(SALT_COUNT, F.coalesce(SALT_COUNT, F.lit(1)))
    )


def _slot(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(_SLOTS)).cast("int")
