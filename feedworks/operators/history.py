"""Slowly changing dimension (SCD Type 2) history and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.running import RunningAggregate, with_running_aggregates
from feedworks.scratch import pin


def build_version_history(
    observations: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse consecutive observations of the same value into versions. Expects at most one row per key and time.

    Returns the keys, a 1-based ``version_no``, the value, ``valid_from`` and ``valid_to``, which is null for the
    current version. Comparison is null-safe, and reverting to an earlier value starts a new version.
    """
    observed = observations.select(
        *keys, F.col(time_col).alias("valid_from"), value_col
    )
    lagged = with_running_aggregates(
        observed,
        keys,
        ["valid_from"],
        previous=RunningAggregate(F.max, F.struct("valid_from", value_col)),
    )
    previous = F.col("previous")
    changes = pin(
        lagged.filter(
            previous.isNull() | ~previous[value_col].eqNullSafe(F.col(value_col))
        ).drop("previous")
    )
    versions = with_running_aggregates(
        changes,
        keys,
        ["valid_from"],
        earlier_versions=RunningAggregate(F.sum, F.lit(1)),
        valid_to=RunningAggregate(F.min, F.col("valid_from"), over_later_rows=True),
    )
    version_no = (F.coalesce("earlier_versions", F.lit(0)) + 1).cast("int")
    return versions.select(
        *keys, version_no.alias("version_no"), value_col, "valid_from", "valid_to"
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the version with the latest ``valid_from`` at or before each row's ``time_col`` as the struct ``output_col``.

    Rows and versions are unioned and sorted by time, which avoids joining each row to every version of its key. The
    result is null for a null key or time.
    """
    attributes = [
        name for name in versions.columns if name not in (*keys, "valid_from")
    ]
    changes = versions.dropna(subset=[*keys, "valid_from"]).select(
        *keys,
        F.col("valid_from").alias(time_col),
        F.struct("valid_from", *attributes).alias("_version"),
        F.lit(False).alias("_is_row"),
    )
    timeline = pin(
        df.withColumn("_is_row", F.lit(True)).unionByName(
            changes, allowMissingColumns=True
        )
    )
    matched = with_running_aggregates(
        timeline,
        keys,
        [time_col, "_is_row"],
        **{output_col: RunningAggregate(F.max, F.col("_version"))},
    )
    return matched.filter("_is_row").select(*df.columns, output_col)
