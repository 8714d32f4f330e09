"""Deduplication and top-N selection per key. Rows are reduced map-side first, so skewed keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from feedworks.functions.text import named


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    Ties resolve to the greatest values of the remaining columns, in order, so the result is independent of input order.
    ``count_as`` names an optional column holding each key's row count before deduplication.
    """
    value_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    sort_columns = [
        name for name in value_columns if _is_orderable(df.schema[name].dataType)
    ]
    record = F.struct(*map(named, value_columns))
    latest = (
        F.max(record)
        if sort_columns == value_columns
        else F.max_by(record, F.struct(*map(named, sort_columns)))
    )
    grouped = df.groupBy(*map(named, keys)).agg(
        latest.alias("_winner"), F.count("*").alias("_rows")
    )
    columns = [
        named(name) if name in keys else F.col("_winner")[name].alias(name)
        for name in df.columns
    ]
    return grouped.select(
        *columns, *([F.col("_rows").alias(count_as)] if count_as else [])
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_as: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in the column ``rank_as``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_as, rank).filter(F.col(rank_as) <= limit)


def preview(df: DataFrame, limit: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``limit`` rows (arbitrary without ``order_by``), each with the total ``row_count`` of ``df``."""
    head = (df.orderBy(*map(named, order_by)) if order_by else df).limit(limit)
    return head.withColumn("row_count", row_count(df).scalar())


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
