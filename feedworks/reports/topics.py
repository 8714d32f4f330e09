"""Topic health metrics. Reports that cover multiple topics expect a ``feed`` column on the messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.feeds.cases import CASE_REPORTS
from feedworks.functions.text import decode_utf8
from feedworks.functions.times import utc_day
from feedworks.operators.running import RunningAggregate, with_running_aggregates
from feedworks.scratch import pin

# Offsets are aggregated in blocks of 2 ** 8.
_BLOCK_BITS = 8

# A KLL sketch of this size has a rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384
_LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between the messages of each topic partition.

    Offsets are unique within a partition, so a count shows whether a block of offsets is contiguous. Contiguous blocks
    are reduced to their first and last offsets before any shuffle, and only the rest are checked message by message.
    """
    partition_keys = ("feed", "msg_partition")
    offset = F.col("msg_offset")
    block_keys = (*partition_keys, "block")
    offsets = messages.select(
        *partition_keys,
        offset,
        "msg_time",
        F.shiftright(offset, _BLOCK_BITS).alias("block"),
    )
    blocks = pin(
        offsets.groupBy(*block_keys).agg(
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            F.min_by("msg_time", offset).alias("msg_time"),
            (F.count("*") == F.max(offset) - F.min(offset) + 1).alias("unbroken"),
        )
    )
    sparse_offsets = offsets.join(
        pin(blocks.filter("NOT unbroken").select(*block_keys)),
        list(block_keys),
        "left_semi",
    )
    ranges = blocks.filter("unbroken").select(
        *partition_keys, "first", "last", "msg_time"
    )
    ranges = ranges.unionByName(
        sparse_offsets.select(
            *partition_keys, offset.alias("first"), offset.alias("last"), "msg_time"
        )
    )

    gaps = with_running_aggregates(
        pin(ranges),
        partition_keys,
        ["first"],
        previous=RunningAggregate(F.max, F.col("last")),
    ).select(
        *partition_keys,
        (F.col("previous") + 1).alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - F.col("previous") - 1).alias("missing"),
        F.col("msg_time").alias("resumed_at"),
    )
    return gaps.filter("missing > 0")


def hot_keys(messages: DataFrame, min_percent: int) -> DataFrame:
    """Find keys that account for at least ``min_percent`` of their topic's keyed messages. The counts are exact."""
    keyed = messages.dropna(subset="msg_key")
    key_counts = keyed.groupBy("feed", "msg_key").agg(F.count("*").alias("messages"))
    totals = key_counts.groupBy("feed").agg(F.sum("messages").alias("total"))
    feed_total = totals.agg(
        F.map_from_entries(F.collect_list(F.struct("feed", "total")))
    ).scalar()[F.col("feed")]
    key_stats = key_counts.select(
        "feed",
        decode_utf8("msg_key").alias("hot_key"),
        "messages",
        feed_total.alias("keyed_messages"),
    )
    return key_stats.filter(
        F.col("messages") * 100 >= F.col("keyed_messages") * min_percent
    )


def partition_balance(messages: DataFrame) -> DataFrame:
    """Measure skew across non-empty partitions. A ``load_factor`` of 2 is twice the topic's average message count."""
    value_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0))
    partition_stats = messages.groupBy("feed", "msg_partition").agg(
        F.count("*").alias("messages"),
        F.sum(value_bytes).alias("value_bytes"),
        F.max("msg_time").alias("last_message"),
    )
    return partition_stats.withColumn(
        "load_factor",
        F.col("messages") / F.avg("messages").over(Window.partitionBy("feed")),
    )


def lag_quantiles(case_messages: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 lag between event time and arrival time, per arrival date.

    The sketch stores integers, so every estimate is an observed lag, even for extreme outliers.
    """
    reports = CASE_REPORTS.parse(
        case_messages, ["eventTimeLong"], keep=["msg_time"]
    ).filter("eventTimeLong >= 0")
    lag_ms = F.try_subtract(F.unix_millis("msg_time"), "eventTimeLong")
    daily_sketches = reports.groupBy(utc_day("msg_time").alias("arrival_date")).agg(
        F.count("*").alias("reports"),
        F.kll_sketch_agg_bigint(lag_ms, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
        for name, q in _LAG_QUANTILES.items()
    ]
    return daily_sketches.select("arrival_date", "reports", *quantiles)
