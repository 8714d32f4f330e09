"""A time-bounded stream-stream left join whose output is complete whenever it stops, however late the data arrives.

Spark's built-in stream-stream join drops rows behind the watermark, withholds unmatched rows until the watermark
advances, and sends all rows of a key to one task. Here both sides are stored in hourly buckets, and each micro-batch is
joined on key and period against only the hours it can affect. An unmatched request is written without a reply, and that
row is superseded if a reply arrives later.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks import storage
from feedworks.functions.times import HOUR, period_number, add_duration
from feedworks.operators.lookup import enrich
from feedworks.operators.messages import ARRIVAL_ORDER, MESSAGE_ID
from feedworks.scratch import pin
from feedworks.sinks.archives import BatchArchive, read_archive
from feedworks.streaming.memory import open_state_table
from feedworks.streaming.runner import Trigger, foreach_batch

_PAIRS = "pairs"
_SUPERSEDES = "answers_earlier_batch"


def pair_streams(
    requests: DataFrame,
    replies: DataFrame,
    join_keys: Sequence[str],
    max_delay: timedelta,
    folder: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that joins each request on ``join_keys`` to the replies arriving up to ``max_delay`` after it.

    Both streams must have the arrival columns, ``join_keys``, and a ``request`` or ``reply`` struct of the fields to
    write after the request's partition and offset. A pair is written as soon as both sides have arrived.
    """
    spark = requests.sparkSession
    archive = BatchArchive(spark, storage.join(folder, _PAIRS), checkpoint)
    hour_column = period_number("msg_time", HOUR)
    state_table = open_state_table(
        spark,
        checkpoint,
        ["is_request", *ARRIVAL_ORDER],
        bucket=2 * hour_column + F.col("is_request").cast("int"),
    )
    hour_deltas = range(math.ceil(max_delay / HOUR) + 1)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.version() == batch_id:
            state_table.write(batch.withColumn("batch_id", F.lit(batch_id)))
        is_new = F.col("batch_id") == batch_id
        request_hours, reply_hours = set(), set()
        for is_request, hour in (
            state_table.versions()
            .filter(is_new)
            .select("is_request", hour_column)
            .distinct()
            .collect()
        ):
            request_hours.update(
                [hour] if is_request else (hour - delta for delta in hour_deltas)
            )
            reply_hours.update(
                (hour + delta for delta in hour_deltas) if is_request else [hour]
            )
        stored_requests = state_table.versions(
            {2 * hour + 1 for hour in request_hours}
        ).withColumn("is_new", is_new)
        stored_replies = state_table.versions(
            {2 * hour for hour in reply_hours}
        ).withColumn("reply_is_new", is_new)
        joined_df = _join_replies(
            stored_requests, stored_replies, join_keys, max_delay
        ).filter(F.col("is_new") | F.col("reply_is_new"))
        supersedes = (~F.col("is_new")).alias(_SUPERSEDES)
        archive.append(
            joined_df.select(*MESSAGE_ID, "request.*", "reply.*", supersedes), batch_id
        )

    messages = requests.select(
        F.lit(True).alias("is_request"), *ARRIVAL_ORDER, *join_keys, "request"
    ).unionByName(
        replies.select(
            F.lit(False).alias("is_request"), *ARRIVAL_ORDER, *join_keys, "reply"
        ),
        allowMissingColumns=True,
    )
    return foreach_batch(messages, process_batch, checkpoint, trigger)


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read all matched pairs, plus the requests that are still unmatched."""
    pairs_df = read_archive(spark, storage.join(folder, _PAIRS))
    late_matches_df = pin(
        pairs_df.filter(_SUPERSEDES).select(F.struct(*MESSAGE_ID).alias("answered"))
    )
    is_superseded = (F.struct(*MESSAGE_ID) == F.col("answered")) & F.isnull(
        "reply_offset"
    )
    return pairs_df.join(late_matches_df, is_superseded, "left_anti").drop(_SUPERSEDES)


def _join_replies(
    requests: DataFrame,
    replies: DataFrame,
    join_keys: Sequence[str],
    max_delay: timedelta,
) -> DataFrame:
    """Left-join requests to replies. Each reply is a candidate for requests in its own period and the previous one."""
    period = period_number("msg_time", max_delay)
    reply_id = F.col("msg_partition").alias("reply_partition"), F.col(
        "msg_offset"
    ).alias("reply_offset")
    candidates_df = replies.select(
        *join_keys,
        F.explode(F.array(period, period - 1)).alias("period"),
        F.col("msg_time").alias("reply_time"),
        "reply_is_new",
        F.struct(*reply_id, "reply.*").alias("reply"),
    )
    is_in_window = F.col("reply_time").between(
        F.col("msg_time"), add_duration("msg_time", max_delay)
    )
    return enrich(
        requests.drop("reply").withColumn("period", period),
        candidates_df,
        [*join_keys, "period"],
        where=is_in_window,
    )
