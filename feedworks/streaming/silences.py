"""Detect when a key becomes inactive and when its activity resumes.

The state for each key is its activity spans, and the gaps between them are periods of inactivity. Spans can be merged
in any order, so even a late message still counts: it shortens or retracts the alert that covers its timestamp.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.functions.times import period_number, add_duration
from feedworks.scratch import pin
from feedworks.streaming.memory import foreach_batch_once, open_state_table
from feedworks.streaming.ordering import OrderedTopic
from feedworks.streaming.runner import Trigger
from feedworks.tables import KeyedTable


def track_inactivity(
    source: OrderedTopic,
    keys: Sequence[str],
    timeout: timedelta,
    alerts: KeyedTable,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that maintains a row in ``alerts`` for each gap in a key's activity longer than ``timeout``.

    An alert has the key columns, ``silent_since`` and ``resumed_at``. It is raised with a null ``resumed_at`` as soon
    as the topic's watermark passes the timeout. Each batch evaluates only its own keys and those that just timed out.
    In a store that doesn't support deletes, a retracted alert remains as a zero-length gap.
    """
    state_table = open_state_table(alerts.spark, source.checkpoint, keys)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with source.release(batch, batch_id) as messages:
            update_alerts_and_state(messages, batch_id)

    def update_alerts_and_state(messages: DataFrame, batch_id: int) -> None:
        spans_df = _aggregate_activity_spans(messages, keys, timeout)
        previous_watermark = source.clock(batch_id - 1)
        watermark = source.clock(batch_id)
        if not batch_id:
            activity_df = pin(_merged(spans_df, keys, timeout))
            alerts.write(_find_inactivity_gaps(activity_df, keys, timeout, watermark))
        else:
            spans_df = pin(spans_df)
            just_timed_out = F.col("last_seen").between(
                add_duration(previous_watermark, -timeout),
                add_duration(watermark, -timeout),
            )
            affected_keys_df = spans_df.select(*keys).unionByName(
                state_table.versions().filter(just_timed_out).select(*keys)
            )
            state_df = pin(state_table.read(matching=affected_keys_df))
            activity_df = pin(
                _merged(
                    spans_df.unionByName(state_df.select(*keys, F.inline("spans"))),
                    keys,
                    timeout,
                )
            )
            _reconcile_alerts(
                alerts,
                _find_inactivity_gaps(state_df, keys, timeout, previous_watermark),
                _find_inactivity_gaps(activity_df, keys, timeout, watermark),
            )
        state_table.write(activity_df)

    return foreach_batch_once(
        source.stream, state_table, process_batch, source.checkpoint, trigger
    )


def _aggregate_activity_spans(
    messages: DataFrame, keys: Sequence[str], timeout: timedelta
) -> DataFrame:
    """Return the first and last message time per key and period. A period is too short to hide an inactivity gap."""
    by_period = messages.groupBy(
        *keys, period_number("msg_time", timeout).alias("period")
    )
    return by_period.agg(
        F.min("msg_time").alias("first_seen"), F.max("msg_time").alias("last_seen")
    ).drop("period")


def _merged(spans_df: DataFrame, keys: Sequence[str], timeout: timedelta) -> DataFrame:
    """Return each key's ``last_seen`` and sorted ``spans``, merging spans that are at most ``timeout`` apart."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        merged_span = last_span.withField(
            "last_seen", F.greatest(last_span["last_seen"], span["last_seen"])
        )
        can_merge = span["first_seen"] <= add_duration(last_span["last_seen"], timeout)
        all_but_last = F.slice(acc, 1, F.size(acc) - 1)
        return F.when(
            can_merge, F.concat(all_but_last, F.array(merged_span))
        ).otherwise(F.concat(acc, F.array(span)))

    sorted_spans = F.sort_array(F.collect_list(F.struct("first_seen", "last_seen")))
    empty_spans = F.array().cast(
        "array<struct<first_seen: timestamp, last_seen: timestamp>>"
    )
    by_key = spans_df.groupBy(*keys)
    return by_key.agg(
        F.max("last_seen").alias("last_seen"),
        F.aggregate(sorted_spans, empty_spans, merge_span).alias("spans"),
    )


def _find_inactivity_gaps(
    activity_df: DataFrame, keys: Sequence[str], timeout: timedelta, watermark: Column
) -> DataFrame:
    spans_df = activity_df.select(
        *keys, "spans", F.posexplode("spans").alias("number", "span")
    )
    resumed_at = F.get("spans", F.col("number") + 1)["first_seen"].alias("resumed_at")
    gaps_df = spans_df.select(
        *keys, F.col("span.last_seen").alias("silent_since"), resumed_at
    )
    return gaps_df.filter(
        F.coalesce("resumed_at", watermark) > add_duration("silent_since", timeout)
    )


def _reconcile_alerts(
    alerts: KeyedTable, previous_df: DataFrame, current_df: DataFrame
) -> None:
    """Upsert new and changed alerts, and retract those that are no longer valid."""
    joined_df = current_df.withColumn("is_due", F.lit(True)).join(
        previous_df.select(*alerts.keys, F.struct("resumed_at").alias("was")),
        list(alerts.keys),
        "full",
    )
    is_retracted = F.isnull("is_due")
    changes_df = pin(
        joined_df.filter(
            is_retracted | ~F.struct("resumed_at").eqNullSafe(F.col("was"))
        )
    )
    resumed_at = F.when(is_retracted, F.col("silent_since")).otherwise(
        F.col("resumed_at")
    )
    alerts.write(
        changes_df.withColumn("resumed_at", resumed_at).select(*current_df.columns)
    )
    if not changes_df.filter(is_retracted).isEmpty():
        alerts.discard(changes_df.filter(is_retracted))
