"""Stateful streaming jobs that compare each message with earlier messages for the same location or card.

Messages are processed in arrival order across all partitions, regardless of micro-batch boundaries.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.feeds.cards import card_payments, is_flagged
from feedworks.feeds.cases import (
    CASE_REPORTS,
    RECENCY_ORDER,
    LOCATION_KEY,
    credible_reports,
    has_location_key,
)
from feedworks.functions.text import non_empty
from feedworks.functions.times import DAY, add_duration
from feedworks.operators.messages import ARRIVAL_ORDER, MESSAGE_ID, as_json_messages
from feedworks.sinks.archives import BatchArchive
from feedworks.sources.offsets import EARLIEST, StartingOffsets
from feedworks.sources.topics import Brokers, open_topic
from feedworks.streaming.memory import DEFAULT_STATE_TRIGGER, RunningMaxState
from feedworks.streaming.ordering import OrderedTopic
from feedworks.streaming.runner import Trigger
from feedworks.streaming.silences import track_inactivity
from feedworks.tables import Table, open_table

INACTIVITY_ALERT_KEY = (*LOCATION_KEY, "silent_since")


def divert_late_case_reports(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    target: str,
    checkpoint: str,
    *,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = DEFAULT_STATE_TRIGGER,
) -> StreamingQuery:
    """Archive out-of-order reports with their lag behind the latest event time seen for the location.

    These reports would overwrite newer data if upserted in arrival order.
    """
    archive = BatchArchive(spark, target, checkpoint)
    parse = partial(credible_reports, mark_as="credible")
    source = OrderedTopic(
        open_topic(spark, brokers, topic),
        checkpoint,
        starting_offsets,
        parse,
        marked_by="credible",
    )
    event_time_state = RunningMaxState(source, LOCATION_KEY, F.col("eventTimeLong"))

    def archive_late_reports(batch_df: DataFrame, batch_id: int) -> None:
        with event_time_state.added_to(batch_df, "newest_event") as reports:
            lag_ms = (F.col("newest_event") - F.col("eventTimeLong")).alias("behind_ms")
            archive.append(
                reports.select(*MESSAGE_ID, *LOCATION_KEY, lag_ms).filter(
                    "behind_ms > 0"
                ),
                batch_id,
            )

    return event_time_state.start(archive_late_reports, trigger)


def case_count_drop_alerts(
    spark: SparkSession,
    source_topic: str,
    target_topic: str,
    brokers: Brokers,
    checkpoint: str,
    *,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = DEFAULT_STATE_TRIGGER,
) -> StreamingQuery:
    """Publish an alert whenever a location's cumulative confirmed case count decreases. Late reports are ignored."""

    def parse_reports_with_counts(messages: DataFrame) -> DataFrame:
        return credible_reports(messages, ["confirmed"]).dropna(subset="confirmed")

    publish = open_topic(spark, brokers, target_topic).publisher(checkpoint)
    source = OrderedTopic(
        open_topic(spark, brokers, source_topic),
        checkpoint,
        starting_offsets,
        parse_reports_with_counts,
    )
    latest_count_state = RunningMaxState(
        source, LOCATION_KEY, F.struct(*RECENCY_ORDER, "confirmed")
    )

    def publish_drop_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with latest_count_state.added_to(batch_df, "current") as reports:
            in_order_df = reports.filter(
                F.col("eventTimeLong") >= F.col("current.eventTimeLong")
            )
            with_previous_df = in_order_df.withColumn(
                "previous_confirmed", F.col("current.confirmed")
            )
            alerts = with_previous_df.filter("confirmed < previous_confirmed")
            publish(
                as_json_messages(
                    alerts,
                    [*MESSAGE_ID, *LOCATION_KEY, "previous_confirmed", "confirmed"],
                ),
                batch_id,
            )

    return latest_count_state.start(publish_drop_alerts, trigger)


def silent_place_alerts(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    alert_table: Table,
    checkpoint: str,
    *,
    patience: timedelta = 3 * DAY,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = DEFAULT_STATE_TRIGGER,
) -> StreamingQuery:
    """Open an alert when a location's inactivity exceeds the ``patience`` timeout, and close it on the next report."""

    def parse_activity_events(messages: DataFrame) -> DataFrame:
        return CASE_REPORTS.parse(messages, LOCATION_KEY, keep=["msg_time"]).filter(
            has_location_key()
        )

    source = OrderedTopic(
        open_topic(spark, brokers, topic),
        checkpoint,
        starting_offsets,
        parse_activity_events,
    )
    return track_inactivity(
        source,
        LOCATION_KEY,
        patience,
        open_table(spark, alert_table, INACTIVITY_ALERT_KEY),
        trigger,
    )


def flagged_card_followups(
    spark: SparkSession,
    source_topic: str,
    target_topic: str,
    brokers: Brokers,
    checkpoint: str,
    *,
    within: timedelta = DAY,
    starting_offsets: StartingOffsets = EARLIEST,
    trigger: Trigger = DEFAULT_STATE_TRIGGER,
) -> StreamingQuery:
    """Publish every payment made in the ``within`` time window after a fraud-flagged payment on the same card."""

    def parse_card_events(messages: DataFrame) -> DataFrame:
        flag_time = F.when(is_flagged(), F.col("msg_time")).alias("flag_time")
        return (
            card_payments(messages)
            .filter(non_empty("cc_num"))
            .select(*ARRIVAL_ORDER, "cc_num", flag_time)
        )

    publish = open_topic(spark, brokers, target_topic).publisher(checkpoint)
    source = OrderedTopic(
        open_topic(spark, brokers, source_topic),
        checkpoint,
        starting_offsets,
        parse_card_events,
    )
    flag_time_state = RunningMaxState(
        source, ["cc_num"], F.col("flag_time"), forget_after=within
    )

    def publish_followups(batch_df: DataFrame, batch_id: int) -> None:
        with flag_time_state.added_to(batch_df, "flagged_at") as payments:
            followups = payments.filter(
                F.col("msg_time").between(
                    F.col("flagged_at"), add_duration("flagged_at", within)
                )
            )
            publish(
                as_json_messages(followups, [*MESSAGE_ID, "cc_num", "flagged_at"]),
                batch_id,
            )

    return flag_time_state.start(publish_followups, trigger)
