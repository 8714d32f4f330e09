"""Plans that run the alerting streams and return their alerts."""

from pyspark.sql import DataFrame, SparkSession

from feedworks.jobs import alerts
from feedworks.operators.messages import from_json_messages
from feedworks.plans.sandbox import Sandbox
from feedworks.streaming.runner import drain

_TARGET_TOPIC = "alerts"
_MESSAGE_ID_SCHEMA = "msg_partition bigint, msg_offset bigint"


def late_case_reports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Archive out-of-order reports, which arrive after a newer report for the same place."""
    sandbox = Sandbox(spark, snapshot)
    topic = sandbox.source("case_messages")
    drain(
        alerts.divert_late_case_reports,
        spark,
        topic,
        sandbox.brokers,
        sandbox.path("late"),
        sandbox.checkpoint,
    )
    return sandbox.archived("late")


def case_count_drop_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Emit an alert whenever a place's cumulative confirmed case count decreases."""
    sandbox = Sandbox(spark, snapshot)
    drain(
        alerts.case_count_drop_alerts,
        spark,
        sandbox.source("case_messages"),
        _TARGET_TOPIC,
        sandbox.brokers,
        sandbox.checkpoint,
    )
    schema = f"{_MESSAGE_ID_SCHEMA}, location string, country_code string, previous_confirmed bigint, confirmed bigint"
    return from_json_messages(sandbox.published(_TARGET_TOPIC), schema)


def silent_place_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Detect places that stop reporting for more than three days, and when they resume."""
    sandbox = Sandbox(spark, snapshot)
    topic = sandbox.source("case_messages")
    drain(
        alerts.silent_place_alerts,
        spark,
        topic,
        sandbox.brokers,
        sandbox.path("silences"),
        sandbox.checkpoint,
    )
    return sandbox.keyed_table("silences", alerts.INACTIVITY_ALERT_KEY).read()


def flagged_card_followups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish every payment made within a day after a payment on the same card was flagged as fraud."""
    sandbox = Sandbox(spark, snapshot)
    drain(
        alerts.flagged_card_followups,
        spark,
        sandbox.source("card_messages"),
        _TARGET_TOPIC,
        sandbox.brokers,
        sandbox.checkpoint,
    )
    return from_json_messages(
        sandbox.published(_TARGET_TOPIC),
        f"{_MESSAGE_ID_SCHEMA}, cc_num string, flagged_at timestamp",
    )
