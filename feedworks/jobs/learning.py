"""Jobs that train models on the feeds, persist them and run inference."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks import storage
from feedworks.feeds.cards import card_payments, fraud_label
from feedworks.feeds.daily import SERIES_DAY_KEY
from feedworks.functions.times import timestamp_literal
from feedworks.models import forecast, fraud, volumes
from feedworks.operators.messages import MESSAGE_ID, as_json_messages
from feedworks.sources.topics import Brokers, open_topic, read_topics
from feedworks.streaming.runner import Trigger
from feedworks.tables import Table, open_table

FORECAST_KEY = ("country", "province", "forecast_date")
VOLUME_KEY = ("feed", "hour_of_day")


def train_card_fraud(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    until: datetime,
    model_folder: str,
) -> None:
    """Train a fraud model on flagged and unflagged payments received before ``until`` and save it to a new folder."""
    messages = (
        open_topic(spark, brokers, topic)
        .contents()
        .filter(F.col("msg_time") < timestamp_literal(until))
    )
    storage.commit_folder(
        spark, model_folder, fraud.train_fraud_model(card_payments(messages)).save
    )


def score_card_fraud(
    spark: SparkSession,
    source_topic: str,
    target_topic: str,
    brokers: Brokers,
    since: datetime,
    model_folder: str,
    checkpoint: str,
    *,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish a fraud score for each payment received at or after ``since``, with its label for later evaluation."""
    messages = (
        open_topic(spark, brokers, source_topic)
        .stream(checkpoint)
        .filter(F.col("msg_time") >= timestamp_literal(since))
    )
    scored_payments = fraud.with_fraud_score(
        card_payments(messages), PipelineModel.load(model_folder)
    )
    score_messages = as_json_messages(
        scored_payments.withColumn("label", fraud_label()),
        [*MESSAGE_ID, "label", "score"],
    )
    return open_topic(spark, brokers, target_topic).publish(
        score_messages, checkpoint, trigger
    )


def forecast_daily_counts(
    spark: SparkSession,
    count_table: Table,
    last_day: date,
    forecast_table: Table,
    *,
    horizon: int = 7,
) -> None:
    """Forecast each province's confirmed total for the days after ``last_day``, training only on data up to that day.

    Where the observed total is already available, it is stored with the forecast as ``actual``.
    """
    counts = open_table(spark, count_table, SERIES_DAY_KEY).read()
    confirmed = counts.filter(F.col("count_type") == "Confirmed")
    forecasts = forecast.with_actuals(
        forecast.forecast_totals(confirmed, last_day, horizon), confirmed
    )
    open_table(spark, forecast_table, FORECAST_KEY, null_keys=True).write(forecasts)


def learn_topic_volumes(
    spark: SparkSession,
    topics: Mapping[str, str],
    brokers: Brokers,
    until: datetime,
    volume_table: Table,
) -> None:
    """Compute and store each topic's baseline volume per hour of day from the messages before ``until``."""
    messages = read_topics(spark, brokers, topics).filter(
        F.col("msg_time") < timestamp_literal(until)
    )
    baselines = volumes.learn_volumes(
        volumes.hourly_counts(messages), list(topics), until
    )
    open_table(spark, volume_table, VOLUME_KEY).write(baselines)


def flag_volume_anomalies(
    spark: SparkSession,
    topics: Mapping[str, str],
    brokers: Brokers,
    start: datetime,
    end: datetime,
    volume_table: Table,
) -> DataFrame:
    """Compare each topic's hourly volume from ``start`` up to ``end`` with its baseline to flag outages and spikes."""
    messages = read_topics(spark, brokers, topics)
    counts = volumes.hourly_counts(
        messages.filter(
            F.col("msg_time").between(timestamp_literal(start), timestamp_literal(end))
        )
    )
    return volumes.compare_hourly_volumes(
        counts, open_table(spark, volume_table, VOLUME_KEY).read(), start, end
    )
