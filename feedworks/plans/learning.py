"""Plans that train a model on the earlier part of a snapshot and apply it to the later part."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedworks.feeds.daily import SERIES_DAY_KEY
from feedworks.jobs import learning
from feedworks.operators.messages import from_json_messages
from feedworks.plans.sandbox import DAILY_BUCKET, Sandbox
from feedworks.reports.daily import current_values
from feedworks.sources.files import PackedFiles
from feedworks.streaming.runner import drain


def score_card_fraud(
    spark: SparkSession, snapshot: str, cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Train a fraud model on the payments before ``cutoff``, and publish a score for each later payment."""
    sandbox = Sandbox(spark, snapshot)
    topic = sandbox.source("card_messages")
    model_path = sandbox.path("model")
    learning.train_card_fraud(spark, topic, sandbox.brokers, cutoff, model_path)
    drain(
        learning.score_card_fraud,
        spark,
        topic,
        "scores",
        sandbox.brokers,
        cutoff,
        model_path,
        sandbox.checkpoint,
    )
    schema = "msg_partition bigint, msg_offset bigint, label int, score double"
    return from_json_messages(sandbox.published("scores"), schema)


def forecast_daily_counts(
    spark: SparkSession, snapshot: str, last_day: date = date(2024, 4, 6)
) -> DataFrame:
    """Forecast each province's confirmed total for the week after ``last_day``, alongside the actual values."""
    sandbox = Sandbox(spark, snapshot)
    counts_table = sandbox.keyed_table("counts", SERIES_DAY_KEY, null_keys=True)
    counts_table.write(current_values(PackedFiles(sandbox.landed_files(DAILY_BUCKET))))
    learning.forecast_daily_counts(
        spark, counts_table, last_day, sandbox.path("forecasts")
    )
    return sandbox.keyed_table("forecasts", learning.FORECAST_KEY).read()


def flag_volume_anomalies(
    spark: SparkSession,
    snapshot: str,
    cutoff: datetime = datetime(2024, 4, 1),
    end: datetime = datetime(2024, 4, 15),
) -> DataFrame:
    """Compute each topic's baseline hourly volume before ``cutoff``, and flag later hours that deviate from it."""
    sandbox = Sandbox(spark, snapshot)
    learning.learn_topic_volumes(
        spark, sandbox.all_topics(), sandbox.brokers, cutoff, sandbox.path("volumes")
    )
    return learning.flag_volume_anomalies(
        spark,
        sandbox.all_topics(),
        sandbox.brokers,
        cutoff,
        end,
        sandbox.path("volumes"),
    )
