"""Jobs that maintain windowed aggregates in keyed tables.

No watermark is used, so messages are counted regardless of partition lag. Each batch updates only the affected windows.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.feeds.cases import (
    CASE_REPORTS,
    COUNTRY_KEY,
    has_valid_event_time,
    with_country_name,
)
from feedworks.feeds.posts import extract_post_texts, tags
from feedworks.functions.times import DAY, period_number, utc_day
from feedworks.operators.ranking import top_per_key
from feedworks.sources.topics import Brokers, open_topic
from feedworks.streaming.memory import DEFAULT_STATE_TRIGGER
from feedworks.streaming.runner import Trigger
from feedworks.streaming.windows import maintain_running_totals
from feedworks.tables import FolderTable, Table, open_table

HOURLY_COUNT_KEY = ("window_start", "country_code")
THROUGHPUT_KEY = ("feed", "window_start")
RANKING_KEY = ("post_date", "tag_rank")


def windowed_case_counts(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    lookup_table: Table,
    target_table: Table,
    checkpoint: str,
    *,
    lateness: timedelta = DAY,
    trigger: Trigger = DEFAULT_STATE_TRIGGER,
) -> StreamingQuery:
    """Count case reports per country in hourly event-time windows.

    A report is counted if it arrives at most ``lateness`` after its event time. Lateness is measured against the
    report's own arrival time rather than stream progress, so results don't depend on micro-batch boundaries.
    """
    countries = open_table(spark, lookup_table, COUNTRY_KEY)
    table = open_table(spark, target_table, HOURLY_COUNT_KEY, null_keys=True)

    def write_counts(hourly_counts: DataFrame) -> None:
        enriched = with_country_name(hourly_counts, countries.read())
        table.write(
            enriched.select(
                *HOURLY_COUNT_KEY, "country_name", "reports", "max_velocity"
            )
        )

    messages = open_topic(spark, brokers, topic).stream(checkpoint)
    reports = CASE_REPORTS.parse(
        messages,
        ["country_code", "velocity_confirmed", "eventTimeLong"],
        keep=["msg_time"],
    )
    windowed = reports.filter(has_valid_event_time(oldest=lateness)).select(
        F.window(F.timestamp_millis("eventTimeLong"), "1 hour")["start"].alias(
            "window_start"
        ),
        "country_code",
        F.lit(1).alias("reports"),
        F.col("velocity_confirmed").alias("max_velocity"),
    )
    day = period_number("window_start", DAY)
    aggregations = {"reports": F.sum, "max_velocity": F.max}
    return maintain_running_totals(
        windowed, HOURLY_COUNT_KEY, day, aggregations, write_counts, checkpoint, trigger
    )


def topic_throughput(
    spark: SparkSession,
    topics: Mapping[str, str],
    brokers: Brokers,
    target_table: Table,
    checkpoint: str,
    *,
    trigger: Trigger = DEFAULT_STATE_TRIGGER,
) -> StreamingQuery:
    """Count messages, bytes and empty payloads in one-hour windows that slide every 15 minutes.

    ``topics`` maps each feed name, reported in the ``feed`` column, to its topic.
    """
    table = open_table(spark, target_table, THROUGHPUT_KEY)

    def read_payload_sizes(feed: str) -> DataFrame:
        messages = open_topic(spark, brokers, topics[feed]).stream(checkpoint)
        size = F.coalesce(F.octet_length("msg_value"), F.lit(0))
        return messages.select(
            F.lit(feed).alias("feed"), "msg_time", size.alias("value_bytes")
        )

    windowed = reduce(DataFrame.unionByName, map(read_payload_sizes, topics)).select(
        "feed",
        F.window("msg_time", "1 hour", "15 minutes")["start"].alias("window_start"),
        F.lit(1).alias("messages"),
        "value_bytes",
        (F.col("value_bytes") == 0).cast("int").alias("empty_values"),
    )
    day = period_number("window_start", DAY)
    aggregations = dict.fromkeys(["messages", "value_bytes", "empty_values"], F.sum)
    return maintain_running_totals(
        windowed, THROUGHPUT_KEY, day, aggregations, table.write, checkpoint, trigger
    )


def trending_post_tags(
    spark: SparkSession,
    topic: str,
    brokers: Brokers,
    ranking_folder: str,
    checkpoint: str,
    *,
    size: int = 10,
    trigger: Trigger = DEFAULT_STATE_TRIGGER,
) -> StreamingQuery:
    """Maintain a daily ranking of the most used tags. Each post is counted once per tag."""
    ranking = FolderTable(spark, ranking_folder, RANKING_KEY)

    def update_ranking(updated_counts: DataFrame) -> None:
        # Counts only increase, so a day's new top tags must come from its previous top tags or the updated tags.
        if ranking.version():
            previous_top_tags = ranking.read().join(
                updated_counts.select("post_date").distinct(), "post_date", "left_semi"
            )
            candidates = updated_counts.unionByName(previous_top_tags.drop("tag_rank"))
            updated_counts = candidates.groupBy("post_date", "tag").agg(
                F.max("posts").alias("posts")
            )
        top_tags = top_per_key(
            updated_counts,
            ["post_date"],
            [F.desc("posts"), F.asc("tag")],
            size,
            "tag_rank",
        )
        ranking.write(top_tags.select(*RANKING_KEY, "tag", "posts"))

    posts = extract_post_texts(open_topic(spark, brokers, topic).stream(checkpoint))
    post_tags = posts.select(
        utc_day("msg_time").alias("post_date"), F.explode(tags("text")).alias("tag")
    )
    post_tags = post_tags.withColumn("posts", F.lit(1))
    day = F.unix_date("post_date")
    return maintain_running_totals(
        post_tags,
        ["post_date", "tag"],
        day,
        {"posts": F.sum},
        update_ranking,
        checkpoint,
        trigger,
    )
