"""Jobs that enrich case reports with the city and postal code for their coordinates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.feeds.cases import CASE_REPORTS, COORDINATE_COLUMNS
from feedworks.feeds.geocodes import parse_geocoder_replies
from feedworks.functions.times import HOUR
from feedworks.operators.lookup import enrich
from feedworks.operators.messages import ARRIVAL_ORDER, MESSAGE_ID
from feedworks.operators.sizing import fits_broadcast
from feedworks.scratch import pin
from feedworks.sinks.archives import BatchArchive
from feedworks.sources.offsets import StartingOffsets
from feedworks.sources.topics import Brokers, open_topic
from feedworks.streaming.memory import DEFAULT_STATE_TRIGGER
from feedworks.streaming.pairing import pair_streams
from feedworks.streaming.runner import Trigger, foreach_batch
from feedworks.tables import Table, open_table

_ADDRESS_COLUMNS = ("city", "postal_code")


def build_geocode_lookup(
    spark: SparkSession, geocode_topic: str, brokers: Brokers, lookup_table: Table
) -> None:
    """Write the latest geocoder reply for each coordinate pair to a lookup table keyed by coordinates."""
    lookup = open_table(spark, lookup_table, COORDINATE_COLUMNS)
    replies = parse_geocoder_replies(
        open_topic(spark, brokers, geocode_topic).contents()
    )
    lookup.write(
        lookup.winners(replies, ARRIVAL_ORDER).select(
            *COORDINATE_COLUMNS, *_ADDRESS_COLUMNS
        )
    )


def geocode_cases(
    spark: SparkSession,
    source_topic: str,
    brokers: Brokers,
    starting_offsets: StartingOffsets,
    checkpoint: str,
    lookup_table: Table,
    target: str,
    *,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Left join case reports to the address lookup on exact coordinates and archive the result.

    The lookup grows with the number of locations, so each micro-batch rechecks its size to choose a join strategy.
    """
    lookup = open_table(spark, lookup_table, COORDINATE_COLUMNS)
    archive = BatchArchive(spark, target, checkpoint)

    def append_batch(reports: DataFrame, batch_id: int) -> None:
        addresses = lookup.read()
        if not fits_broadcast(addresses):
            # The join first scans for skewed keys, so materialise the batch to avoid parsing it twice.
            reports = pin(reports)
        archive.append(
            enrich(reports, addresses, COORDINATE_COLUMNS).select(
                *MESSAGE_ID, "location", *_ADDRESS_COLUMNS
            ),
            batch_id,
        )

    messages = open_topic(spark, brokers, source_topic).stream(
        checkpoint, starting_offsets
    )
    parsed = CASE_REPORTS.parse(
        messages, ["location", *COORDINATE_COLUMNS], keep=MESSAGE_ID
    )
    return foreach_batch(parsed, append_batch, checkpoint, trigger)


def join_case_geocode_streams(
    spark: SparkSession,
    case_topic: str,
    geocode_topic: str,
    brokers: Brokers,
    target: str,
    checkpoint: str,
    *,
    within: timedelta = HOUR,
    trigger: Trigger = DEFAULT_STATE_TRIGGER,
) -> StreamingQuery:
    """Join case reports on coordinates to the geocoder replies that follow them ``within`` the given interval.

    Unmatched reports are retained. No matches are dropped, regardless of topic or partition lag. Read the
    result with :func:`feedworks.streaming.pairing.read_pairs`.
    """
    case_messages = open_topic(spark, brokers, case_topic).stream(checkpoint)
    reports = CASE_REPORTS.parse(
        case_messages, ["location", *COORDINATE_COLUMNS], keep=ARRIVAL_ORDER
    ).dropna(subset=list(COORDINATE_COLUMNS))
    replies = parse_geocoder_replies(
        open_topic(spark, brokers, geocode_topic).stream(checkpoint)
    )
    join_inputs = reports.withColumn(
        "request", F.struct("location")
    ), replies.withColumn("reply", F.struct(*_ADDRESS_COLUMNS))
    return pair_streams(
        *join_inputs, COORDINATE_COLUMNS, within, target, checkpoint, trigger
    )
