"""Plans that enrich the case reports with country names and addresses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.feeds.cases import COUNTRY_KEY, ENRICHED_CASE_FIELDS, LOCATION_KEY
from feedworks.functions.times import timestamp_literal
from feedworks.jobs import analyses, audits, enrichment, geocoding
from feedworks.operators.messages import MESSAGE_ID, from_json_messages
from feedworks.plans.sandbox import GEO_BUCKET, Sandbox
from feedworks.reports import cases
from feedworks.sources.offsets import EARLIEST
from feedworks.streaming.pairing import read_pairs
from feedworks.streaming.runner import drain, running

_TARGET_TOPIC = "enriched"
_ENRICHED_MESSAGE_SCHEMA = (
    "location string, country_code string, country_name string, latitude double, longitude double, "
    "confirmed bigint, dead bigint"
)


def enrich_cases(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish every case report with its country name, and return each message's values and ``json_fields``."""
    sandbox = Sandbox(spark, snapshot)
    drain(
        enrichment.enrich_cases,
        *_case_stream_args(sandbox),
        sandbox.source("country_lookup"),
        _TARGET_TOPIC
    )
    field_names = F.array_join(
        F.json_object_keys(F.col("msg_value").cast("string")), ","
    )
    published_df = sandbox.published(_TARGET_TOPIC).withColumn(
        "json_fields", field_names
    )
    return from_json_messages(
        published_df, _ENRICHED_MESSAGE_SCHEMA, keep=["json_fields"]
    )


def upsert_enriched_cases(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert every case report, with its country name, into the case table, and return that table."""
    sandbox = Sandbox(spark, snapshot)
    table = sandbox.table_copy("case_store", LOCATION_KEY)
    drain(
        enrichment.upsert_enriched_cases,
        *_case_stream_args(sandbox),
        sandbox.source("country_lookup"),
        table.path,
        LOCATION_KEY
    )
    return table.read()


def upsert_latest_cases(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert each place's latest report by event time into an empty table, and return that table."""
    return _latest_cases(Sandbox(spark, snapshot))


def upsert_cases_by_main_place(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resolve spelling variants and renames, then keep the latest report for each place under its canonical name."""
    sandbox = Sandbox(spark, snapshot)
    analyses.store_place_aliases(
        spark, sandbox.source("case_messages"), sandbox.brokers, sandbox.path("aliases")
    )
    return _latest_cases(sandbox, alias_table=sandbox.path("aliases"))


def fan_out_case_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fan out one stream to the archive, enriched topic and case table, and count each sink's rows per country."""
    sandbox = Sandbox(spark, snapshot)
    table = sandbox.table_copy("case_store", LOCATION_KEY)
    lookup = sandbox.source("country_lookup")
    drain(
        enrichment.fan_out_case_feed,
        *_case_stream_args(sandbox),
        lookup,
        sandbox.path("archive"),
        _TARGET_TOPIC,
        table.path
    )
    published_df = from_json_messages(
        sandbox.published(_TARGET_TOPIC), "country_code string, country_name string"
    )
    return cases.reconcile_deliveries(
        sandbox.archived("archive"), published_df, table.read()
    )


def enrich_with_lookup_refresh(
    spark: SparkSession, snapshot: str, edited_at: datetime = datetime(2024, 3, 25)
) -> DataFrame:
    """Update the country lookup at ``edited_at`` while the stream runs, and return each report's country name."""
    sandbox = Sandbox(spark, snapshot)
    lookup = sandbox.table_copy("country_lookup", COUNTRY_KEY)
    messages = sandbox.messages("case_messages")
    before_edit = F.col("msg_time") < timestamp_literal(edited_at)
    sandbox.send("cases", messages.filter(before_edit))
    query = enrichment.archive_enriched_cases(
        spark,
        "cases",
        sandbox.brokers,
        EARLIEST,
        sandbox.checkpoint,
        lookup.path,
        sandbox.path("archive"),
    )
    with running(query):
        query.processAllAvailable()
        lookup.upsert(sandbox.table("country_edits"))
        sandbox.send("cases", messages.filter(~before_edit))
        query.processAllAvailable()
    return sandbox.archived("archive").select(
        *MESSAGE_ID, *LOCATION_KEY, "country_name"
    )


def reenrich_case_store(spark: SparkSession, snapshot: str) -> DataFrame:
    """Apply the country edits, update the case table's country names, and return it with a ``changed`` flag."""
    sandbox = Sandbox(spark, snapshot)
    lookup = sandbox.table_copy("country_lookup", COUNTRY_KEY)
    table = sandbox.table_copy("case_store", LOCATION_KEY)
    updated_df = enrichment.reenrich_case_store(
        spark, sandbox.source("country_edits"), lookup, table
    )
    changes = updated_df.select(*LOCATION_KEY, F.lit(True).alias("changed"))
    return (
        table.read()
        .join(changes, list(LOCATION_KEY), "left")
        .fillna({"changed": False})
    )


def unmatched_country_codes(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the country codes with no match in the lookup, with their frequency and a suggested fix."""
    sandbox = Sandbox(spark, snapshot)
    return audits.unmatched_country_codes(
        spark,
        sandbox.source("case_messages"),
        sandbox.brokers,
        sandbox.source("country_lookup"),
    )


def geocode_cases(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a lookup from the geocoder responses, and archive every case report with its city and postal code."""
    sandbox = Sandbox(spark, snapshot)
    geocoding.build_geocode_lookup(
        spark,
        sandbox.source("geocode_messages"),
        sandbox.brokers,
        sandbox.path("addresses"),
    )
    drain(
        geocoding.geocode_cases,
        *_case_stream_args(sandbox),
        sandbox.path("addresses"),
        sandbox.path("archive")
    )
    return sandbox.archived("archive")


def join_case_geocode_streams(spark: SparkSession, snapshot: str) -> DataFrame:
    """Join case reports to the geocoder responses that follow within an hour, keeping unmatched reports."""
    sandbox = Sandbox(spark, snapshot)
    topics = sandbox.source("case_messages"), sandbox.source("geocode_messages")
    drain(
        geocoding.join_case_geocode_streams,
        spark,
        *topics,
        sandbox.brokers,
        sandbox.path("joined"),
        sandbox.checkpoint
    )
    joined_df = read_pairs(spark, sandbox.path("joined"))
    return joined_df.select(
        *MESSAGE_ID,
        "reply_partition",
        "reply_offset",
        "location",
        "city",
        "postal_code"
    )


def geocode_backlog(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the reported coordinates with no geocoder response or landed geocode, so each is looked up only once."""
    sandbox = Sandbox(spark, snapshot)
    topics = sandbox.source("case_messages"), sandbox.source("geocode_messages")
    return audits.geocode_backlog(
        spark, *topics, sandbox.brokers, sandbox.landed_files(GEO_BUCKET)
    )


def _case_stream_args(sandbox: Sandbox) -> tuple:
    """Return the leading arguments shared by the enrichment jobs: session, topic, brokers, offsets and checkpoint."""
    return (
        sandbox.spark,
        sandbox.source("case_messages"),
        sandbox.brokers,
        EARLIEST,
        sandbox.checkpoint,
    )


def _latest_cases(sandbox: Sandbox, alias_table: str | None = None) -> DataFrame:
    table_paths = sandbox.source("country_lookup"), sandbox.path("latest")
    drain(
        enrichment.upsert_latest_cases,
        *_case_stream_args(sandbox),
        *table_paths,
        alias_table=alias_table
    )
    return (
        sandbox.keyed_table("latest", LOCATION_KEY)
        .read()
        .select(*ENRICHED_CASE_FIELDS, "velocity_confirmed", "eventTimeLong")
    )
