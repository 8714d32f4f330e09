"""Jobs that enrich case reports with country names and write them to topics and keyed tables.

The lookup table is reloaded for every micro-batch, so updates take effect without a restart. Reports with an
unmatched country code are retained with a null country name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.feeds.cases import (
    CASE_FIELDS,
    CASE_REPORTS,
    COUNTRY_KEY,
    ENRICHED_CASE_FIELDS,
    RECENCY_ORDER,
    LOCATION_KEY,
    credible_reports,
    with_country_name,
)
from feedworks.operators.lookup import enrich
from feedworks.operators.messages import ARRIVAL_ORDER, MESSAGE_ID, as_json_messages
from feedworks.scratch import pin
from feedworks.sinks.archives import BatchArchive
from feedworks.sources.offsets import StartingOffsets
from feedworks.sources.topics import Brokers, open_topic
from feedworks.streaming.memory import ArrivalOrderUpserter
from feedworks.streaming.runner import Trigger, cached, foreach_batch
from feedworks.tables import KeyedTable, Table, open_table


def enrich_cases(
    spark: SparkSession,
    source_topic: str,
    brokers: Brokers,
    starting_offsets: StartingOffsets,
    checkpoint: str,
    lookup_table: Table,
    target_topic: str,
    *,
    sample: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Enrich each case report with its country name and publish it as a JSON message."""
    countries = open_table(spark, lookup_table, COUNTRY_KEY)
    publish = open_topic(spark, brokers, target_topic).publisher(checkpoint)

    def publish_batch(reports: DataFrame, batch_id: int) -> None:
        publish(_build_enriched_messages(reports, countries.read()), batch_id)

    messages = open_topic(spark, brokers, source_topic).stream(
        checkpoint, starting_offsets
    )
    parsed = CASE_REPORTS.with_sample(sample).parse(
        messages, CASE_FIELDS, keep=ARRIVAL_ORDER
    )
    return foreach_batch(parsed, publish_batch, checkpoint, trigger)


def upsert_enriched_cases(
    spark: SparkSession,
    source_topic: str,
    brokers: Brokers,
    starting_offsets: StartingOffsets,
    checkpoint: str,
    lookup_table: Table,
    target_table: Table,
    keys: Sequence[str] = LOCATION_KEY,
    *,
    sample: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert the latest report per key by arrival order into a keyed table, enriched with its country name.

    Reports with a null key are rejected. On every table backend, the final state is the same even if the topic's
    partitions are consumed at different rates.
    """
    countries = open_table(spark, lookup_table, COUNTRY_KEY)
    upsert = _make_case_upsert(open_table(spark, target_table, keys), checkpoint)
    messages = open_topic(spark, brokers, source_topic).stream(
        checkpoint, starting_offsets
    )
    parsed = CASE_REPORTS.with_sample(sample).parse(
        messages, CASE_FIELDS, keep=ARRIVAL_ORDER
    )
    return foreach_batch(
        parsed,
        lambda reports, _: upsert(reports, countries.read()),
        checkpoint,
        trigger,
    )


def upsert_latest_cases(
    spark: SparkSession,
    source_topic: str,
    brokers: Brokers,
    starting_offsets: StartingOffsets,
    checkpoint: str,
    lookup_table: Table,
    target_table: Table,
    *,
    alias_table: Table | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert the latest credible report per location by event time, so late data never overwrites a newer report.

    If ``alias_table`` is given, reports are stored under their canonical location name, so a renamed location is not
    double-counted.
    """
    aliases = (
        None if alias_table is None else open_table(spark, alias_table, LOCATION_KEY)
    )
    countries = open_table(spark, lookup_table, COUNTRY_KEY)
    cases = open_table(spark, target_table, LOCATION_KEY, RECENCY_ORDER)

    def upsert_batch(reports: DataFrame, _: int) -> None:
        latest_reports = cases.winners(reports)
        if aliases is not None:
            latest_reports = cases.winners(
                _resolve_location_aliases(pin(latest_reports), aliases.read())
            )
        cases.write(with_country_name(latest_reports, countries.read()))

    messages = open_topic(spark, brokers, source_topic).stream(
        checkpoint, starting_offsets
    )
    return foreach_batch(
        credible_reports(messages, [*CASE_FIELDS, "velocity_confirmed"]),
        upsert_batch,
        checkpoint,
        trigger,
    )


def archive_enriched_cases(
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
    """Archive each case report with its country name as of processing time."""
    countries = open_table(spark, lookup_table, COUNTRY_KEY)
    archive = BatchArchive(spark, target, checkpoint)

    def append_batch(reports: DataFrame, batch_id: int) -> None:
        archive.append(
            with_country_name(reports, countries.read()).select(
                *MESSAGE_ID, *ENRICHED_CASE_FIELDS
            ),
            batch_id,
        )

    messages = open_topic(spark, brokers, source_topic).stream(
        checkpoint, starting_offsets
    )
    return foreach_batch(
        CASE_REPORTS.parse(messages, CASE_FIELDS, keep=MESSAGE_ID),
        append_batch,
        checkpoint,
        trigger,
    )


def fan_out_case_feed(
    spark: SparkSession,
    source_topic: str,
    brokers: Brokers,
    starting_offsets: StartingOffsets,
    checkpoint: str,
    lookup_table: Table,
    archive_folder: str,
    target_topic: str,
    target_table: Table,
    *,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Fan out one stream to the archive, the keyed table and the enriched topic, parsing each report once.

    An interrupted batch is replayed on restart, and the archive and table writes are idempotent. The topic is written
    last because the broker can't deduplicate a replay, so a failure between two writes never publishes duplicates.
    """
    countries = open_table(spark, lookup_table, COUNTRY_KEY)
    upsert = _make_case_upsert(
        open_table(spark, target_table, LOCATION_KEY), checkpoint
    )
    archive = BatchArchive(spark, archive_folder, checkpoint)
    publish = open_topic(spark, brokers, target_topic).publisher(checkpoint)

    def write_to_sinks(reports: DataFrame, batch_id: int) -> None:
        country_names = countries.read()
        with cached(reports):
            archive.append(reports.drop(*ARRIVAL_ORDER), batch_id)
            upsert(reports, country_names)
            publish(_build_enriched_messages(reports, country_names), batch_id)

    messages = open_topic(spark, brokers, source_topic).stream(
        checkpoint, starting_offsets
    )
    return foreach_batch(
        CASE_REPORTS.parse(messages, keep=ARRIVAL_ORDER),
        write_to_sinks,
        checkpoint,
        trigger,
    )


def reenrich_case_store(
    spark: SparkSession, edits_table: Table, lookup_table: Table, case_table: Table
) -> DataFrame:
    """Upsert staged edits into the country lookup, then update stale and missing country names in the case table.

    Only changed rows are written and returned. A name is never overwritten with null.
    """
    countries = open_table(spark, lookup_table, COUNTRY_KEY)
    cases = open_table(spark, case_table, LOCATION_KEY)
    countries.upsert(open_table(spark, edits_table, COUNTRY_KEY).read())
    country_names = (
        countries.read()
        .select("country_code", F.col("country_name").alias("new_name"))
        .dropna()
    )
    joined = enrich(cases.read(), country_names, COUNTRY_KEY, "inner")
    stale_rows = joined.filter(~F.col("new_name").eqNullSafe(F.col("country_name")))
    updated_rows = pin(
        stale_rows.withColumn("country_name", F.col("new_name")).drop("new_name")
    )
    cases.write(updated_rows)
    return updated_rows


def _resolve_location_aliases(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    canonical_columns = {
        name: F.coalesce(f"main_{name}", name) for name in LOCATION_KEY
    }
    return (
        enrich(reports, aliases, LOCATION_KEY)
        .withColumns(canonical_columns)
        .select(*reports.columns)
    )


def _build_enriched_messages(reports: DataFrame, countries: DataFrame) -> DataFrame:
    return as_json_messages(with_country_name(reports, countries), ENRICHED_CASE_FIELDS)


def _make_case_upsert(
    cases: KeyedTable, checkpoint: str
) -> Callable[[DataFrame, DataFrame], None]:
    """Return ``upsert(reports, countries)``, which deduplicates to the latest report per key, then joins and writes."""
    upserter = ArrivalOrderUpserter(cases, checkpoint)
    output_columns = [*ENRICHED_CASE_FIELDS, *cases.sequence_by]
    # Prune columns up front: deduplication selects whole rows, so Spark would otherwise sort and shuffle unused fields.
    required_columns = list(
        dict.fromkeys([*ARRIVAL_ORDER, *CASE_FIELDS, *cases.sequence_by])
    )

    def upsert(reports: DataFrame, countries: DataFrame) -> None:
        upserter.upsert(
            reports.select(*required_columns),
            lambda latest: with_country_name(latest, countries).select(*output_columns),
        )

    return upsert
