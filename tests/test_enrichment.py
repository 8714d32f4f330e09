"""Tests for the enrichment jobs against stored tables."""

import pytest
from pyspark.sql.types import StructType

from feedworks.feeds.cases import COUNTRY_KEY, RECENCY_ORDER, LOCATION_KEY
from feedworks.jobs import enrichment
from feedworks.operators.messages import ARRIVAL_ORDER
from feedworks.sources.offsets import EARLIEST
from feedworks.streaming.runner import drain, running
from feedworks.tables import FolderTable
from feedworks.tables.external import open_embedded_table
from tests.support import at, to_row_multiset, make_case_report, message, rows, send

COUNTRIES_SCHEMA = "country_code string, country_name string"
CASES_SCHEMA = f"location string, {COUNTRIES_SCHEMA}, latitude double, longitude double, confirmed bigint, dead bigint"


@pytest.fixture
def stream(tmp_path):
    """Return the topic, brokers, starting offsets and checkpoint for an enrichment job."""
    return "cases", f"folder:{tmp_path}", EARLIEST, str(tmp_path / "checkpoint")


def read_names_and_counts(table):
    return rows(table.read().select("location", "country_name", "confirmed"))


def test_running_stream_refreshes_database_lookup_and_upserts_to_database(
    spark, tmp_path, stream
):
    countries = open_embedded_table(spark, "countries", COUNTRY_KEY).create(
        StructType.fromDDL(COUNTRIES_SCHEMA)
    )
    cases = open_embedded_table(spark, "cases", LOCATION_KEY).create(
        StructType.fromDDL(CASES_SCHEMA)
    )
    send(
        tmp_path / "cases",
        [
            message(1, make_case_report("Alda")),
            message(2, make_case_report("Bel")),
            message(3, None),
        ],
    )
    with running(
        enrichment.upsert_enriched_cases(spark, *stream, countries, cases)
    ) as query:
        query.processAllAvailable()
        countries.upsert(spark.createDataFrame([("aa", "Aland")], COUNTRIES_SCHEMA))
        send(
            tmp_path / "cases",
            [message(4, make_case_report("Bel", confirmed=None), at(1))],
        )
        query.processAllAvailable()
    assert read_names_and_counts(cases) == to_row_multiset(
        ("Alda", None, 5), ("Bel", "Aland", None)
    )


def test_reenrichment_is_idempotent_and_allows_later_upserts(spark, tmp_path, stream):
    countries, edits = (
        FolderTable(spark, str(tmp_path / name), COUNTRY_KEY)
        for name in ("countries", "edits")
    )
    countries.upsert(spark.createDataFrame([("aa", "Aland")], COUNTRIES_SCHEMA))
    edits.upsert(spark.createDataFrame([("aa", "New Aland")], COUNTRIES_SCHEMA))
    cases = FolderTable(
        spark, str(tmp_path / "table"), LOCATION_KEY, sequence_by=ARRIVAL_ORDER
    )
    send(tmp_path / "cases", [message(1, make_case_report(), at(1))])
    drain(enrichment.upsert_enriched_cases, spark, *stream, countries, cases)

    assert [
        enrichment.reenrich_case_store(spark, edits, countries, cases).count()
        for _ in range(2)
    ] == [1, 0]
    assert read_names_and_counts(cases) == to_row_multiset(("Alda", "New Aland", 5))

    send(tmp_path / "cases", [message(2, make_case_report(confirmed=9), at(2))])
    drain(enrichment.upsert_enriched_cases, spark, *stream, countries, cases)
    assert read_names_and_counts(cases) == to_row_multiset(("Alda", "New Aland", 9))


@pytest.mark.parametrize(("sequence_by", "confirmed"), [((), 8), (RECENCY_ORDER, 9)])
def test_fan_out_respects_table_sequence_columns(
    spark, tmp_path, stream, sequence_by, confirmed
):
    countries = FolderTable(spark, str(tmp_path / "countries"), COUNTRY_KEY)
    countries.upsert(spark.createDataFrame([("aa", "Aland")], COUNTRIES_SCHEMA))
    cases = FolderTable(spark, str(tmp_path / "table"), LOCATION_KEY, sequence_by)
    latest_event = message(1, make_case_report(event=at(1), confirmed=9), at(1))
    tied_messages = [
        message(2, make_case_report(confirmed=count, recovered=n), at(2))
        for n, count in enumerate([8, 7, None])
    ]
    send(
        tmp_path / "cases",
        [
            latest_event,
            *tied_messages,
            message(3, make_case_report(None), at(3)),
            message(4, None, at(4)),
        ],
    )
    drain(
        enrichment.fan_out_case_feed,
        spark,
        *stream,
        countries,
        str(tmp_path / "archive"),
        "enriched",
        cases,
    )
    assert read_names_and_counts(cases) == to_row_multiset(("Alda", "Aland", confirmed))
