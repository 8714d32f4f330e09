"""Tests for reading from and publishing to topics. All credentials in this module are dummy values."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from feedworks.jobs import archives, enrichment, relays
from feedworks.operators.messages import decode_messages
from feedworks.plans import relays as relay_plans
from feedworks.sources.offsets import LATEST, offsets_at, parse_starting_offsets
from feedworks.sources.security import SecurityProfile
from feedworks.sources.topics import FolderBrokers, KafkaBrokers, open_topic
from feedworks.streaming.runner import (
    AVAILABLE_NOW,
    drain,
    foreach_batch,
    run_stream,
    running,
)
from tests.connectors import FakeKafkaDataSource, read_captured, stage_source_rows
from tests.support import (
    at,
    to_row_multiset,
    make_case_report,
    encode_value,
    write_files,
    message,
    rows,
    send,
)


@pytest.fixture
def kafka(spark, tmp_path, monkeypatch):
    """Return a fake Kafka cluster's address. Every topic has the same three messages; the last duplicates the first."""
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "feedworks.sources.topics.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    messages = [
        (b"k", encode_value(make_case_report())),
        (None, b"\xff"),
        (b"k", encode_value(make_case_report())),
    ]
    return stage_source_rows(
        tmp_path,
        [
            (*key_value, "in", 0, offset, at(offset))
            for offset, key_value in enumerate(messages)
        ],
    )


def drain_stream(query):
    with running(query):
        query.processAllAvailable()


def values(spark, brokers, topic):
    return sorted(
        row.value
        for row in decode_messages(
            open_topic(spark, brokers, topic).contents()
        ).collect()
    )


def test_relay_applies_security_profile_to_source_and_sink(spark, kafka, tmp_path):
    profile = SecurityProfile(
        "password", truststore="/certs.jks", username="someone", password='not "real"'
    )
    drain_stream(
        relays.relay_secured_topics(
            spark, "in", "out", kafka, str(tmp_path / "checkpoint"), profile
        )
    )

    security_options = {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.ssl.truststore.location": "/certs.jks",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule required "
        'username="someone" password="not \\"real\\"";',
    }
    reader_options = {
        "subscribe": "in",
        "startingoffsets": "earliest",
        "failondataloss": "false",
    }
    assert (
        read_captured(tmp_path, "reader")[0].items()
        >= (security_options | reader_options).items()
    )
    assert "maxrecordsperpartition" not in read_captured(tmp_path, "reader")[0]
    assert (
        read_captured(tmp_path, "writer")[0].items()
        >= (security_options | {"topic": "out"}).items()
    )
    assert {"key": None, "value": b"\xff"} in read_captured(tmp_path, "row") and len(
        read_captured(tmp_path, "row")
    ) == 3


def test_secured_relay_plan_reports_source_and_target_options_without_secrets(
    spark, data_dir
):
    profile = SecurityProfile(
        "kerberos",
        "brokers",
        truststore_password="made-up",
        principal="me",
        keytab="/made-up",
    )
    relayed_df = relay_plans.relay_secured_topics(
        spark, str(data_dir / "sf0.001"), profile
    )
    (options_row,) = (
        relayed_df.select("source_options", "target_options").distinct().collect()
    )
    for options in options_row:
        assert (
            "mechanism=GSSAPI" in options
            and "service.name=brokers" in options
            and "made-up" not in options
        )


def test_per_partition_offsets_assign_only_listed_partitions(spark, kafka, tmp_path):
    brokers = KafkaBrokers(
        kafka, fail_on_data_loss=True, options={"maxOffsetsPerTrigger": "9"}
    )
    drain_stream(
        relays.relay_values(
            spark,
            "in",
            "out",
            brokers,
            str(tmp_path / "c"),
            starting_offsets={2: 70, 0: -2},
        )
    )
    options = read_captured(tmp_path, "reader")[0]
    assert (
        json.loads(options["assign"]) == {"in": [0, 2]} and "subscribe" not in options
    )
    assert json.loads(options["startingoffsets"]) == {"in": {"0": -2, "2": 70}}
    assert (options["failondataloss"], options["maxoffsetspertrigger"]) == ("true", "9")
    assert (
        "kafka.security.protocol" not in options and "maxrecordsperpartition" in options
    )


def test_republishing_archive_writes_same_messages_to_kafka_and_folder_topics(
    spark, kafka, tmp_path
):
    archive_path = str(tmp_path / "archive")
    folder_brokers = f"folder:{tmp_path}"
    schema = "location string, country_code string, eventTimeLong bigint, key string, value bigint"
    spark.createDataFrame(
        [("Alda", "aa", 1, "own", 2)] * 2 + [(None,) * 5], schema
    ).write.parquet(archive_path)
    for brokers in (kafka, folder_brokers):
        archives.republish_case_archive(spark, archive_path, "out", brokers)

    report = (
        b"aa:Alda",
        b'{"location":"Alda","country_code":"aa","eventTimeLong":1,"key":"own","value":2}',
    )
    expected = to_row_multiset(report, report, (None, b"{}"))
    assert (
        to_row_multiset(
            *[(row["key"], row["value"]) for row in read_captured(tmp_path, "row")]
        )
        == expected
    )
    assert (
        rows(
            open_topic(spark, folder_brokers, "out")
            .contents()
            .select("msg_key", "msg_value")
        )
        == expected
    )


def test_enriched_cases_are_published_to_kafka_as_json_without_keys(
    spark, kafka, tmp_path
):
    lookup_path = str(tmp_path / "lookup")
    spark.createDataFrame(
        [("aa", "Aland")], "country_code string, country_name string"
    ).write.parquet(lookup_path)
    drain_stream(
        enrichment.enrich_cases(
            spark, "in", kafka, LATEST, str(tmp_path / "checkpoint"), lookup_path, "out"
        )
    )
    enriched_json = b'{"location":"Alda","country_code":"aa","country_name":"Aland","latitude":10.0,"longitude":20.0,'
    enriched_json += b'"confirmed":5,"dead":1}'
    published_rows = [tuple(row.values()) for row in read_captured(tmp_path, "row")]
    assert to_row_multiset(*published_rows) == to_row_multiset(
        (enriched_json,), (enriched_json,), (b"{}",)
    )


def test_deduplicated_messages_are_published_to_kafka_with_keys(spark, kafka, tmp_path):
    drain_stream(
        relays.dedupe_stream(
            spark, "in", "out", kafka, str(tmp_path / "checkpoint"), trigger=None
        )
    )
    assert '{"in": {"0": 3}}' in [
        options.get("startingoffsets") for options in read_captured(tmp_path, "reader")
    ]
    assert to_row_multiset(
        *[(row["key"],) for row in read_captured(tmp_path, "row")]
    ) == to_row_multiset((b"k",), (None,))


def test_loads_kerberos_profile_from_file(tmp_path):
    profile = {
        "login": "kerberos",
        "principal": "me@EXAMPLE",
        "keytab": "/me.keytab",
        "truststore_password": "made-up",
    }
    loaded_profile = SecurityProfile.from_file(
        write_files(tmp_path, {"profile.json": profile}) + "/profile.json"
    )
    options = loaded_profile.kafka_options()
    assert (
        options["kafka.sasl.mechanism"],
        options["kafka.sasl.kerberos.service.name"],
    ) == ("GSSAPI", "kafka")
    assert options["kafka.sasl.jaas.config"].endswith(
        'keyTab="/me.keytab" principal="me@EXAMPLE";'
    )
    assert options[
        "kafka.ssl.truststore.password"
    ] == "made-up" and "made-up" not in repr(loaded_profile)


@pytest.mark.parametrize(
    "fields",
    [
        {"login": "none"},
        {"login": "password", "username": "u"},
        {"login": "kerberos", "username": "u", "password": "p"},
    ],
)
def test_rejects_incomplete_or_conflicting_security_profiles(fields):
    with pytest.raises(ValueError):
        SecurityProfile(**fields)


def test_parse_starting_offsets_accepts_only_supported_formats():
    for offset_spec in ({1: 5}, '{"1": 5}', '{"cases": {"1": 5}}'):
        assert parse_starting_offsets(offset_spec, "cases") == {1: 5}
    for offset_spec in ("newest", "[5]", '{"other": {"1": 5}}'):
        with pytest.raises(ValueError):
            parse_starting_offsets(offset_spec, "cases")


def test_starting_offsets_are_ignored_when_resuming_from_checkpoint(spark, tmp_path):
    brokers = f"folder:{tmp_path}"
    checkpoint = str(tmp_path / "checkpoint")
    send(
        tmp_path / "in",
        [
            message(offset, f"{p}:{offset}", partition=p)
            for p in range(4)
            for offset in (1, 2)
        ],
    )
    drain(
        relays.relay_messages,
        spark,
        "in",
        "out",
        brokers,
        checkpoint,
        starting_offsets={0: 2, 1: -2, 2: -1},
    )
    assert values(spark, brokers, "out") == ["0:2", "1:1", "1:2"]

    send(tmp_path / "in", [message(3, f"{p}:3", partition=p) for p in range(4)])
    drain(
        relays.relay_messages,
        spark,
        "in",
        "out",
        brokers,
        checkpoint,
        starting_offsets=LATEST,
    )
    assert values(spark, brokers, "out") == ["0:2", "0:3", "1:1", "1:2", "1:3", "2:3"]


def test_latest_offsets_skip_backlog_when_path_has_special_characters(spark, tmp_path):
    root = tmp_path / "a b+é%"
    brokers = FolderBrokers(str(root))
    checkpoint = str(tmp_path / "checkpoint")
    for offset, value in ((9, "backlog"), (1, "while down")):
        send(root / "in", [message(offset, value)])
        drain(
            relays.relay_messages,
            spark,
            "in",
            "out",
            brokers,
            checkpoint,
            starting_offsets=LATEST,
        )
    assert values(spark, brokers, "out") == ["while down"]


def test_offsets_at_timestamp_omit_idle_partitions(spark, tmp_path):
    send(
        tmp_path, [message(1, "", at(0)), message(2, "", at(2)), message(3, "", at(1))]
    )
    send(tmp_path, [message(4, "", at(0), partition=1)])
    assert offsets_at(spark.read.parquet(str(tmp_path)), at(1)) == {0: 2}


@pytest.mark.parametrize("fail_on_data_loss", [False, True])
def test_stream_respects_fail_on_data_loss_when_unread_messages_expire(
    spark, tmp_path, fail_on_data_loss
):
    for offset in (1, 2):
        send(tmp_path / "in", [message(offset, "x")])
    topic = open_topic(spark, FolderBrokers(str(tmp_path), fail_on_data_loss), "in")
    checkpoint = str(tmp_path / "checkpoint")
    consumed_offsets = []

    def expire_then_read(batch_df, _):
        (tmp_path / "in" / "0000.parquet").unlink()
        consumed_offsets.extend(row.msg_offset for row in batch_df.collect())

    query = foreach_batch(
        topic.stream(checkpoint), expire_then_read, checkpoint, AVAILABLE_NOW
    )
    if fail_on_data_loss:
        with pytest.raises(StreamingQueryException):
            run_stream(query)
    else:
        run_stream(query)
    assert consumed_offsets == ([] if fail_on_data_loss else [2]) and not query.isActive


def test_published_csv_rows_get_distinct_offsets_and_can_be_relayed(spark, tmp_path):
    brokers = f"folder:{tmp_path}"
    for file_name, csv_text in (("a.csv", "1,one\n2,two\n"), ("b.csv", "3,three")):
        landing_dir = write_files(tmp_path / "landing", {file_name: csv_text})
        drain(
            relays.publish_csv_text,
            spark,
            landing_dir,
            "texts",
            brokers,
            str(tmp_path / "c1"),
            id_as_key=True,
        )
    drain(relays.relay_messages, spark, "texts", "copy", brokers, str(tmp_path / "c2"))
    relayed_df = open_topic(spark, brokers, "copy").contents()
    assert rows(decode_messages(relayed_df)) == to_row_multiset(
        ("1", "one"), ("2", "two"), ("3", "three")
    )
    assert relayed_df.select("msg_partition", "msg_offset").distinct().count() == 3
