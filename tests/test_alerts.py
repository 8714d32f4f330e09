"""Tests for stateful streams: output after each run and state retention."""

import random

import pytest

from feedworks.feeds.cases import LOCATION_KEY
from feedworks.jobs import alerts, geocoding, relays
from feedworks.sinks.archives import read_archive
from feedworks.sources.topics import FolderBrokers
from feedworks.streaming.pairing import read_pairs
from feedworks.streaming.runner import drain
from feedworks.tables import FolderTable
from tests.support import at, to_row_multiset, make_case_report, message, rows, send


@pytest.fixture
def brokers(tmp_path):
    return FolderBrokers(str(tmp_path), files_per_batch=1)


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def test_inactivity_alert_opens_after_threshold_and_closes_on_next_report(
    spark, tmp_path, brokers, checkpoint
):
    def send_and_read_alerts(offset, value, timestamp):
        send(tmp_path / "cases", [message(offset, value, timestamp)])
        drain(
            alerts.silent_place_alerts,
            spark,
            "cases",
            brokers,
            str(tmp_path / "alerts"),
            checkpoint,
        )
        return rows(
            FolderTable(
                spark, str(tmp_path / "alerts"), alerts.INACTIVITY_ALERT_KEY
            ).read()
        )

    assert send_and_read_alerts(1, make_case_report("Alda"), at(0)) == to_row_multiset()
    assert send_and_read_alerts(2, None, at(72)) == to_row_multiset()
    assert send_and_read_alerts(3, None, at(72, microseconds=1)) == to_row_multiset(
        ("Alda", "aa", at(0), None)
    )
    assert send_and_read_alerts(
        4, make_case_report("Alda"), at(100)
    ) == to_row_multiset(("Alda", "aa", at(0), at(100)))


def test_late_messages_shorten_and_retract_inactivity_alerts(
    spark, tmp_path, brokers, checkpoint
):
    def send_and_read_alerts(partition, *hours):
        send(
            tmp_path / "cases",
            [
                message(hour, make_case_report(), at(hour), partition=partition)
                for hour in hours
            ],
        )
        drain(
            alerts.silent_place_alerts,
            spark,
            "cases",
            brokers,
            str(tmp_path / "alerts"),
            checkpoint,
        )
        return rows(
            FolderTable(spark, str(tmp_path / "alerts"), alerts.INACTIVITY_ALERT_KEY)
            .read()
            .drop(*LOCATION_KEY)
        )

    assert send_and_read_alerts(0, 0, 100, 300) == to_row_multiset(
        (at(0), at(100)), (at(100), at(300))
    )
    assert send_and_read_alerts(1, 50, 250) == to_row_multiset((at(100), at(250)))


def test_join_retains_reports_while_reply_topic_lags(
    spark, tmp_path, brokers, checkpoint
):
    target = str(tmp_path / "joined")

    def send_and_read_pairs(cases, replies):
        send(tmp_path / "cases", cases)
        send(tmp_path / "replies", replies)
        drain(
            geocoding.join_case_geocode_streams,
            spark,
            "cases",
            "replies",
            brokers,
            target,
            checkpoint,
        )
        return rows(read_pairs(spark, target).select("msg_offset", "reply_offset"))

    reply = {"lat": "10", "long": "20.000", "city": "Alda"}
    reports = [
        message(1, make_case_report(), at(0)),
        message(2, make_case_report(), at(500)),
    ]
    assert send_and_read_pairs(reports, []) == to_row_multiset((1, None), (2, None))
    assert send_and_read_pairs(
        [], [message(7, reply, at(1)), message(8, reply, at(1, microseconds=1))]
    ) == to_row_multiset((1, 7), (2, None))
    assert send_and_read_pairs([], [message(9, reply, at(900))]) == to_row_multiset(
        (1, 7), (2, None)
    )
    assert read_archive(spark, f"{target}/pairs").count() == 3
    assert send_and_read_pairs(
        [message(3, make_case_report(), at(899.5))], []
    ) == to_row_multiset((1, 7), (2, None), (3, 9))


def test_join_is_complete_after_each_run_with_out_of_sync_topics(
    spark, tmp_path, checkpoint
):
    rng = random.Random(4)
    target = str(tmp_path / "joined")

    def make_backlog(num_messages):
        """Return (offset, time in quarter hours, latitude) tuples, out of order by up to a day."""
        messages = [
            (offset, rng.randrange(120), rng.randrange(1, 8))
            for offset in range(num_messages)
        ]
        return sorted(messages, key=lambda msg: msg[1] + rng.uniform(0, 96))

    reports = make_backlog(200)
    replies = make_backlog(120)
    sent_counts = (0, 0)
    for batch_ends in [
        (30, 0),
        (35, 40),
        (35, 60),
        (90, 62),
        (150, 70),
        (150, 75),
        (155, 100),
        (170, 110),
        (200, 120),
    ]:
        new_reports, new_replies = (
            reports[sent_counts[0] : batch_ends[0]],
            replies[sent_counts[1] : batch_ends[1]],
        )
        send(
            tmp_path / "cases",
            [
                message(offset, make_case_report(latitude=lat), at(t / 4))
                for offset, t, lat in new_reports
            ],
        )
        send(
            tmp_path / "replies",
            [
                message(offset, {"lat": lat, "long": "20"}, at(t / 4))
                for offset, t, lat in new_replies
            ],
        )
        source_args = "cases", "replies", f"folder:{tmp_path}"
        drain(
            geocoding.join_case_geocode_streams, spark, *source_args, target, checkpoint
        )

        expected, sent_counts = [], batch_ends
        for report_offset, report_time, report_lat in reports[: batch_ends[0]]:
            matched_offsets = [
                offset
                for offset, t, lat in replies[: batch_ends[1]]
                if lat == report_lat and report_time <= t <= report_time + 4
            ]
            expected += [
                (report_offset, reply_offset)
                for reply_offset in matched_offsets or [None]
            ]
        assert rows(
            read_pairs(spark, target).select("msg_offset", "reply_offset")
        ) == to_row_multiset(*expected)


def test_deduplication_evicts_expired_digests(spark, tmp_path, brokers, checkpoint):
    for day in range(8):
        send(tmp_path / "in", [message(day, f"day {day}", at(24 * day))])
        drain(relays.dedupe_stream, spark, "in", "out", brokers, checkpoint)
    assert FolderTable(spark, f"{checkpoint}/memory", ["digest"]).read().count() == 2


def test_deduplication_keeps_lagging_partition_message_outside_window(
    spark, tmp_path, brokers, checkpoint
):
    for partition, hours in enumerate([100, 0]):
        send(tmp_path / "in", [message(1, "same", at(hours), partition=partition)])
        drain(relays.dedupe_stream, spark, "in", "out", brokers, checkpoint)
    assert read_archive(spark, str(tmp_path / "out")).count() == 2


def test_join_matches_unquoted_coordinate_near_zero(
    spark, tmp_path, brokers, checkpoint
):
    send(tmp_path / "cases", [message(1, make_case_report(longitude=-0.0001))])
    send(
        tmp_path / "replies",
        [message(2, '{"lat":10.00000,"long":-0.0001,"city":"Alda"}')],
    )
    drain(
        geocoding.join_case_geocode_streams,
        spark,
        "cases",
        "replies",
        brokers,
        str(tmp_path / "joined"),
        checkpoint,
    )
    assert rows(
        read_pairs(spark, str(tmp_path / "joined")).select("city")
    ) == to_row_multiset(("Alda",))
