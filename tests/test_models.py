"""Test the models on small inputs with known results. The card payments are synthetic."""

from datetime import date, timedelta

import pytest

from feedworks.feeds.cards import card_payments
from feedworks.jobs import learning
from feedworks.models.forecast import forecast_totals
from feedworks.models.fraud import train_fraud_model, with_fraud_score
from feedworks.operators.messages import ENVELOPE_SCHEMA, from_json_messages
from feedworks.sources.topics import open_topic
from feedworks.streaming.runner import drain
from tests.support import at, to_row_multiset, message, rows, send

LAST_DAY = date(2024, 3, 31)
TOTALS_SCHEMA = "country string, province string, report_date date, type_count bigint"


def make_payments_df(spark, *payments):
    lines = [
        f"0001|t|0|Shop|fuel|{amount}|{channel}|aa|aa|1|{flag}"
        for amount, channel, flag in payments
    ]
    return card_payments(
        spark.createDataFrame(
            [message(*offset_and_line) for offset_and_line in enumerate(lines)],
            ENVELOPE_SCHEMA,
        )
    )


def test_fraud_scores_reflect_training_data_without_label_leakage(spark):
    model = train_fraud_model(
        make_payments_df(
            spark, *[(900, "keyed", 1)] * 20, *[(5, "tap", 0)] * 200, (5, "tap", "?")
        )
    )
    test_df = make_payments_df(
        spark, (900, "keyed", 0), (900, "keyed", 1), (5, "tap", 1), ("", "unseen", "")
    )
    high_risk_score, flagged_score, low_risk_score, unseen_score = (
        row.score for row in with_fraud_score(test_df, model).collect()
    )
    assert (
        high_risk_score == flagged_score > 0.8
        and low_risk_score < 0.1
        and 0 < unseen_score < 1
    )


def test_fraud_model_without_labels_returns_neutral_score(spark):
    (scored_row,) = with_fraud_score(
        make_payments_df(spark, (5, "tap", 0)),
        train_fraud_model(make_payments_df(spark)),
    ).collect()
    assert scored_row.score == pytest.approx(0.5)


def test_restarted_scoring_job_loads_same_model_and_scores_each_payment_once(
    spark, tmp_path
):
    def make_payment(offset, hours, flag):
        return message(
            offset,
            f"0001|t|0|Shop|fuel|{900 if flag else 5}|tap|aa|aa|1|{flag}",
            at(hours),
        )

    brokers = f"folder:{tmp_path}"
    model_path = str(tmp_path / "model")
    checkpoint = str(tmp_path / "checkpoint")
    send(
        tmp_path / "cards",
        [make_payment(offset, 0, offset % 2) for offset in range(20)],
    )
    learning.train_card_fraud(spark, "cards", brokers, at(1), model_path)
    for offset in (20, 21):
        send(tmp_path / "cards", [make_payment(offset, 1, 1)])
        drain(
            learning.score_card_fraud,
            spark,
            "cards",
            "scores",
            brokers,
            at(1),
            model_path,
            checkpoint,
        )
    published_df = from_json_messages(
        open_topic(spark, brokers, "scores").contents(),
        "msg_offset bigint, score double",
    )
    first, second = published_df.orderBy("msg_offset").collect()
    assert (first.msg_offset, second.msg_offset) == (
        20,
        21,
    ) and first.score == second.score > 0.5


def test_forecast_extrapolates_linear_growth_ignoring_outliers_and_future_data(spark):
    def make_series(country, count_fn):
        return [
            (country, None, LAST_DAY + timedelta(days=day), count_fn(day))
            for day in range(-28, 8)
        ]

    linear_rows = [
        row
        for i in range(50)
        for row in make_series(f"steady {i}", lambda day: 1000 + 10 * min(day, 0))
    ]
    rows_with_outliers = make_series(
        "typo", lambda day: 99_999 if day in (-3, 2) else 1000 + 10 * day
    )
    edge_case_rows = [
        ("only one day", None, LAST_DAY, 7),
        ("ended", None, LAST_DAY - timedelta(days=1), 7),
    ]
    forecasts_df = forecast_totals(
        spark.createDataFrame(
            linear_rows + rows_with_outliers + edge_case_rows, TOTALS_SCHEMA
        ),
        LAST_DAY,
    )
    week_ahead = dict(
        forecasts_df.filter("forecast_date = '2024-04-07'")
        .select("country", "forecast")
        .collect()
    )
    assert week_ahead["steady 0"] == pytest.approx(1070, abs=2) and week_ahead[
        "typo"
    ] == pytest.approx(1070, abs=2)
    assert week_ahead["only one day"] == 7 and "ended" not in week_ahead


def test_outages_and_spikes_are_flagged_and_baseline_ignores_past_outage(
    spark, tmp_path
):
    volumes = dict.fromkeys(range(4 * 24), 40) | {
        5: 0,
        72 + 5: 0,
        72 + 6: 300,
        72 + 7: 44,
    }
    timestamps = [at(hour) for hour, volume in volumes.items() for _ in range(volume)]
    send(
        tmp_path / "in",
        [
            message(offset, None, timestamp)
            for offset, timestamp in enumerate(timestamps)
        ],
    )
    topics = {"cases": "in"}
    brokers = f"folder:{tmp_path}"
    baseline_path = str(tmp_path / "volumes")
    learning.learn_topic_volumes(spark, topics, brokers, at(72), baseline_path)
    hourly_df = learning.flag_volume_anomalies(
        spark, topics, brokers, at(72), at(96), baseline_path
    )
    assert rows(hourly_df.select("expected").distinct()) == to_row_multiset((40.0,))
    assert rows(
        hourly_df.filter("anomalous").select("hour_start", "messages")
    ) == to_row_multiset((at(77), 0), (at(78), 300))
