"""Test plans with no SQL equivalent against brute-force results, error bounds or held-out data."""

import math
import time
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from feedworks.plans import archives, enrichment, learning, loads, monitoring, places
from tests import brute_force
from tests.support import to_row_multiset, to_epoch_millis, query_shared_relations, rows

CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)


def test_hotspot_clusters_match_brute_force(spark, snapshot):
    hotspots = {
        (report["country_code"], report["location"]): (
            report["latitude"],
            report["longitude"],
        )
        for report in query_shared_relations(
            snapshot, "SELECT * FROM newest_reports WHERE velocity_confirmed >= 5"
        )
        if brute_force.is_valid_position(report["latitude"], report["longitude"])
    }
    clusters = brute_force.groups(
        list(hotspots),
        lambda a, b: brute_force.distance_km(hotspots[a], hotspots[b]) <= 10,
    )
    expected = [
        (location, code, *min(cluster), len(cluster))
        for cluster in clusters
        for code, location in cluster
    ]
    assert max(map(len, clusters)) > 2
    assert rows(places.hotspot_clusters(spark, str(snapshot))) == to_row_multiset(
        *expected
    )


def test_place_alias_groups_match_brute_force(spark, snapshot):
    message_counts = Counter()
    positions = defaultdict(set)
    for report in query_shared_relations(
        snapshot,
        "SELECT * FROM case_reports WHERE location <> '' AND country_code <> ''",
    ):
        place_key = report["country_code"], report["location"]
        message_counts[place_key] += 1
        if brute_force.is_valid_position(report["latitude"], report["longitude"]):
            positions[place_key].add((report["latitude"], report["longitude"]))
    expected = []
    for group in brute_force.groups(
        list(message_counts), lambda a, b: bool(positions[a] & positions[b])
    ):
        canonical_code, canonical_location = min(
            group, key=lambda place_key: (-message_counts[place_key], place_key)
        )
        expected += [
            (location, code, canonical_location, canonical_code, len(group))
            for code, location in group
        ]
    assert rows(places.place_alias_groups(spark, str(snapshot))) == to_row_multiset(
        *expected
    )


def test_upsert_keeps_latest_report_across_aliases_of_each_canonical_place(
    spark, snapshot
):
    aliases = places.place_alias_groups(spark, str(snapshot)).collect()
    canonical_keys = {
        (row.location, row.country_code): (row.main_location, row.main_country_code)
        for row in aliases
    }
    latest_by_place = {}
    oldest_first_sql = "SELECT * FROM newest_reports ORDER BY eventTimeLong, msg_time, msg_partition, msg_offset"
    for report in query_shared_relations(snapshot, oldest_first_sql):
        latest_by_place[canonical_keys[report["location"], report["country_code"]]] = (
            report["confirmed"],
            report["eventTimeLong"],
        )
    result_df = enrichment.upsert_cases_by_main_place(spark, str(snapshot))
    expected = [(*place_key, *values) for place_key, values in latest_by_place.items()]
    assert rows(
        result_df.select("location", "country_code", "confirmed", "eventTimeLong")
    ) == to_row_multiset(*expected)


def test_approx_distinct_place_counts_are_within_tolerance(spark, snapshot):
    reports_by_group = defaultdict(list)
    for report in query_shared_relations(
        snapshot,
        "SELECT * FROM case_reports WHERE location <> '' AND country_code <> ''",
    ):
        day = report["msg_time"].astimezone(UTC).date()
        code = report["country_code"]
        for group in ((day, code), (day, None), (None, code), (None, None)):
            reports_by_group[group].append((code, report["location"]))
    result = places.approx_reporting_places(spark, str(snapshot)).collect()
    assert Counter((row.arrival_date, row.country_code) for row in result) == Counter(
        reports_by_group.keys()
    )
    for row in result:
        reports = reports_by_group[row.arrival_date, row.country_code]
        assert row.reports == len(reports)
        assert abs(row.places - len(set(reports))) <= max(2, 0.05 * len(set(reports)))


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, snapshot):
    lags_by_date = defaultdict(list)
    for report in query_shared_relations(
        snapshot, "SELECT * FROM case_reports WHERE eventTimeLong >= 0"
    ):
        lags_by_date[report["msg_time"].astimezone(UTC).date()].append(
            to_epoch_millis(report["msg_time"]) - report["eventTimeLong"]
        )
    result = monitoring.ingest_lag_quantiles(spark, str(snapshot)).collect()
    assert {row.arrival_date: row.reports for row in result} == {
        day: len(values) for day, values in lags_by_date.items()
    }
    for row in result:
        sorted_lags = sorted(lags_by_date[row.arrival_date])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert estimate in sorted_lags
            assert (
                bisect_left(sorted_lags, estimate) <= (quantile + 0.002) * row.reports
            )
            assert (
                bisect_right(sorted_lags, estimate) >= (quantile - 0.002) * row.reports
            )


def test_all_locations_are_archived_with_run_timestamp(spark, snapshot):
    start_time = time.time()
    archive_df = archives.archive_stamped_locations(spark, str(snapshot))
    expected = [
        (report["location"],)
        for report in query_shared_relations(
            snapshot, "SELECT location FROM case_reports"
        )
    ]
    assert rows(archive_df.select("location")) == to_row_multiset(*expected)
    ((insert_time_micros,),) = (
        archive_df.select(F.unix_micros("insert_timestamp")).distinct().collect()
    )
    assert start_time <= insert_time_micros / 1e6 <= time.time()


def test_all_travel_notices_are_loaded_with_same_timestamp(spark, snapshot):
    start_time = int(time.time())
    archive_df = loads.load_travel_notices(spark, str(snapshot))
    expected = [
        (notice["location"], notice["data"])
        for notice in query_shared_relations(snapshot, "SELECT * FROM travel_records")
    ]
    assert rows(archive_df.select("location", "data")) == to_row_multiset(*expected)
    ((insert_time,),) = archive_df.select("insert_date").distinct().collect()
    assert start_time <= insert_time <= time.time()


def test_all_held_out_payments_are_scored(spark, snapshot):
    held_out = [
        payment
        for payment in query_shared_relations(snapshot, "SELECT * FROM card_payments")
        if payment["msg_time"] >= CUTOFF
    ]
    expected = [
        (
            p["msg_partition"],
            p["msg_offset"],
            p["flag"] if p["flag"] in (0, 1) else None,
        )
        for p in held_out
    ]
    scores_df = learning.score_card_fraud(spark, str(snapshot))
    assert rows(scores_df.drop("score")) == to_row_multiset(*expected)
    assert all(0 <= row.score <= 1 for row in scores_df.collect())


def test_fraud_scores_meet_auc_threshold_on_held_out_data(spark, data_dir):
    scores = learning.score_card_fraud(spark, str(data_dir / "sf0.1")).collect()
    non_fraud_scores = sorted(row.score for row in scores if row.label == 0)
    ranks = [
        bisect_left(non_fraud_scores, row.score)
        + bisect_right(non_fraud_scores, row.score)
        for row in scores
        if row.label == 1
    ]
    roc_auc = sum(ranks) / (2 * len(ranks) * len(non_fraud_scores))
    assert roc_auc >= 0.78


def test_forecasts_cover_each_series_and_are_non_decreasing(spark, snapshot):
    confirmed_sql = "SELECT * FROM daily_values WHERE count_type = 'Confirmed' AND type_count IS NOT NULL"
    confirmed = query_shared_relations(snapshot, confirmed_sql)
    totals = {
        (row["country"], row["province"], row["report_date"]): row["type_count"]
        for row in confirmed
    }
    forecast_dates = [date(2024, 4, day) for day in range(7, 14)]
    expected = [
        (country, province, day, total, totals.get((country, province, day)))
        for (country, province, report_date), total in totals.items()
        if report_date == date(2024, 4, 6)
        for day in forecast_dates
    ]
    forecasts_df = learning.forecast_daily_counts(spark, str(snapshot))
    assert expected and rows(forecasts_df.drop("forecast")) == to_row_multiset(
        *expected
    )
    previous_forecasts = {}
    for row in forecasts_df.orderBy("forecast_date").collect():
        assert math.isfinite(row.forecast) and row.forecast >= previous_forecasts.get(
            (row.country, row.province), row.last_count
        )
        previous_forecasts[row.country, row.province] = row.forecast


def test_forecast_error_is_at_most_half_of_naive_baseline(spark, data_dir):
    held_out = (
        learning.forecast_daily_counts(spark, str(data_dir / "sf0.1"))
        .dropna(subset="actual")
        .collect()
    )
    error = sum(abs(row.forecast - row.actual) for row in held_out)
    assert error <= 0.5 * sum(abs(row.last_count - row.actual) for row in held_out)


def _get_hourly_counts(snapshot) -> Counter:
    message_hours_sql = "SELECT feed, make_timestamptz(epoch_us(msg_time) // 3600000000 * 3600000000) AS hour FROM all_messages"
    return Counter(
        (row["feed"], row["hour"])
        for row in query_shared_relations(snapshot, message_hours_sql)
    )


def test_all_held_out_hours_have_message_count_and_anomaly_flag(spark, snapshot):
    counts = _get_hourly_counts(snapshot)
    hourly_rows = (
        learning.flag_volume_anomalies(spark, str(snapshot)).toArrow().to_pylist()
    )
    assert (
        len({(row["feed"], row["hour_start"]) for row in hourly_rows})
        == len(hourly_rows)
        == 5 * 14 * 24
    )
    for row in hourly_rows:
        assert row["messages"] == counts[row["feed"], row["hour_start"]]
        assert 0 <= row["expected"] < math.inf and row["anomalous"] is not None


def test_volume_model_outperforms_mean_baseline_and_detects_outage(spark, data_dir):
    counts = _get_hourly_counts(data_dir / "sf0.1")
    training_counts = [
        count
        for (feed, hour), count in counts.items()
        if feed == "case_messages" and hour < CUTOFF
    ]
    hourly_mean = sum(training_counts) / (28 * 24)
    hourly_rows = (
        learning.flag_volume_anomalies(spark, str(data_dir / "sf0.1"))
        .filter("feed = 'case_messages'")
        .collect()
    )
    error = sum(abs(row.messages - row.expected) for row in hourly_rows)
    assert error < sum(abs(row.messages - hourly_mean) for row in hourly_rows)
    outliers = [
        row
        for row in hourly_rows
        if row.expected >= 30 and not 0.2 <= row.messages / row.expected <= 5
    ]
    assert outliers and all(row.anomalous for row in outliers)
    assert not any(
        row.anomalous
        for row in hourly_rows
        if abs(row.messages - row.expected) <= 0.1 * row.expected
    )
