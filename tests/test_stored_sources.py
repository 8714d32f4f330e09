"""Tests that audits and analyses return the same results from stored tables and real buckets as from a snapshot."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from feedworks.jobs import analyses
from tests.support import at, to_row_multiset, make_case_report, message, rows, send

BUCKETS = ["drop-daily", "drop-geo", "drop-regional", "drop-text", "drop-travel"]


def test_summaries_cover_period_after_source_messages_expire(spark, tmp_path):
    observations = [("Alda", 0), ("Bel", 0), ("Alda", 24), ("Cor", 24), ("Dun", 48)]
    messages = [
        message(offset, make_case_report(place), at(hours))
        for offset, (place, hours) in enumerate(observations)
    ]
    table_path = str(tmp_path / "summaries")
    for topic, retained_messages in (("before", messages[:3]), ("after", messages[1:])):
        send(tmp_path / topic, retained_messages)
        analyses.summarise_reporting_places(
            spark, topic, f"folder:{tmp_path}", table_path
        )
    two_day_estimates_df = analyses.estimate_reporting_places(
        spark, table_path, last_day=date(2024, 3, 5)
    )
    assert rows(
        two_day_estimates_df.filter("arrival_date IS NULL AND country_code IS NULL")
    ) == to_row_multiset((None, None, 4, 3))
