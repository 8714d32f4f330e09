"""Test the relational operators against plain Python implementations, using skewed data with nulls and ties."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedworks.operators.changes import build_change_log
from feedworks.operators.history import build_version_history, join_as_of
from feedworks.operators.lookup import enrich
from feedworks.operators.ranking import latest_per_key, preview, top_per_key
from feedworks.operators.running import RunningAggregate, with_running_aggregates
from feedworks.scratch import pin
from tests.support import to_row_multiset, rows


@pytest.fixture
def skewed():
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 3 + [f"k{i}" for i in range(60)]
    return [
        (rng.choice(keys), position, rng.choice([None, *range(9)]))
        for position in rng.sample(range(999), 200)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_enrich_matches_standard_join(spark, at_any_size, skewed, how):
    lookup_rows = [
        ("hot", "one"),
        ("hot", "two"),
        ("HOT", "other case"),
        ("k1", None),
        (None, "null key"),
    ]
    expected = []
    for row in skewed:
        matches = [
            name for key, name in lookup_rows if key == row[0] and key is not None
        ]
        expected += [(*row, name) for name in matches or [None] * (how == "left")]
    facts_df = spark.createDataFrame(skewed, "key string, position int, value int")
    lookup_df = pin(spark.createDataFrame(lookup_rows, "key string, name string"))
    assert rows(enrich(facts_df, lookup_df, ["key"], how)) == to_row_multiset(*expected)


def test_enrich_matches_join_keys_of_different_types(spark, as_if_large):
    facts_df = spark.range(20).select(F.lit(1).alias("key"))
    lookup_df = spark.createDataFrame(
        [(1.0, "one"), (1.5, "more")], "key double, name string"
    )
    assert rows(enrich(facts_df, lookup_df, ["key"])) == Counter({(1, "one"): 20})


def test_running_aggregates_use_only_preceding_or_following_rows(
    spark, at_any_size, skewed
):
    expected = []
    for key, position, value in skewed:
        preceding = [
            v for k, p, v in skewed if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in skewed if k == key and p > position and v is not None
        ]
        total = sum(preceding) if preceding else None
        expected.append(
            (
                key,
                position,
                value,
                max(preceding, default=None),
                total,
                min(following, default=None),
            )
        )
    value = F.col("value")
    result_df = with_running_aggregates(
        spark.createDataFrame(skewed, "key string, position int, value int"),
        ["key"],
        ["position"],
        greatest=RunningAggregate(F.max, value),
        total=RunningAggregate(F.sum, value),
        least_later=RunningAggregate(F.min, value, over_later_rows=True),
    )
    assert rows(result_df) == to_row_multiset(*expected)


def test_explicit_slices_do_not_change_running_aggregates(spark, as_if_large, skewed):
    df = spark.createDataFrame(
        [*skewed, ("hot", None, 4), (None, None, 2)],
        "key string, position int, value int",
    )
    aggregates = {
        "total": RunningAggregate(F.sum, F.col("value")),
        "least_later": RunningAggregate(F.min, F.col("value"), True),
    }
    sliced_df = with_running_aggregates(
        df, ["key"], ["position"], F.floor(F.col("position") / 50), **aggregates
    )
    assert rows(sliced_df) == rows(
        with_running_aggregates(df, ["key"], ["position"], **aggregates)
    )


def test_latest_per_key_ranks_nulls_lowest_and_breaks_ties_by_remaining_columns(spark):
    changes = [
        (1, 5, "a"),
        (1, 5, "b"),
        (1, None, "z"),
        (1, 4, "z"),
        (None, None, None),
        (None, None, ""),
    ]
    quoted_columns_df = spark.createDataFrame(
        changes, "`a.id` int, time int, `b c` string"
    )
    latest_df = latest_per_key(
        quoted_columns_df, ["a.id"], ["time"], count_as="versions"
    )
    assert rows(latest_df) == to_row_multiset((1, 5, "b", 4), (None, None, "", 2))


def test_latest_per_key_supports_map_columns_and_key_only_tables(spark):
    changes_df = spark.createDataFrame(
        [(1, 1, {"a": 1}), (1, 2, {"b": 2})], "id int, time int, tags map<string,int>"
    )
    assert [
        row.tags for row in latest_per_key(changes_df, ["id"], ["time"]).collect()
    ] == [{"b": 2}]
    assert rows(latest_per_key(changes_df.select("id"), ["id"])) == to_row_multiset(
        (1,)
    )


def test_top_per_key_keeps_all_rows_of_groups_below_limit(spark):
    scores_df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 2), ("b", 9)], "key string, score int"
    )
    top_df = top_per_key(scores_df, ["key"], [F.desc("score")], 2, "rank")
    assert rows(top_df) == to_row_multiset(("a", 3, 1), ("a", 2, 2), ("b", 9, 1))


def test_preview_includes_total_row_count(spark):
    assert rows(preview(spark.range(100), 2, ["id"])) == to_row_multiset(
        (0, 100), (1, 100)
    )
    assert rows(preview(spark.range(0))) == to_row_multiset()


def test_version_history_tracks_all_changes_including_nulls_and_reverts(
    spark, at_any_size
):
    values = [None, None, "a", "a", "b", "a"]
    events_df = spark.createDataFrame(
        [("x", *time_and_value) for time_and_value in enumerate(values)],
        "key string, time int, v string",
    )
    assert rows(
        build_version_history(events_df, ["key"], "time", "v")
    ) == to_row_multiset(
        ("x", 1, None, 0, 2),
        ("x", 2, "a", 2, 4),
        ("x", 3, "b", 4, 5),
        ("x", 4, "a", 5, None),
    )


def test_as_of_join_treats_valid_from_as_inclusive(spark, at_any_size):
    changes = [("x", 2, "a"), ("x", 4, "b"), (None, 0, "c")]
    versions_df = spark.createDataFrame(changes, "key string, valid_from int, v string")
    expected = [
        ("x", 1, None),
        ("x", 2, "a"),
        ("x", 3, "a"),
        ("x", 4, "b"),
        ("x", None, None),
        (None, 5, None),
    ] * 2
    facts_df = spark.createDataFrame(
        [row[:2] for row in expected], "key string, time int"
    )
    assert rows(
        join_as_of(facts_df, versions_df, ["key"], "time", "then").select(
            "key", "time", "then.v"
        )
    ) == to_row_multiset(*expected)


def test_change_log_keeps_old_and_new_values(spark):
    schema = "id int, name string, score double"
    existing_df = spark.createDataFrame(
        [(1, None, float("nan")), (2, "b", 1.0), (3, None, None), (9, "kept", 0.0)],
        schema,
    )
    incoming_df = spark.createDataFrame(
        [(1, None, float("nan")), (2, "B", None), (3, None, 0.0), (4, None, None)],
        schema,
    )
    change_log_df = build_change_log(existing_df, incoming_df, ["id"])
    assert rows(
        change_log_df.select(
            "id",
            "change_type",
            "changed_columns",
            F.col("old.name").alias("was"),
            "new.name",
        )
    ) == to_row_multiset(
        (1, "unchanged", None, None, None),
        (2, "update", "name,score", "b", "B"),
        (3, "update", "score", None, None),
        (4, "insert", None, None, None),
    )
