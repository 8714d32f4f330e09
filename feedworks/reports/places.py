"""Clustering, alias resolution and distinct counts for reporting locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.feeds.cases import (
    CASE_REPORTS,
    LOCATION_KEY,
    COORDINATE_COLUMNS,
    has_location_key,
    newest_reports,
)
from feedworks.functions.geo import is_valid_position
from feedworks.functions.times import utc_day
from feedworks.operators.graph import with_groups
from feedworks.operators.lookup import enrich
from feedworks.operators.proximity import link_within_radius
from feedworks.scratch import pin

# Sketches of 2 ** 14 buckets have a standard error of 0.8%, and are exact in practice for small counts.
_HLL_LG_CONFIG_K = 14


def hotspot_clusters(
    messages: DataFrame, min_velocity: int, radius_km: float
) -> DataFrame:
    """Cluster locations whose latest report meets ``min_velocity``, linking those within ``radius_km`` of each other.

    Each cluster is a connected component, labeled by its member with the smallest country code and location.
    """
    latest = newest_reports(messages, [*COORDINATE_COLUMNS, "velocity_confirmed"])
    hotspots = latest.filter(F.col("velocity_confirmed") >= min_velocity).select(
        *LOCATION_KEY, *COORDINATE_COLUMNS
    )
    nodes, edges = link_within_radius(hotspots, radius_km)
    return with_groups(nodes, edges, F.struct("country_code", "location")).select(
        *LOCATION_KEY,
        F.col("leader.country_code").alias("cluster_country_code"),
        F.col("leader.location").alias("cluster_location"),
        F.col("group_size").alias("cluster_size"),
    )


def place_alias_groups(messages: DataFrame) -> DataFrame:
    """Map each reported location name to its canonical name, across renames and coordinate changes.

    Names that ever reported the same coordinates are aliases. The canonical name is the one with the most messages.
    """
    reports = CASE_REPORTS.parse(messages, [*LOCATION_KEY, *COORDINATE_COLUMNS]).filter(
        has_location_key()
    )
    valid_coords = [
        F.when(is_valid_position(), F.col(name)).alias(name)
        for name in COORDINATE_COLUMNS
    ]
    report_counts = pin(
        reports.groupBy(*LOCATION_KEY, *valid_coords)
        .count()
        .withColumn("node", F.to_json(F.array(*LOCATION_KEY)))
    )

    # Link each name to one anchor node per position, which connects them all without generating every pair.
    with_coords = report_counts.dropna(subset=list(COORDINATE_COLUMNS))
    anchors = with_coords.groupBy(*COORDINATE_COLUMNS).agg(
        F.min("node").alias("dst"), F.count("*").alias("names")
    )
    edges = enrich(
        with_coords.withColumnRenamed("node", "src"),
        pin(anchors.filter("names > 1")),
        COORDINATE_COLUMNS,
        "inner",
    )

    nodes = report_counts.groupBy(*LOCATION_KEY, "node").agg(
        F.sum("count").alias("messages")
    )
    return with_groups(
        nodes,
        edges,
        F.struct((-F.col("messages")).alias("rank"), "country_code", "location"),
    ).select(
        *LOCATION_KEY,
        F.col("leader.location").alias("main_location"),
        F.col("leader.country_code").alias("main_country_code"),
        "group_size",
    )


def daily_place_summaries(messages: DataFrame) -> DataFrame:
    """Compute a ``reports`` count and a HyperLogLog ``sketch`` of locations per arrival date and country."""
    reports = CASE_REPORTS.parse(messages, LOCATION_KEY, keep=["msg_time"]).filter(
        has_location_key()
    )
    grouped = reports.groupBy(utc_day("msg_time").alias("arrival_date"), "country_code")
    return grouped.agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg(F.xxhash64(*LOCATION_KEY), _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_reporting_places(summaries: DataFrame) -> DataFrame:
    """Merge daily summaries to estimate distinct locations per day and country, per day, per country and overall.

    Filter the summaries first to restrict the date range.
    """
    distinct_locations = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "places"
    )
    return summaries.cube("arrival_date", "country_code").agg(
        F.sum("reports").alias("reports"), distinct_locations
    )
