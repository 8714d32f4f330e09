"""Plans that analyse the case reports by place."""

from pyspark.sql import DataFrame, SparkSession

from feedworks.feeds.cases import LOCATION_KEY
from feedworks.jobs import analyses
from feedworks.plans.sandbox import Sandbox


def country_daily_totals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Forward-fill each place's irregularly reported running totals, and sum them into daily totals per country."""
    sandbox = Sandbox(spark, snapshot)
    return analyses.country_daily_totals(
        spark,
        sandbox.source("case_messages"),
        sandbox.brokers,
        sandbox.source("country_lookup"),
    )


def top_growth_places(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank the ten places with the fastest current growth in each country."""
    sandbox = Sandbox(spark, snapshot)
    return analyses.top_growth_places(
        spark,
        sandbox.source("case_messages"),
        sandbox.brokers,
        sandbox.source("country_lookup"),
    )


def hotspot_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster places growing by at least 5 cases a day into connected components, linking those up to 10 km apart."""
    sandbox = Sandbox(spark, snapshot)
    return analyses.hotspot_clusters(
        spark, sandbox.source("case_messages"), sandbox.brokers
    )


def place_alias_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store and return the lookup that maps each place's spelling variants and renames to its canonical name."""
    sandbox = Sandbox(spark, snapshot)
    analyses.store_place_aliases(
        spark, sandbox.source("case_messages"), sandbox.brokers, sandbox.path("aliases")
    )
    return sandbox.keyed_table("aliases", LOCATION_KEY).read()


def approx_reporting_places(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store a summary per day and country, and estimate the distinct count of reporting places from those alone."""
    sandbox = Sandbox(spark, snapshot)
    analyses.summarise_reporting_places(
        spark,
        sandbox.source("case_messages"),
        sandbox.brokers,
        sandbox.path("summaries"),
    )
    return analyses.estimate_reporting_places(spark, sandbox.path("summaries"))
