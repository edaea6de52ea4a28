"""Approximate summaries and route-graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.text import trim_spaces
from aerolens.operators import base_tables as bt
from aerolens.operators import graphs as gr
from aerolens.operators import keywords as kw
from aerolens.operators import sketches as sk
from aerolens.plans.keywords import complaint_rows
from aerolens.plans.reports import valid_trip_rows
from aerolens.plans.tables import staged_valid
from aerolens.sources.tables import airlines, staged_reviews


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewer names (outer spaces removed) per airline."""
    staged = staged_reviews(spark, data_dir).select("airline", "name")
    return sk.approx_distinct(staged, "airline", trim_spaces("name"),
                              rsd=0.01, name="approx_reviewers")


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile rating per airline and year."""
    valid = staged_valid(spark, data_dir, "airline", "published_text")
    year = bt.date_parts(F.col("published_text"))["review_year"]
    rows = (valid.select("airline", year.alias("review_year"), "rating")
            .where(F.col("rating").isNotNull() & F.col("review_year").isNotNull()))
    return sk.approx_quantiles(rows, ["airline", "review_year"], "rating",
                               {"p50": 0.5, "p90": 0.9})


def approx_top_phrases(spark: SparkSession, data_dir: str,
                       share: float = 0.01) -> DataFrame:
    """Complaint phrases with at least ``share`` of all phrase entries."""
    entries = (kw.phrase_entries(complaint_rows(spark, data_dir))
               .where(F.col("phrase").isNotNull()
                      & (F.col("phrase") != kw.NO_MATCH)))
    return (sk.heavy_hitters(entries, "phrase", share)
            .select(F.col("item").alias("phrase"), "approx_n"))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.connected_components(*gr.route_graph(valid_trip_rows(spark, data_dir)))


def airline_route_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected city networks of each airline's own valid trips.

    Cities are qualified by airline (so two airlines' networks never merge)
    and the components are found in one run over all airlines.  Per airline:
    each city, the smallest city of its network and the network's size.
    """
    valid = staged_valid(spark, data_dir, "airline", "review_value")
    trip = bt.trip_fields()
    trips = (bt.with_trip_items(valid).select("airline", *[trip[c].alias(c) for c in
                                       ("traveller_type", "origin", "destination")])
             .where(F.col("origin").isNotNull()
                    & F.col("traveller_type").isin(*bt.TRAVELLER_TYPES)))
    sep = "\u0000"
    keyed = trips.select(
        F.concat_ws(sep, "airline", "origin").alias("origin"),
        F.when(F.col("destination").isNotNull(),
               F.concat_ws(sep, "airline", "destination")).alias("destination"))
    comps = gr.connected_components(*gr.route_graph(keyed))
    part = F.split(F.col("city"), sep, 2)
    return comps.select(
        F.get(part, 0).alias("airline"), F.get(part, 1).alias("city"),
        F.get(F.split(F.col("component"), sep, 2), 1).alias("component"),
        "component_size")


def city_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.random_surfer_scores(*gr.route_graph(valid_trip_rows(spark, data_dir)))


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest reviewed flights from every airline's hub to each city that can be reached.

    Follows the directed routes of valid trips; ``via`` is the last stop before the city.
    """
    hubs = airlines(spark, data_dir).select(F.col("hub_city").alias("origin"))
    _, links = gr.route_graph(valid_trip_rows(spark, data_dir))
    return gr.fewest_legs(hubs, links).withColumnRenamed("origin", "hub_city")
