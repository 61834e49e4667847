"""The flown route network: components, hub ranking and two-leg reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.graph import connected_components, pagerank, reach_counts


def _routes(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def airport_network_components(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Connected parts of the flown network: each airport's smallest connected code and part size."""
    nodes = airports.select(F.col("iata").alias("id"))
    labels = connected_components(nodes, _routes(facts).select("src", "dst"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("id").alias("iata"), "component", "component_size")


def airport_hub_rank(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Airports by flight-weighted PageRank score, with their position."""
    nodes = airports.select(F.col("iata").alias("id"))
    scores = pagerank(nodes, _routes(facts))
    # One row per airport: ranking the dimension-sized score table.
    w = Window.orderBy(F.desc("score"), F.asc("id"))
    return scores.select(F.col("id").alias("iata"), "score", F.row_number().over(w).alias("position"))


def reachable_within_two_legs(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport: other airports reachable with one leg, and with one or two legs."""
    nodes = airports.select(F.col("iata").alias("id"))
    out = reach_counts(nodes, _routes(facts).select("src", "dst"))
    return out.select(F.col("id").alias("iata"), "one_leg", "within_two")
