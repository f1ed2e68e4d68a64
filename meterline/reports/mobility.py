"""Subscriber locations and movement between cells. Partition hours, regions and duplicates do not affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_index
from meterline.functions.measures import argmax_by, is_non_empty
from meterline.operators.graphs import page_rank, propagate_labels
from meterline.operators.prepare import filter_valid_flow_times
from meterline.operators.sequences import with_lag
from meterline.operators.skew import with_group_aggregate
from meterline.scratch import materialize
from meterline.sources.raw import Sources

# The first and last hour of the day that count as daytime.
DAYTIME_HOURS = (8, 17)


def cell_observations(flows_df: DataFrame) -> DataFrame:
    """Return the subscriber, cell and event time in seconds of every flow that has all three."""
    located_df = flows_df.filter(is_non_empty("msisdn") & is_non_empty("location"))
    return filter_valid_flow_times(located_df).select("msisdn", "location", "second")


def moves(flows_df: DataFrame) -> DataFrame:
    """Return one row per cell change between a subscriber's consecutive observations.

    If a subscriber is seen in several cells within the same second, the smallest cell ID is used.
    """
    positions_df = (
        cell_observations(flows_df)
        .groupBy("msisdn", "second")
        .agg(F.min("location").alias("location"))
    )
    lagged_df = with_lag(
        positions_df,
        ["msisdn"],
        ["second"],
        period_index("second", SECONDS_PER_DAY),
        F.struct("location", "second"),
    )
    return lagged_df.filter(F.col("location") != F.col("previous.location")).select(
        "msisdn",
        F.col("previous.location").alias("from_cell"),
        F.col("location").alias("to_cell"),
        (F.col("second") - F.col("previous.second")).alias("seconds"),
    )


def subscriber_home_and_work(spark: SparkSession, raw_location: str) -> DataFrame:
    """Infer each subscriber's home cell (most night hours) and work cell (most daytime hours)."""
    observations_df = cell_observations(Sources(spark, raw_location).flows())
    visits_df = observations_df.select(
        "msisdn", "location", period_index("second", SECONDS_PER_HOUR).alias("hour")
    ).distinct()
    is_daytime = F.pmod("hour", F.lit(24)).between(*DAYTIME_HOURS)
    visit_counts_df = visits_df.groupBy("msisdn", "location").agg(
        F.count_if(~is_daytime).alias("home"), F.count_if(is_daytime).alias("work")
    )
    top_cell_aggs = []
    for cell_type in ("home", "work"):
        visited_cell = F.when(F.col(cell_type) > 0, F.col("location"))
        top_cell_aggs += [
            argmax_by(F.col(cell_type), visited_cell).alias(f"{cell_type}_cell"),
            F.max(cell_type).alias(f"{cell_type}_visits"),
        ]
    return visit_counts_df.groupBy("msisdn").agg(*top_cell_aggs)


def cell_moves(spark: SparkSession, raw_location: str) -> DataFrame:
    """Build the origin-destination table: moves, distinct subscribers and mean travel time per ordered cell pair."""
    return (
        moves(Sources(spark, raw_location).flows())
        .groupBy("from_cell", "to_cell")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("msisdn").alias("subscribers"),
            (F.sum("seconds") / F.count("*")).alias("mean_seconds"),
        )
    )


def cell_importance(spark: SparkSession, raw_location: str) -> DataFrame:
    """Score cells by PageRank on the move graph to measure how much subscriber movement converges on them."""
    edges_df = materialize(_build_move_graph(Sources(spark, raw_location)))
    inbound_moves_df = edges_df.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        page_rank(edges_df)
        .join(inbound_moves_df, "node", "left")
        .fillna(0, "moves_in")
        .withColumnRenamed("node", "location")
    )


def cell_communities(
    spark: SparkSession, raw_location: str, iterations: int = 10
) -> DataFrame:
    """Cluster cells into candidate tracking areas by label propagation on the move graph. Zone IDs are cell IDs."""
    zones_df = propagate_labels(
        _build_move_graph(Sources(spark, raw_location)), iterations
    ).toDF("location", "zone")
    return with_group_aggregate(zones_df, "zone", "zone_size", F.lit(1), F.sum).select(
        "location", "zone", "zone_size"
    )


def _build_move_graph(sources: Sources) -> DataFrame:
    return (
        moves(sources.flows())
        .groupBy("from_cell", "to_cell")
        .count()
        .toDF("source", "target", "weight")
    )
