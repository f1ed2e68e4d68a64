"""Groups of subscribers who share client IP addresses, such as households, offices and resellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.clock import extract_label_date
from meterline.functions.measures import is_non_empty
from meterline.operators.graphs import connected_components
from meterline.operators.skew import with_group_aggregate
from meterline.scratch import materialize
from meterline.sources.raw import Sources

# An address with more subscribers than this in one day is treated as a placeholder (e.g. 0.0.0.0) and yields no edges.
MAX_SUBSCRIBERS_PER_ADDRESS = 10


def shared_address_edges(flows_df: DataFrame) -> DataFrame:
    """Build an edge from each subscriber to the smallest MSISDN with the same address and day.

    This gives the same connected components as linking every pair.
    """
    daily_addresses_df = (
        flows_df.filter(is_non_empty("client_ip"))
        .select("client_ip", extract_label_date().alias("day"), "msisdn")
        .distinct()
    )
    address_window = Window.partitionBy("client_ip", "day")
    # One subscriber over the limit is enough to detect a placeholder, and Spark applies this limit before the shuffle.
    ranked_df = daily_addresses_df.withColumn(
        "number", F.row_number().over(address_window.orderBy("msisdn"))
    )
    edges_df = ranked_df.filter(
        F.col("number") <= MAX_SUBSCRIBERS_PER_ADDRESS + 1
    ).select(
        F.col("msisdn").alias("source"),
        F.min("msisdn").over(address_window).alias("target"),
        F.count("*").over(address_window).alias("sharers"),
    )
    return edges_df.filter(F.col("sharers") <= MAX_SUBSCRIBERS_PER_ADDRESS).drop(
        "sharers"
    )


def shared_address_groups(spark: SparkSession, raw_location: str) -> DataFrame:
    """Assign each subscriber to a connected component of the shared-address graph, using its smallest MSISDN as ID."""
    flows_df = Sources(spark, raw_location).flows().filter(is_non_empty("msisdn"))
    components_df = connected_components(shared_address_edges(flows_df)).toDF(
        "msisdn", "root"
    )
    subscribers_df = (
        flows_df.select("msisdn").distinct().join(components_df, "msisdn", "left")
    )
    members_df = materialize(
        subscribers_df.select("msisdn", F.coalesce("root", "msisdn").alias("group_id"))
    )
    with_size_df = with_group_aggregate(
        members_df, "group_id", "group_size", F.lit(1), F.sum
    )
    return with_size_df.select("msisdn", "group_id", "group_size")
