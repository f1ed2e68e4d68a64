"""Duplicate row reports. Loading drops exact duplicates but keeps duplicates across partition hours or regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.operators.prepare import (
    FLOW_CONTENT_COLUMNS,
    fill_default_monitoring_key,
)
from meterline.operators.skew import broadcast_if_small
from meterline.sources.raw import QUOTA_TABLE, Sources, union_all


def count_duplicates_per_hour(df: DataFrame) -> DataFrame:
    """Per partition hour, count all rows, distinct rows, exact duplicates and distinct rows seen in an earlier hour."""
    content_columns = [name for name in df.columns if name != "event_date_hour"]
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    # Aggregating first limits each window partition to one row per hour, however many duplicates there are.
    first_seen_df = counts_df.withColumn(
        "first_label",
        F.min("event_date_hour").over(Window.partitionBy(*content_columns)),
    )
    return first_seen_df.groupBy("event_date_hour").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.col("copies") - 1).alias("exact_repeats"),
        F.count_if(F.col("event_date_hour") > F.col("first_label")).alias(
            "resent_rows"
        ),
    )


def repeated_rows_report(spark: SparkSession, raw_location: str) -> DataFrame:
    """Per table and hour, count the exact duplicates that loading drops and the resent rows that it keeps."""
    tables = Sources(spark, raw_location).hourly_tables()
    tables[QUOTA_TABLE] = fill_default_monitoring_key(tables[QUOTA_TABLE])
    return union_all(
        count_duplicates_per_hour(df).select(F.lit(name).alias("source"), "*")
        for name, df in tables.items()
    )


def cross_region_flows(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return flows logged by more than one region, with the earliest partition hour in each region.

    The union double-counts these flows. They are rare, so only an eight-byte hash of each row is shuffled to find
    candidates. Candidates are then compared on all content columns, so hash collisions do not affect the result.
    """
    sources = Sources(spark, raw_location)
    flows_df = sources.flows().withColumn(
        "fingerprint", F.xxhash64(*FLOW_CONTENT_COLUMNS)
    )
    region_index = F.array_position(F.lit(list(sources.regions)), F.col("region"))
    fingerprints_df = flows_df.groupBy("fingerprint").agg(
        (F.min(region_index) < F.max(region_index)).alias("shared")
    )
    candidates_df = flows_df.join(
        broadcast_if_small(fingerprints_df.filter("shared").select("fingerprint")),
        "fingerprint",
        "left_semi",
    )
    first_hour_aggs = [
        F.min(F.when(F.col("region") == region, F.col("event_date_hour"))).alias(
            f"{region}_hour"
        )
        for region in sources.regions
    ]
    distinct_flows_df = candidates_df.groupBy(*FLOW_CONTENT_COLUMNS).agg(
        *first_hour_aggs, (F.min(region_index) < F.max(region_index)).alias("shared")
    )
    return distinct_flows_df.filter("shared").drop("shared")
