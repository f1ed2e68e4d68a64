"""Reports on enriched usage. As in the daily table, a flow is counted once per matching quota record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.measures import EXHAUSTED, flow_bytes, safe_divide, total
from meterline.operators.matching import match_all_flows
from meterline.scratch import materialize
from meterline.sizing import bounded_tasks
from meterline.sources.raw import Sources

AREA_COLUMNS = ("provinsi", "kabupaten", "kecamatan")

# Area level names, indexed by the number of AREA_COLUMNS in the grouping set.
AREA_LEVELS = ("nation", "province", "regency", "district")


def top_applications_by_province(
    spark: SparkSession, raw_location: str, places: int = 10
) -> DataFrame:
    """Return the top `places` applications by traffic per date and province, breaking ties by ascending name."""
    sources = Sources(spark, raw_location)
    matches_df = match_all_flows(sources).filter(F.isnotnull("application"))
    applications_df = matches_df.groupBy("event_date", "provinsi", "application").agg(
        total(flow_bytes()).alias("bytes"),
        F.count_distinct("msisdn").alias("subscribers"),
    )
    rank_window = Window.partitionBy("event_date", "provinsi").orderBy(
        F.desc("bytes"), "application"
    )
    ranked_df = _aggregate_matches(sources, applications_df).withColumn(
        "place", F.row_number().over(rank_window)
    )
    top_df = ranked_df.filter(F.col("place") <= places)
    return top_df.select(
        "event_date", "provinsi", "place", "application", "bytes", "subscribers"
    )


def area_usage_subtotals(spark: SparkSession, raw_location: str) -> DataFrame:
    """Roll up bytes, charged usage and subscribers per date at district, regency, province and national level."""
    sources = Sources(spark, raw_location)
    # Pre-aggregate per subscriber so that the four grouping sets expand these totals instead of every match.
    subscriber_totals_df = (
        match_all_flows(sources)
        .groupBy("event_date", *AREA_COLUMNS, "msisdn")
        .agg(
            total(flow_bytes()).alias("bytes"),
            total("quota_usage").alias("quota_usage"),
        )
    )
    grouping_sets = [
        ["event_date", *AREA_COLUMNS[:depth]] for depth in range(len(AREA_LEVELS))
    ]
    depth = len(AREA_COLUMNS) - F.bit_count(F.grouping_id())
    subtotals_df = subscriber_totals_df.groupingSets(
        grouping_sets, "event_date", *AREA_COLUMNS
    ).agg(
        F.get(F.lit(list(AREA_LEVELS)), depth).alias("area_level"),
        F.sum("bytes").alias("bytes"),
        F.sum("quota_usage").alias("quota_usage"),
        F.count_distinct("msisdn").alias("subscribers"),
    )
    return _aggregate_matches(sources, subtotals_df).select(
        "event_date", "area_level", *AREA_COLUMNS, "bytes", "quota_usage", "subscribers"
    )


def package_category_mix(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return traffic, subscribers and bytes used with an exhausted quota per data package and application category."""
    sources = Sources(spark, raw_location)
    matches_df = match_all_flows(sources)
    category_usage_df = matches_df.groupBy("quota_name", "application_category").agg(
        total(flow_bytes()).alias("bytes"),
        F.count_distinct("msisdn").alias("subscribers"),
        total(F.when(F.col("quota_status") == EXHAUSTED, flow_bytes())).alias(
            "exhausted_bytes"
        ),
    )
    package_bytes = F.sum("bytes").over(Window.partitionBy("quota_name"))
    return _aggregate_matches(sources, category_usage_df).withColumn(
        "share", safe_divide("bytes", package_bytes)
    )


def _aggregate_matches(sources: Sources, aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregation of matches with a bounded task size.

    Counting distinct subscribers shuffles about one row per flow, so tasks are sized from the flow count.
    """
    with bounded_tasks(sources.spark, sources.flows().count()):
        return materialize(aggregated_df)
