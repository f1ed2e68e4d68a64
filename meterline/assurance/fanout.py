"""Fan-out and date shifts caused by the many-to-many join, and a nearest-record attribution that avoids both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.clock import extract_label_date
from meterline.functions.measures import flow_bytes, safe_divide, total
from meterline.operators.matching import match_all_flows
from meterline.operators.timeline import count_matches, nearest_match
from meterline.sources.raw import Sources


def fanout_by_hour(spark: SparkSession, raw_location: str) -> DataFrame:
    """Report the join's byte inflation factor and the number of matches to next-hour records, per region and hour."""
    sources = Sources(spark, raw_location)
    flow_count = F.col("flows")
    match_count = F.col("matches")
    hourly_totals = (
        count_matches(sources.flows(), sources.records())
        .groupBy("region", "event_date_hour")
        .agg(
            total(flow_count).alias("flows"),
            total(F.when(match_count > 0, flow_count)).alias("matched_flows"),
            total(flow_count * match_count).alias("matches"),
            total(flow_count * F.col("next_hour_matches")).alias("next_hour_matches"),
            total(F.when(match_count > 0, flow_bytes())).alias("matched_bytes"),
            total(flow_bytes() * match_count).alias("joined_bytes"),
        )
    )
    return hourly_totals.withColumn(
        "inflation", safe_divide("joined_bytes", "matched_bytes")
    )


def daily_date_spill(spark: SparkSession, raw_location: str) -> DataFrame:
    """Break down each day's flows by their date in the daily table, which takes its date from the quota record."""
    matches = match_all_flows(Sources(spark, raw_location))
    date_totals = matches.groupBy(
        extract_label_date().alias("flow_day"), "event_date"
    ).agg(F.count("*").alias("matches"), total(flow_bytes()).alias("bytes"))
    return date_totals.withColumn(
        "share",
        F.col("matches") / F.sum("matches").over(Window.partitionBy("flow_day")),
    )


def nearest_record_attribution(spark: SparkSession, raw_location: str) -> DataFrame:
    """Sum daily volumes per subscriber and package, attributing each flow once: to its nearest matching record, or to null."""
    sources = Sources(spark, raw_location)
    attributed = nearest_match(sources.flows(), sources.records(), "quota_name")
    sums = [F.sum(name).alias(name) for name in ("flows", "vol_inc", "vol_out")]
    return attributed.groupBy(
        "msisdn", extract_label_date().alias("day"), "reserved_2", "quota_name"
    ).agg(*sums)
