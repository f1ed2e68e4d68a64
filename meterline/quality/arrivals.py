"""Partition completeness and late-arriving data reports for the raw hourly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.clock import (
    SECONDS_PER_HOUR,
    compact_second,
    hour_label,
    label_hour,
    period_index,
    spaced_second,
)
from meterline.functions.measures import total
from meterline.operators.grids import explode_range
from meterline.operators.matching import LABEL_TOLERANCE_HOURS
from meterline.operators.prepare import filter_valid_labels
from meterline.scratch import materialize
from meterline.sources.raw import QUOTA_TABLE, Sources, flow_table, union_all


def rows_per_hour(sources: Sources) -> DataFrame:
    """Return the row `count` per hourly table (`source`) and valid partition hour (`hour`)."""
    labels_df = union_all(
        df.select(F.lit(name).alias("source"), "event_date_hour")
        for name, df in sources.hourly_tables().items()
    )
    return filter_valid_labels(
        labels_df.groupBy("source", "event_date_hour").count()
    ).drop("event_date_hour")


def partition_completeness(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return each table's row count and each region's load readiness per hour, including missing hours.

    A region is ready when it has flows for the hour and quota records exist for that hour and both adjacent hours.
    Loading earlier silently drops matches.
    """
    sources = Sources(spark, raw_location)
    counts_df = materialize(rows_per_hour(sources))
    bounds_df = counts_df.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    calendar_df = explode_range(
        bounds_df, F.col("first"), F.col("last"), "hour"
    ).select("hour", F.lit(True).alias("listed"))

    hour = F.col("hour")
    record_hours_df = counts_df.filter(F.col("source") == QUOTA_TABLE)
    coverage_df = explode_range(
        record_hours_df,
        hour - LABEL_TOLERANCE_HOURS,
        hour + LABEL_TOLERANCE_HOURS,
        "served",
    )
    coverage_df = coverage_df.select(
        F.col("served").alias("hour"), F.lit(True).alias("record_hour")
    )

    tables = {region: flow_table(region) for region in sources.regions} | {
        "quota": QUOTA_TABLE
    }
    combined_df = calendar_df.unionByName(
        counts_df, allowMissingColumns=True
    ).unionByName(coverage_df, allowMissingColumns=True)
    hourly_df = combined_df.groupBy("hour").agg(
        F.bool_or("listed").alias("listed"),
        (F.count("record_hour") == 2 * LABEL_TOLERANCE_HOURS + 1).alias("has_records"),
        *(
            total(F.when(F.col("source") == name, F.col("count"))).alias(f"{key}_rows")
            for key, name in tables.items()
        ),
    )
    return hourly_df.filter("listed").select(
        hour_label(hour).alias("event_date_hour"),
        *(f"{key}_rows" for key in tables),
        *(
            ((F.col(f"{region}_rows") > 0) & hourly_df.has_records).alias(
                f"{region}_ready"
            )
            for region in sources.regions
        ),
    )


def arrival_delay_profile(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the row count and cumulative share per table and delay (partition hour minus event hour)."""

    def compute_delays(name: str, df: DataFrame) -> DataFrame:
        event_time = (
            spaced_second("time_text")
            if name == QUOTA_TABLE
            else compact_second("timestamp_text")
        )
        return df.select(
            F.lit(name).alias("source"),
            (label_hour() - period_index(event_time, SECONDS_PER_HOUR)).alias(
                "delay_hours"
            ),
        )

    tables = Sources(spark, raw_location).hourly_tables()
    counts_df = (
        union_all(compute_delays(name, df) for name, df in tables.items())
        .groupBy("source", "delay_hours")
        .count()
    )
    valid_count = F.when(F.col("delay_hours").isNotNull(), F.col("count"))
    source_window = Window.partitionBy("source")
    share = F.sum(valid_count).over(
        source_window.orderBy(F.asc_nulls_first("delay_hours"))
    ) / F.sum(valid_count).over(source_window)
    return counts_df.select(
        "source",
        "delay_hours",
        F.col("count").alias("row_count"),
        share.alias("cumulative_share"),
    )
