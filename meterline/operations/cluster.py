"""Cluster resource usage reports, built from dumps that may contain multiple snapshots of each application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.clock import (
    SECONDS_PER_HOUR,
    hour_label,
    period_index,
    spaced_second,
)
from meterline.functions.measures import coalesce_zero, total
from meterline.operators.grids import explode_range
from meterline.operators.merge import greatest_per_key
from meterline.scratch import new_scratch_path
from meterline.sources.dumps import read_app_dumps, write_app_dump
from meterline.sources.raw import Sources

# The finish time that the cluster manager reports for an application that is still running.
UNFINISHED_TIME_SENTINEL = "1970-01-01 00:00:00"

_SNAPSHOT_ORDER_COLUMNS = (
    "elapsed_time",
    "finished_time",
    "vcore_seconds",
    "memory_seconds",
    "started_time",
    "app_user",
    "application_type",
)


def daily_cluster_usage(apps: DataFrame) -> DataFrame:
    """Aggregate resource usage by start day, user and application type, using each application's latest snapshot."""
    latest = greatest_per_key(apps, ["app_id"], _SNAPSHOT_ORDER_COLUMNS)
    return latest.groupBy(
        F.substring("started_time", 1, 10).alias("day"), "app_user", "application_type"
    ).agg(
        F.count("*").alias("apps"),
        F.count_if(F.col("finished_time") == UNFINISHED_TIME_SENTINEL).alias("running"),
        total("elapsed_time").alias("elapsed_minutes"),
        total("memory_seconds").alias("memory_seconds"),
        total("vcore_seconds").alias("vcore_seconds"),
    )


def cluster_usage_job(spark: SparkSession, raw_location: str) -> DataFrame:
    """Export the application list as CSV dumps, read them back and aggregate usage by day, user and application type."""
    dump_dir = new_scratch_path(spark, "app-dumps")
    write_app_dump(Sources(spark, raw_location).cluster_apps(), dump_dir)
    return daily_cluster_usage(read_app_dumps(spark, dump_dir, line_end="\n"))


def cluster_hourly_load(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the hourly application count, peak concurrency and prorated vcore-seconds of finished applications.

    Runs are split at hour boundaries, so the sweep line processes each hour independently, with at most 3,601
    distinct timestamps.
    """
    snapshots = Sources(spark, raw_location).cluster_apps()
    intervals = snapshots.select(
        "app_id",
        spaced_second("finished_time").alias("finish"),
        spaced_second("started_time").alias("start"),
        coalesce_zero("vcore_seconds").alias("vcore_seconds"),
    )
    start = F.col("start")
    finish = F.col("finish")
    hour = F.col("hour")
    apps = greatest_per_key(
        intervals.filter(finish > start),
        ["app_id"],
        ["finish", "start", "vcore_seconds"],
    )
    segments = explode_range(
        apps,
        period_index(start, SECONDS_PER_HOUR),
        period_index(finish - 1, SECONDS_PER_HOUR),
        "hour",
    )

    segment_start = F.greatest(start, hour * SECONDS_PER_HOUR)
    segment_end = F.least(finish, (hour + 1) * SECONDS_PER_HOUR)
    prorated_usage = F.col("vcore_seconds") * (
        (segment_end - segment_start) / (finish - start)
    )
    boundary_events = F.stack(
        F.lit(2),
        segment_start,
        F.lit(1),
        prorated_usage,
        segment_end,
        F.lit(-1),
        F.lit(0.0),
    )
    deltas = (
        segments.select("hour", boundary_events.alias("second", "change", "used"))
        .groupBy("hour", "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("new"),
            F.sum("used").alias("used"),
        )
    )
    concurrency = deltas.withColumn(
        "running", F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    )
    hourly_load = concurrency.groupBy("hour").agg(
        F.sum("new").alias("apps"),
        F.max("running").alias("peak_apps"),
        F.sum("used").alias("vcore_seconds"),
    )
    return hourly_load.select(
        hour_label(hour).alias("hour_label"), "apps", "peak_apps", "vcore_seconds"
    )
