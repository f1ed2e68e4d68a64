"""Network traffic reports by radio type, cell, application and hour, computed from deduplicated flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.clock import (
    SECONDS_PER_HOUR,
    format_epoch_day,
    hour_label,
    period_index,
)
from meterline.functions.measures import is_non_empty, flow_bytes, safe_divide, total
from meterline.operators.grids import explode_range, global_aggregate
from meterline.operators.prepare import filter_valid_labels, filter_valid_flow_times
from meterline.scratch import materialize
from meterline.sources.raw import Sources

GENERATIONS = ("2g", "3g", "4g", "5g")

# An hour is anomalous if its deviation from the baseline exceeds both this flow count and this share of the baseline.
ANOMALY_FLOWS = 5
ANOMALY_SHARE = 0.5

SERIES_KEYS = ("region", "application_category")


def radio_traffic_by_hour(spark: SparkSession, raw_location: str) -> DataFrame:
    """Pivot bytes per region and hour by radio generation (lowercase or uppercase `rat`) and add the 5G share."""
    rat = F.col("rat")
    generation = F.coalesce(
        *(F.when(rat.isin(name, name.upper()), name) for name in GENERATIONS),
        F.lit("other"),
    )
    pivot_values = (*GENERATIONS, "other")
    flows = (
        Sources(spark, raw_location)
        .flows()
        .distinct()
        .withColumn("generation", generation)
    )
    hourly = flows.groupBy("region", "event_date_hour").agg(
        *(
            total(F.when(F.col("generation") == value, flow_bytes())).alias(
                f"bytes_{value}"
            )
            for value in pivot_values
        )
    )
    return hourly.withColumn(
        "share_5g",
        safe_divide("bytes_5g", sum(F.col(f"bytes_{value}") for value in pivot_values)),
    )


def cell_busy_hour(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the busiest clock hour per cell and day by flow event time, breaking ties by the earliest hour."""
    flows = filter_valid_flow_times(
        Sources(spark, raw_location).flows().filter(is_non_empty("location")).distinct()
    )
    hourly = flows.groupBy(
        "location", period_index("second", SECONDS_PER_HOUR).alias("hour")
    ).agg(
        total(flow_bytes()).alias("bytes"),
        F.count_distinct("msisdn").alias("subscribers"),
    )
    daily = hourly.groupBy("location", period_index("hour", 24).alias("day")).agg(
        F.min(F.struct(-F.col("bytes"), "hour", "bytes", "subscribers")).alias("busy"),
        F.sum("bytes").alias("day_bytes"),
    )
    return daily.select(
        "location",
        format_epoch_day(F.col("day")).alias("day"),
        F.pmod("busy.hour", F.lit(24)).cast("int").alias("busy_hour"),
        F.col("busy.bytes").alias("busy_bytes"),
        F.col("busy.subscribers").alias("busy_subscribers"),
        "day_bytes",
    )


def application_daily_trend(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return daily bytes and subscribers per application, with growth in bytes over the previous calendar day."""
    flows = filter_valid_labels(
        Sources(spark, raw_location)
        .flows()
        .filter(F.isnotnull("application"))
        .distinct()
    )
    daily = flows.groupBy("application", period_index("hour", 24).alias("day")).agg(
        total(flow_bytes()).alias("bytes"),
        F.count_distinct("msisdn").alias("subscribers"),
    )
    previous_day_window = (
        Window.partitionBy("application").orderBy("day").rangeBetween(-1, -1)
    )
    with_previous = daily.withColumn(
        "previous_bytes", F.sum("bytes").over(previous_day_window)
    )
    growth = safe_divide(F.col("bytes") - F.col("previous_bytes"), "previous_bytes")
    return with_previous.withColumns(
        {"day": format_epoch_day(F.col("day")), "growth": growth}
    )


def hourly_category_counts(flows: DataFrame) -> DataFrame:
    """Count distinct `flows` per region, non-null category and valid hour label, which is parsed into `hour`."""
    categorized = flows.filter(F.isnotnull("application_category")).distinct()
    counts = categorized.groupBy(*SERIES_KEYS, "event_date_hour").agg(
        F.count("*").alias("flows")
    )
    return filter_valid_labels(counts).select(*SERIES_KEYS, "hour", "flows")


def fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Zero-fill the missing hours of each series for every day on which any series has flows."""
    # The array holds one entry per calendar day, so its size is independent of traffic volume.
    days = global_aggregate(counts, F.collect_set(period_index("hour", 24)))
    series_days = (
        counts.select(*SERIES_KEYS)
        .distinct()
        .withColumn("days", days)
        .withColumn("day", F.explode("days"))
    )
    grid = explode_range(
        series_days, F.col("day") * 24, F.col("day") * 24 + 23, "hour"
    ).select(*SERIES_KEYS, "hour")
    return grid.join(counts, [*SERIES_KEYS, "hour"], "left").fillna(0, "flows")


def traffic_anomalies(spark: SparkSession, raw_location: str) -> DataFrame:
    """Find hours, including outages, where a category's flow count is far from its median for that hour of day."""
    counts = fill_missing_hours(
        materialize(hourly_category_counts(Sources(spark, raw_location).flows()))
    )
    hour_of_day_window = Window.partitionBy(*SERIES_KEYS, F.pmod("hour", F.lit(24)))
    with_baseline = counts.withColumn(
        "baseline", F.median("flows").over(hour_of_day_window)
    )
    deviation = F.col("flows") - F.col("baseline")
    is_anomalous = F.abs(deviation) > F.greatest(
        F.lit(ANOMALY_FLOWS), F.col("baseline") * ANOMALY_SHARE
    )
    return with_baseline.filter(is_anomalous).select(
        *SERIES_KEYS,
        hour_label(F.col("hour")).alias("event_date_hour"),
        "flows",
        "baseline",
        F.when(deviation > 0, "surge").otherwise("drop").alias("direction"),
    )
