"""Forecast next-day flow counts per hour, region and application category.

A high-volume series is forecast from its own typical count for that hour of day. A low-volume series is too noisy
for that, so it is shrunk towards its share of the category's typical count pooled across all regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.clock import hour_label, period_index
from meterline.functions.hours import parse_hour_label
from meterline.functions.measures import coalesce_zero, safe_divide
from meterline.operators.grids import global_aggregate
from meterline.operators.skew import filter_by_keys
from meterline.reports.traffic import (
    SERIES_KEYS,
    hourly_category_counts,
    fill_missing_hours,
)
from meterline.scratch import materialize
from meterline.sources.raw import Sources

FORECAST_DAY = "2024-02-06"

# Minimum number of hours with flows, as a fraction of the best-covered day's, for a day to count as history.
# This keeps a few outlier rows with old hour labels from adding an almost entirely zero-filled day.
_MIN_COVERAGE = 0.5

# The typical count is the mean of these quantiles across days: nearly as stable as the mean, and as robust to
# spikes and outages as the median.
_MIDDLE_QUANTILES = (0.25, 0.375, 0.5, 0.625, 0.75)

# Number of historical flows in an hour of day at which the series' own and pooled estimates get equal weight.
_EVEN_WEIGHT_FLOWS = 1000


def hourly_traffic_forecast(
    spark: SparkSession, raw_location: str, day: str = FORECAST_DAY
) -> DataFrame:
    """Return the hourly `forecast` from earlier days and actual `flows` for each series seen before the given day."""
    start_hour = parse_hour_label(f"{day}--00")
    counts = materialize(hourly_category_counts(Sources(spark, raw_location).flows()))
    forecasts = forecast_hourly_profile(
        counts.filter(F.col("hour") < start_hour)
    ).withColumn("hour", F.col("hour_of_day") + start_hour)
    return forecasts.join(counts, [*SERIES_KEYS, "hour"], "left").select(
        *SERIES_KEYS,
        hour_label(F.col("hour")).alias("event_date_hour"),
        coalesce_zero("flows").alias("flows"),
        "forecast",
    )


def forecast_hourly_profile(history: DataFrame) -> DataFrame:
    """Compute a `forecast` per series and `hour_of_day` from hourly counts."""
    category_col = "application_category"
    num_days = F.count("*")
    flows = F.col("flows")
    quantiles = F.percentile(flows, list(_MIDDLE_QUANTILES))
    robust_mean = F.aggregate(
        quantiles, F.lit(0.0), lambda acc, quantile: acc + quantile
    ) / len(_MIDDLE_QUANTILES)
    hourly_stats = (
        filter_by_keys(
            fill_missing_hours(history).withColumn("day", period_index("hour", 24)),
            _filter_days_by_coverage(history),
            "day",
        )
        .repartition(category_col)
        .groupBy(*SERIES_KEYS, F.pmod("hour", F.lit(24)).alias("hour_of_day"))
        .agg(
            num_days.alias("days"), F.avg(flows).alias("mean"), robust_mean.alias("own")
        )
    )

    # Each window partition holds at most 24 rows per region.
    series_share = coalesce_zero(
        safe_divide(
            *(
                F.sum("mean").over(Window.partitionBy(*keys))
                for keys in (SERIES_KEYS, [category_col])
            )
        )
    )
    estimates = hourly_stats.withColumn(
        "common",
        series_share
        * F.sum("own").over(Window.partitionBy(category_col, "hour_of_day")),
    )

    sample_size = F.greatest("common", "own") * F.col("days")
    own_weight = sample_size / (sample_size + _EVEN_WEIGHT_FLOWS)
    forecast = own_weight * F.col("own") + (1 - own_weight) * F.col("common")
    return estimates.select(*SERIES_KEYS, "hour_of_day", forecast.alias("forecast"))


def _filter_days_by_coverage(history: DataFrame) -> DataFrame:
    daily_coverage = history.groupBy(period_index("hour", 24).alias("day")).agg(
        F.count_distinct("hour").alias("hours")
    )
    return daily_coverage.filter(
        F.col("hours")
        >= _MIN_COVERAGE * global_aggregate(daily_coverage, F.max("hours"))
    )
