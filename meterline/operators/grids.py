"""Helpers for gap-filling missing hours or days without joining to a calendar table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import hour_label
from meterline.functions.hours import HourRange, parse_hour_label

_BLOCK_SIZE = 100_000


def build_hour_spine(spark: SparkSession, hours: HourRange) -> DataFrame:
    """Return one `event_date_hour` row for each hour in the range."""
    first_hour = parse_hour_label(hours.first)
    hour_indices = spark.range(
        first_hour, first_hour + len(hours), numPartitions=len(hours) // _BLOCK_SIZE + 1
    )
    return hour_indices.select(hour_label(F.col("id")).alias("event_date_hour"))


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from `first` to `last` inclusive, dropping rows whose range is empty.

    The sequence is generated in blocks, so that a single corrupt timestamp cannot allocate a huge array.
    """
    bounded = df.withColumns(
        {"_from": first.cast("long"), "_last": last.cast("long")}
    ).filter("_from <= _last")
    blocks = bounded.withColumn(
        "_from", F.explode(F.sequence("_from", "_last", F.lit(_BLOCK_SIZE)))
    )
    block_values = F.sequence(
        "_from", F.least("_last", F.col("_from") + (_BLOCK_SIZE - 1))
    )
    return blocks.withColumn(output_col, F.explode(block_values)).drop("_from", "_last")


def global_aggregate(df: DataFrame, measure: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery that can be used with any other DataFrame."""
    return df.agg(measure).scalar()
