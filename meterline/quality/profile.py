"""Column profiling for tables with undocumented contents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.measures import argmax_by, coalesce_zero, total
from meterline.sources.raw import Sources, union_all
from meterline.sources.schemas import LONG, TEXT, schema
from meterline.sources.tables import create_local_df

_FREQUENCIES_SCHEMA = schema(source=TEXT, column_name=TEXT, value=TEXT, count=LONG)


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column, cast to string, in a single scan of each table."""
    unpivoted_df = union_all(
        df.select(*(F.col(column).cast("string") for column in df.columns))
        .unpivot([], df.columns, "column_name", "value")
        .select(F.lit(name).alias("source"), "*")
        for name, df in tables.items()
    )
    # Add a zero-count null per column so that the columns of empty tables still appear in the profile.
    placeholder_rows = [
        (name, column, None, 0) for name, df in tables.items() for column in df.columns
    ]
    frequencies_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .unionByName(create_local_df(spark, placeholder_rows, _FREQUENCIES_SCHEMA))
    )

    value, count = F.col("value"), F.col("count")
    return frequencies_df.groupBy("source", "column_name").agg(
        total(count).alias("row_count"),
        total(F.when(value.isNull(), count)).alias("nulls"),
        total(F.when(value == "", count)).alias("empties"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        argmax_by(count, value).alias("top_value"),
        coalesce_zero(F.max(F.when(value.isNotNull(), count))).alias("top_count"),
    )


def source_column_profile(spark: SparkSession, raw_location: str) -> DataFrame:
    """Profile the hourly tables' columns: null and empty counts, cardinality, max length and most frequent value."""
    return profile_columns(spark, Sources(spark, raw_location).hourly_tables())
