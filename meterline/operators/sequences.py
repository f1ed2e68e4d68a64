"""Skew-resistant window calculations that never sort all rows of a key in a single task.

A plain window partitioned by subscriber does exactly that. Here the caller supplies a `chunk` column that splits
each key's rows into consecutive ranges, such as the event date. A first window runs within each chunk, and a
second window combines the chunks using only one or two rows from each. `order_by` must be unique within a key,
and `chunk` must be non-null and non-decreasing in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterline.functions.measures import coalesce_zero
from meterline.scratch import materialize

SortOrder = Sequence[Column | str]


def with_range_chunks(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a `chunk` column of roughly equal-sized ranges. The bounds are sampled, so the result is materialized."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("chunk", F.spark_partition_id())
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    chunk: Column,
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the running total of `amount` per key as `<name>`, and the key's grand total as `<name>_end`."""
    chunked = df.withColumn("_chunk", chunk)
    chunk_totals = chunked.groupBy(*keys, "_chunk").agg(F.sum(amount).alias("_size"))
    offsets = chunk_totals.select(
        *keys,
        "_chunk",
        coalesce_zero(
            F.sum("_size").over(
                _preceding_frame(Window.partitionBy(*keys).orderBy("_chunk"))
            )
        ).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias(f"{name}_end"),
    )
    chunk_running_total = F.sum(amount).over(
        _cumulative_frame(Window.partitionBy(*keys, "_chunk").orderBy(*order_by))
    )
    joined = chunked.withColumn(name, chunk_running_total).join(
        offsets, [*keys, "_chunk"]
    )
    return joined.withColumn(name, F.col(name) + F.col("_offset")).drop(
        "_chunk", "_offset"
    )


def with_rank(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add `rank`, the 1-based row number within the key, and `rank_end`, the key's row count."""
    chunked = with_range_chunks(df, [*keys, *order_by])
    return with_running_total(
        chunked, keys, order_by, F.col("chunk"), F.lit(1), "rank"
    ).drop("chunk")


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact `median` of a non-null column per key, averaging the middle two values for an even count."""
    value_counts = with_range_chunks(df.groupBy(*keys, column).count(), [*keys, column])
    ranked = with_running_total(
        value_counts, keys, [column], F.col("chunk"), F.col("count"), "upto"
    )
    cumulative_count = F.col("upto")
    total_count = F.col("upto_end")
    middle_values = ranked.filter(
        (2 * cumulative_count >= total_count)
        & (2 * (cumulative_count - F.col("count")) <= total_count)
    )
    return middle_values.groupBy(*keys).agg(F.avg(column).alias("median"))


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    chunk: Column,
    value: Column,
) -> DataFrame:
    """Add `previous`, the `value` of the preceding row within the key, or null for the key's first row."""
    chunk_window = Window.partitionBy(*keys, chunk).orderBy(*order_by)
    lagged = df.withColumns(
        {
            "previous": F.lag(value).over(chunk_window),
            "_opens": F.lag(F.lit(True)).over(chunk_window).isNull(),
            "_closes": F.lead(F.lit(True)).over(chunk_window).isNull(),
        }
    )
    boundary_rows = lagged.filter(F.col("_opens") | F.col("_closes"))
    lagged_boundaries = boundary_rows.withColumn(
        "previous", F.lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        lagged.filter(~F.col("_opens"))
        .unionByName(lagged_boundaries.filter("_opens"))
        .drop("_opens", "_closes")
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order_by: str, chunk: Column, value_column: str
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same non-null `value_column`.

    `start` is the run's first `order_by` value, `next_start` is the next run's start or null, and `length` is the row count.
    """
    chunked = df.select(
        *keys,
        value_column,
        F.col(order_by).alias("start"),
        F.lit(1).alias("length"),
        chunk.alias("_chunk"),
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("start")
    chunk_runs = _merge_adjacent_runs(
        chunked, [*keys, "_chunk"], value_column
    ).withColumns(
        {
            "next_start": F.lead("start").over(chunk_window),
            "_opens": F.lag(F.lit(True)).over(chunk_window).isNull(),
        }
    )
    is_boundary = F.col("_opens") | F.col("next_start").isNull()

    # Only a chunk's first run can be merged, and only with the last run of the previous chunk.
    key_window = Window.partitionBy(*keys).orderBy("start")
    boundary_runs = chunk_runs.filter(is_boundary).withColumn(
        "next_start", F.coalesce("next_start", F.lead("start").over(key_window))
    )
    last_next_start = F.max_by("next_start", "start").alias("next_start")
    merged_runs = _merge_adjacent_runs(
        boundary_runs, keys, value_column, last_next_start, breaks=~F.col("_opens")
    )

    columns = [*keys, value_column, "start", "next_start", "length"]
    return (
        chunk_runs.filter(~is_boundary)
        .select(*columns)
        .unionByName(merged_runs.select(*columns))
    )


def _merge_adjacent_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    *extra_aggregates: Column,
    breaks: Column | None = None,
) -> DataFrame:
    """Merge adjacent rows with equal values. A row where `breaks` is true always starts a new run."""
    window = Window.partitionBy(*keys).orderBy("start")
    value_changed = ~F.col(value_column).eqNullSafe(F.lag(value_column).over(window))
    flagged = df.withColumn(
        "_new",
        (value_changed if breaks is None else value_changed | breaks).cast("int"),
    )
    numbered = flagged.withColumn("_run", F.sum("_new").over(_cumulative_frame(window)))
    return numbered.groupBy(*keys, "_run", value_column).agg(
        F.min("start").alias("start"),
        F.sum("length").alias("length"),
        *extra_aggregates,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
