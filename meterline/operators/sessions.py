"""Sessionization: group activity into sessions that end when inactivity exceeds a given gap.

Input and output are *spans*, rows with a `start` and an `end` in seconds; a single event is a zero-length
span. Spans that start in the same time slot of length `gap` always belong to the same session, so they are
pre-aggregated first. The window that follows then processes at most one row per key and slot, however many
events the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.clock import period_index


def events_to_spans(events: DataFrame) -> DataFrame:
    return events.withColumns({"start": F.col("second"), "end": F.col("second")})


def slot_index(gap: int) -> Column:
    return period_index("start", gap)


def aggregate_spans_by_slot(
    spans: DataFrame, keys: Sequence[str], gap: int, sums: Sequence[str] = ()
) -> DataFrame:
    """Return one span per key and non-empty `slot`."""
    return spans.groupBy(*keys, slot_index(gap).alias("slot")).agg(
        *_span_aggregates(sums)
    )


def assign_session_numbers(
    spans: DataFrame, keys: Sequence[str], gap: int, sums: Sequence[str] = ()
) -> DataFrame:
    """Aggregate spans by slot and add a `session_number` that starts at 1 for each key."""
    slots = aggregate_spans_by_slot(spans, keys, gap, sums)
    ordered_window = Window.partitionBy(*keys).orderBy("slot")
    max_previous_end = F.max("end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = slots.withColumn(
        "opens",
        F.coalesce(F.col("start") - max_previous_end > gap, F.lit(True)).cast("int"),
    )
    session_number = F.sum("opens").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return flagged.withColumn("session_number", session_number.cast("int")).drop(
        "opens"
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, sums: Sequence[str] = ()
) -> DataFrame:
    """Return one span per session, summing the `sums` columns. Inactivity of exactly `gap` does not end a session."""
    slots = assign_session_numbers(spans, keys, gap, sums)
    return (
        slots.groupBy(*keys, "session_number")
        .agg(*_span_aggregates(sums))
        .drop("session_number")
    )


def _span_aggregates(sums: Sequence[str]) -> list[Column]:
    return [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in sums),
    ]
