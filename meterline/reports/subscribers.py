"""Subscriber-level reports: daily usage, sessions and quota history. Rows without a subscriber are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import SECONDS_PER_DAY, extract_label_date, period_index
from meterline.functions.measures import argmax_by, is_non_empty, flow_bytes, total
from meterline.operators.prepare import (
    filter_valid_flow_times,
    filter_valid_record_times,
    fill_default_monitoring_key,
)
from meterline.operators.sequences import find_consecutive_runs
from meterline.operators.sessions import (
    events_to_spans,
    assign_session_numbers,
    slot_index,
)
from meterline.sources.raw import Sources

SESSION_GAP_SECONDS = 1800


def subscriber_daily_usage(spark: SparkSession, raw_location: str) -> DataFrame:
    """Aggregate flows, volumes, active hours, applications and the top application by bytes per subscriber and day."""
    flows = (
        Sources(spark, raw_location)
        .flows()
        .filter(is_non_empty("msisdn"))
        .distinct()
        .withColumn("day", extract_label_date())
    )
    keys = ["msisdn", "day"]
    dimensions = ["application", "event_date_hour"]
    subtotals = flows.groupingSets(
        [[*keys, dimension] for dimension in dimensions], *keys, *dimensions
    ).agg(
        F.count("*").alias("flows"),
        total("vol_inc").alias("vol_inc"),
        total("vol_out").alias("vol_out"),
    )
    is_hourly_subtotal = F.isnotnull("event_date_hour")
    return subtotals.groupBy(*keys).agg(
        *(
            F.sum(F.when(is_hourly_subtotal, F.col(name))).alias(name)
            for name in ("flows", "vol_inc", "vol_out")
        ),
        F.count("event_date_hour").alias("active_hours"),
        F.count("application").alias("applications"),
        argmax_by(flow_bytes(), "application").alias("top_application"),
    )


def subscriber_sessions(
    spark: SparkSession, raw_location: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each subscriber's flows across hours, days and regions, splitting on gaps over `gap_seconds`."""
    flows = Sources(spark, raw_location).flows().filter(is_non_empty("msisdn"))
    # Duplicates do not affect session boundaries, so numbering reads only two raw columns and skips deduplication.
    session_slots = assign_session_numbers(
        events_to_spans(filter_valid_flow_times(flows)), ["msisdn"], gap_seconds
    )
    slotted_flows = events_to_spans(
        filter_valid_flow_times(flows.distinct())
    ).withColumn("slot", slot_index(gap_seconds))
    activity = slotted_flows.groupBy("msisdn", "slot", "application", "location").agg(
        F.count("*").alias("flows"), total(flow_bytes()).alias("bytes")
    )
    return (
        activity.join(session_slots, ["msisdn", "slot"])
        .groupBy("msisdn", "session_number")
        .agg(
            F.timestamp_seconds(F.min("start")).alias("start_ts"),
            F.timestamp_seconds(F.max("end")).alias("end_ts"),
            F.sum("flows").alias("flows"),
            F.sum("bytes").alias("bytes"),
            F.count_distinct("application").alias("applications"),
            F.count_distinct("location").alias("cells"),
        )
    )


def quota_status_periods(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return contiguous quota status periods per subscriber and monitoring key; the current one has null `valid_to`."""
    records = fill_default_monitoring_key(Sources(spark, raw_location).records())
    valid_records = filter_valid_record_times(
        records.filter(is_non_empty("msisdn") & F.isnotnull("quota_status"))
    )
    keys = ["msisdn", "reserved_2"]
    observations = valid_records.groupBy(*keys, "second").agg(
        F.max("quota_status").alias("quota_status")
    )
    return find_consecutive_runs(
        observations,
        keys,
        "second",
        period_index("second", SECONDS_PER_DAY),
        "quota_status",
    ).select(
        *keys,
        F.timestamp_seconds("start").alias("valid_from"),
        F.timestamp_seconds("next_start").alias("valid_to"),
        "quota_status",
        F.col("length").alias("observations"),
    )
