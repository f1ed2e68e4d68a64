"""Detect traffic that was carried but not charged, or carried after the quota was exhausted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.clock import SECONDS_PER_DAY, extract_label_date, period_index
from meterline.functions.measures import (
    EXHAUSTED,
    is_non_empty,
    flow_bytes,
    coalesce_zero,
    safe_divide,
    total,
)
from meterline.operators.prepare import (
    explode_tags,
    filter_valid_flow_times,
    filter_valid_record_times,
    fill_default_monitoring_key,
)
from meterline.sources.raw import Sources

# Carried and charged bytes agree if they differ by at most the charged bytes divided by this value.
TOLERANCE_DIVISOR = 20


def get_carried_and_charged_bytes(sources: Sources, keys: Sequence[str]) -> DataFrame:
    """Sum `carried` bytes over distinct flows and `charged` bytes over distinct records; a side with no rows is null.

    `keys` must be a subset of `msisdn`, `monitoring_key` and `day`. Rows without a subscriber are excluded.
    """
    day = extract_label_date().alias("day")
    flows = explode_tags(sources.flows().filter(is_non_empty("msisdn")).distinct())
    records = (
        fill_default_monitoring_key(sources.records())
        .filter(is_non_empty("msisdn"))
        .distinct()
    )
    carried = flows.select(
        "msisdn",
        F.col("tag").alias("monitoring_key"),
        day,
        flow_bytes().alias("carried"),
    )
    charged = records.select(
        "msisdn",
        F.col("reserved_2").alias("monitoring_key"),
        day,
        coalesce_zero("quota_usage").alias("charged"),
    )
    combined = carried.unionByName(charged, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(
        F.sum("carried").alias("carried"), F.sum("charged").alias("charged")
    )


def monitoring_key_coverage(spark: SparkSession, raw_location: str) -> DataFrame:
    """Report traffic per monitoring key from subscribers never charged on it, to detect zero-rated and mistyped keys."""
    usage = get_carried_and_charged_bytes(
        Sources(spark, raw_location), ["monitoring_key", "msisdn"]
    )
    uncharged = F.when(F.isnull("charged"), F.col("carried"))
    key_totals = usage.groupBy("monitoring_key").agg(
        F.count("carried").alias("subscribers"),
        F.count(uncharged).alias("uncharged_subscribers"),
        total("carried").alias("flow_bytes"),
        total(uncharged).alias("uncharged_bytes"),
        total("charged").alias("quota_bytes"),
    )
    return key_totals.withColumn("coverage", safe_divide("quota_bytes", "flow_bytes"))


def usage_reconciliation(spark: SparkSession, raw_location: str) -> DataFrame:
    """Reconcile flow bytes against charged bytes per subscriber, monitoring key and day."""
    keys = ["msisdn", "monitoring_key", "day"]
    usage = get_carried_and_charged_bytes(Sources(spark, raw_location), keys)
    difference = coalesce_zero("carried") - coalesce_zero("charged")
    verdict = (
        F.when(F.isnull("charged"), "flows_only")
        .when(F.isnull("carried"), "quota_only")
        .when(
            F.abs(difference) <= F.expr(f"abs(charged) div {TOLERANCE_DIVISOR}"),
            "agree",
        )
        .otherwise("differ")
    )
    return usage.select(
        *keys,
        coalesce_zero("carried").alias("flow_bytes"),
        coalesce_zero("charged").alias("quota_bytes"),
        difference.alias("difference"),
        verdict.alias("verdict"),
    )


def usage_after_exhaustion(spark: SparkSession, raw_location: str) -> DataFrame:
    """Sum traffic per subscriber and key whose latest preceding quota record, however old, has status exhausted.

    The as-of join uses two windows. The first runs within each day, over at most two rows per second. Each day is
    then aggregated to its closing status and flow totals, and the second forward-fills the status to later days.
    """
    keys = ["msisdn", "monitoring_key"]
    events = _build_flow_and_quota_events(
        Sources(spark, raw_location), keys
    ).withColumn("day", period_index("second", SECONDS_PER_DAY))

    # Sort flows before quota records in the same second, because only strictly earlier records apply to a flow.
    intraday_window = Window.partitionBy(*keys, "day").orderBy(
        "second", F.asc_nulls_first("exhausted")
    )
    full_day_window = intraday_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_status = F.last("exhausted", ignorenulls=True)
    with_status = events.withColumns(
        {
            "leaks": last_status.over(intraday_window),
            "closing": last_status.over(full_day_window),
        }
    )
    flow_second = F.when(F.isnotnull("flows"), F.col("second"))
    daily_totals = with_status.groupBy(*keys, "day", "leaks", "closing").agg(
        F.sum("flows").alias("flows"),
        F.sum("bytes").alias("bytes"),
        F.min(flow_second).alias("first"),
        F.max(flow_second).alias("last"),
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = daily_totals.withColumn(
        "leaks",
        F.coalesce(
            "leaks", F.last("closing", ignorenulls=True).over(prior_days_window)
        ),
    )
    return (
        forward_filled.filter(F.col("leaks") & F.isnotnull("flows"))
        .groupBy(*keys)
        .agg(
            F.sum("flows").alias("flows"),
            F.sum("bytes").alias("bytes"),
            F.timestamp_seconds(F.min("first")).alias("first_ts"),
            F.timestamp_seconds(F.max("last")).alias("last_ts"),
        )
    )


def _build_flow_and_quota_events(sources: Sources, keys: list[str]) -> DataFrame:
    """Return up to two rows per key and second: flow totals (`flows`, `bytes`) and whether any record was `exhausted`."""
    flows = explode_tags(
        filter_valid_flow_times(
            sources.flows().filter(is_non_empty("msisdn")).distinct()
        )
    )
    grouped_flows = flows.withColumnRenamed("tag", "monitoring_key").groupBy(
        *keys, "second"
    )
    records = filter_valid_record_times(
        fill_default_monitoring_key(sources.records()).filter(is_non_empty("msisdn"))
    )
    grouped_records = records.withColumnRenamed("reserved_2", "monitoring_key").groupBy(
        *keys, "second"
    )
    return grouped_flows.agg(
        F.count("*").alias("flows"), total(flow_bytes()).alias("bytes")
    ).unionByName(
        grouped_records.agg(
            F.bool_or(F.col("quota_status").eqNullSafe(EXHAUSTED)).alias("exhausted")
        ),
        allowMissingColumns=True,
    )
