"""Subscriber usage concentration, retention, active counts and panel sampling. Rows without an MSISDN are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.clock import format_epoch_day, hour_label, period_index
from meterline.functions.measures import (
    argmax_by,
    is_non_empty,
    flow_bytes,
    coalesce_zero,
    safe_divide,
    total,
)
from meterline.operators.grids import explode_range, global_aggregate
from meterline.operators.prepare import filter_valid_labels
from meterline.operators.sequences import with_rank
from meterline.operators.skew import filter_by_keys
from meterline.plans.warehouse import Warehouse
from meterline.scratch import materialize
from meterline.sources.raw import Sources

BANDS = 100
TRAILING_HOURS = 24


def usage_concentration(spark: SparkSession, raw_location: str) -> DataFrame:
    """Bucket subscribers into percentile bands by descending bytes, with each band's cumulative share of traffic."""
    flows_df = (
        Sources(spark, raw_location).flows().filter(is_non_empty("msisdn")).distinct()
    )
    totals_df = materialize(
        flows_df.groupBy("msisdn").agg(total(flow_bytes()).alias("total"))
    )
    ranked_df = with_rank(totals_df, [], [F.desc("total"), "msisdn"])
    bands_df = ranked_df.groupBy(
        F.expr(f"1 + {BANDS} * (rank - 1) div rank_end").cast("int").alias("band")
    ).agg(
        F.count("*").alias("subscribers"),
        F.sum("total").alias("bytes"),
        F.min("total").alias("min_bytes"),
        F.max("total").alias("max_bytes"),
    )
    # Unpartitioned windows are safe here because there is only one row per band.
    share = safe_divide(
        F.sum("bytes").over(Window.orderBy("band")),
        F.sum("bytes").over(Window.partitionBy()),
    )
    return bands_df.withColumn("cumulative_share", share)


def retention_cohorts(spark: SparkSession, raw_location: str) -> DataFrame:
    """Group subscribers into cohorts by first active day and compute each cohort's daily retention."""
    flows_df = filter_valid_labels(
        Sources(spark, raw_location).flows().filter(is_non_empty("msisdn"))
    )
    active_days_df = flows_df.select(
        "msisdn", period_index("hour", 24).alias("day")
    ).distinct()
    with_cohort_df = active_days_df.withColumn(
        "cohort", F.min("day").over(Window.partitionBy("msisdn"))
    )
    active_counts_df = materialize(with_cohort_df.groupBy("cohort", "day").count())

    day, cohort = F.col("day"), F.col("cohort")
    cohorts_df = active_counts_df.filter(day == cohort).select(
        "cohort", F.col("count").alias("cohort_size")
    )
    grid_df = explode_range(
        cohorts_df, cohort, global_aggregate(active_counts_df, F.max("day")), "day"
    )
    return grid_df.join(active_counts_df, ["cohort", "day"], "left").select(
        format_epoch_day(cohort).alias("cohort_day"),
        (day - cohort).cast("int").alias("day_offset"),
        "cohort_size",
        coalesce_zero("count").alias("active"),
        (coalesce_zero("count") / F.col("cohort_size")).alias("retention"),
    )


def rolling_active_subscribers(spark: SparkSession, raw_location: str) -> DataFrame:
    """Per category and hour, return the exact number of subscribers active in that hour and in the trailing 24 hours.

    To avoid exploding each row into 24 windows, a subscriber contributes +1 at every active hour and -1 at their
    next active hour or 24 hours later, whichever comes first. The running sum of these deltas is the rolling count.
    """
    category_column = "application_category"
    hour = F.col("hour")
    flows_df = (
        Sources(spark, raw_location)
        .flows()
        .filter(is_non_empty("msisdn") & F.isnotnull(category_column))
    )
    activity_df = filter_valid_labels(
        flows_df.select(category_column, "msisdn", "event_date_hour").distinct()
    )
    next_active_hour = F.lead(hour).over(
        Window.partitionBy(category_column, "msisdn").orderBy(hour)
    )
    intervals_df = activity_df.withColumn(
        "leaves", F.least(next_active_hour, hour + TRAILING_HOURS)
    )
    counts_df = materialize(
        intervals_df.groupBy(category_column, "hour", "leaves").count()
    )

    count = F.col("count")
    categories_df = counts_df.select(category_column).distinct()
    grid_df = explode_range(
        categories_df,
        global_aggregate(counts_df, F.min(hour)),
        global_aggregate(counts_df, F.max(hour)),
        "hour",
    )
    interval_deltas = F.stack(F.lit(2), hour, count, F.col("leaves"), -count).alias(
        "hour", "change"
    )
    hourly_deltas_df = (
        counts_df.select(category_column, interval_deltas)
        .groupBy(category_column, "hour")
        .agg(
            F.sum(F.greatest("change", F.lit(0))).alias("entering"),
            F.sum("change").alias("change"),
        )
    )
    return grid_df.join(hourly_deltas_df, [category_column, "hour"], "left").select(
        category_column,
        hour_label(hour).alias("event_date_hour"),
        coalesce_zero("entering").alias("active_1h"),
        coalesce_zero(
            F.sum("change").over(Window.partitionBy(category_column).orderBy(hour))
        ).alias("active_24h"),
    )


def sample_panel(records_df: DataFrame, sampling_interval: int) -> DataFrame:
    """Sample one in `sampling_interval` subscribers, stratified by their most frequent province.

    The subscribers with the smallest SHA-256 digests are selected, so the sample is deterministic.
    """
    province_counts_df = (
        records_df.filter(is_non_empty("msisdn") & F.isnotnull("provinsi"))
        .groupBy("msisdn", "provinsi")
        .count()
    )
    strata_df = province_counts_df.groupBy("msisdn").agg(
        argmax_by(F.col("count"), "provinsi").alias("provinsi")
    )
    ranked_df = with_rank(
        strata_df.withColumn("digest", F.sha2("msisdn", 256)), ["provinsi"], ["digest"]
    )
    sample_size = F.ceil(F.col("rank_end") / sampling_interval)
    return ranked_df.filter(F.col("rank") <= sample_size).select(
        "msisdn",
        "provinsi",
        F.col("rank_end").alias("stratum_size"),
        (F.col("rank_end") / sample_size).alias("weight"),
    )


def subscriber_panel_sample(
    spark: SparkSession, raw_location: str, sampling_interval: int = 10
) -> DataFrame:
    """Sample a deterministic panel stratified by province, write its flows to a new table and return its members."""
    sources = Sources(spark, raw_location)
    panel_df = materialize(sample_panel(sources.records(), sampling_interval))
    flows_df = sources.flows()
    table = Warehouse.scratch(spark).table("panel_flows", flows_df.schema)
    table.append(table.clustered(filter_by_keys(flows_df, panel_df, "msisdn")))
    flow_counts_df = table.read().groupBy("msisdn").agg(F.count("*").alias("flow_rows"))
    return panel_df.join(flow_counts_df, "msisdn", "left").fillna(0, "flow_rows")
