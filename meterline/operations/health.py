"""Health reports for target table loads and node runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.clock import hour_label, label_hour
from meterline.functions.hours import LATEST_HOUR, HourRange, parse_hour_label
from meterline.functions.measures import flow_bytes, coalesce_zero, total
from meterline.operators.grids import global_aggregate
from meterline.operators.prepare import filter_valid_labels
from meterline.operators.sequences import (
    exact_median,
    with_range_chunks,
    with_running_total,
)
from meterline.plans.audit import rows_affected
from meterline.plans.control import next_hour_to_load, collect_watermarks
from meterline.plans.warehouse import joined_target
from meterline.scratch import materialize
from meterline.sources.raw import Sources, union_all

FAILED_STATUSES = ("error", "fail")


def watermark_history_faults(spark: SparkSession, raw_location: str) -> DataFrame:
    """Report each target's invalid hour labels, duplicate and missing hours, and lag behind the latest watermark."""
    control = Sources(spark, raw_location).load_control()
    parsed_hour = label_hour("lst_tgt_prtn_hr_val")
    hour, count = F.col("hour"), F.col("count")

    # Pre-aggregate so the window processes one row per target and hour, regardless of the number of control rows.
    hourly_counts = control.groupBy("tgt_tbl_name", parsed_hour.alias("hour")).count()
    gap_hours = (
        hour - F.lag(hour).over(Window.partitionBy("tgt_tbl_name").orderBy(hour)) - 1
    )
    target_stats = (
        hourly_counts.withColumn("skipped", gap_hours)
        .groupBy("tgt_tbl_name")
        .agg(
            F.sum(count).alias("control_rows"),
            total(F.when(hour.isNull(), count)).alias("invalid_rows"),
            F.count_if(hour.isNotNull() & (count > 1)).alias("repeated_hours"),
            total("skipped").alias("skipped_hours"),
            coalesce_zero(F.max("skipped")).alias("longest_skip"),
            F.max(hour).alias("hour"),
        )
    )
    lag = global_aggregate(control, F.max(parsed_hour)) - hour
    return target_stats.withColumns(
        {"watermark": hour_label(hour), "lag_hours": lag}
    ).drop("hour")


def load_backlog(spark: SparkSession, raw_location: str) -> DataFrame:
    """Report each region's first and last pending hour and its backlog in hours, raw rows and bytes."""
    sources = Sources(spark, raw_location)
    watermarks = collect_watermarks(
        sources.load_control(), [joined_target(region) for region in sources.regions]
    )

    def compute_backlog(region: str) -> DataFrame:
        due_hour = next_hour_to_load(watermarks[joined_target(region)])
        flows = sources.within(HourRange(due_hour, LATEST_HOUR)).flows(region)
        hourly_totals = flows.groupBy("event_date_hour").agg(
            F.count("*").alias("rows"), F.sum(flow_bytes()).alias("bytes")
        )
        return filter_valid_labels(hourly_totals).agg(
            F.lit(region).alias("region"),
            F.lit(due_hour).alias("due_hour"),
            F.max("event_date_hour").alias("last_pending_hour"),
            coalesce_zero(F.max("hour") - parse_hour_label(due_hour) + 1).alias(
                "pending_hours"
            ),
            total("rows").alias("pending_rows"),
            total("bytes").alias("pending_bytes"),
        )

    return union_all(map(compute_backlog, sources.regions))


def run_health_by_node(spark: SparkSession, raw_location: str) -> DataFrame:
    """Report run count, failures, longest failure streak and execution time per model or test, excluding skipped runs."""
    was_executed = F.col("node.unique_id").isNotNull() & (F.col("status") != "skipped")
    distinct_results = (
        Sources(spark, raw_location).run_results().filter(was_executed).distinct()
    )
    results = materialize(
        distinct_results.select(
            F.col("node.unique_id").alias("node_id"),
            "completed_at",
            "invocation_id",
            "status",
            "execution_time",
            rows_affected().alias("rows_affected"),
        )
    )
    counts = results.groupBy("node_id").agg(
        F.count("*").alias("results"),
        F.count_if(F.col("status").isin(*FAILED_STATUSES)).alias("failures"),
        F.max("execution_time").alias("max_seconds"),
        F.sum("rows_affected").alias("rows_affected"),
    )
    medians = exact_median(results, ["node_id"], "execution_time").withColumnRenamed(
        "median", "median_seconds"
    )
    health = counts.join(_longest_failure_streaks(results), "node_id").join(
        medians, "node_id"
    )
    return health.select(
        "node_id",
        "results",
        "failures",
        "longest_failure_streak",
        "median_seconds",
        "max_seconds",
        "rows_affected",
    )


def _longest_failure_streaks(results: DataFrame) -> DataFrame:
    """Find each node's longest failure streak by grouping failures on the running success count (gaps and islands)."""
    order_cols = ["completed_at", "invocation_id", "status"]
    is_failure = F.col("status").isin(*FAILED_STATUSES)
    chunked = with_range_chunks(
        results.groupBy("node_id", *order_cols).count(), ["node_id", *order_cols]
    )
    with_successes = with_running_total(
        chunked,
        ["node_id"],
        order_cols,
        F.col("chunk"),
        (~is_failure).cast("int"),
        "successes",
    )
    streaks = with_successes.groupBy("node_id", "successes").agg(
        total(F.when(is_failure, F.col("count"))).alias("length")
    )
    return streaks.groupBy("node_id").agg(
        F.max("length").alias("longest_failure_streak")
    )
