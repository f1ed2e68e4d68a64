"""Propagate changes in already loaded hours to the union and daily tables.

The daily steps only read past their watermarks, so they miss a lagging region's hours, backfills and repairs
of late rows. A resync detects these hours by reconciling the layers, so no change log is needed.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.hours import EARLIEST_HOUR, LATEST_HOUR, HourRange, shift
from meterline.operators.marts import VOLUME_COLUMNS, roll_up_daily, union_regions
from meterline.operators.merge import materialize_with_partitions
from meterline.plans.daily import regional_usage
from meterline.plans.run import Run
from meterline.plans.warehouse import DAILY_TARGET, UNION_TARGET
from meterline.sizing import bounded_tasks
from meterline.sources.raw import union_all
from meterline.sources.schemas import USAGE
from meterline.sources.tables import FALLBACK_PARTITION, Table, null_safe_isin


def find_drifted_hours(regional_df: DataFrame, union_df: DataFrame) -> DataFrame:
    """Return the hours whose row count or content differs between the layers, including hours missing from one.

    The counts are returned as `regional_rows` and `union_rows`. Only a count and a checksum per hour are shuffled.
    """
    checksum = F.sum(F.xxhash64(*USAGE.names).cast("decimal(28)"))

    def summarize_by_hour(df: DataFrame, layer: str) -> DataFrame:
        return df.groupBy("event_date_hour").agg(
            F.count("*").alias(f"{layer}_rows"), checksum.alias(f"{layer}_sum")
        )

    comparison_df = (
        summarize_by_hour(regional_df, "regional")
        .join(summarize_by_hour(union_df, "union"), "event_date_hour", "full")
        .fillna(0)
    )
    return comparison_df.filter(
        "regional_rows != union_rows OR regional_sum != union_sum"
    ).drop("regional_sum", "union_sum")


def resync(run: Run, since: str | None = None, through: str = LATEST_HOUR) -> DataFrame:
    """Rewrite the union's drifted hours and the affected daily partitions. Return the `find_drifted_hours` result.

    Hours before the earliest partition retained by any regional table are assumed to have expired and are skipped.
    The union is rewritten last, so its hours count as drifted until then and an interrupted resync can be rerun.
    """
    table = run.warehouse.union
    retained_hours = (
        hour
        for region in run.sources.regions
        for hour in run.warehouse.joined(region).partitions()
    )
    start_hour = max(
        since or run.warehouse.seed_hour, min(retained_hours, default=LATEST_HOUR)
    )
    loaded_range = HourRange(
        start_hour, min(through, run.watermark(UNION_TARGET) or EARLIEST_HOUR)
    )
    regional_df = regional_usage(run, loaded_range)
    union_df = union_regions([table.read()])
    drift_df, drifted_hours = materialize_with_partitions(
        find_drifted_hours(regional_df, union_df.filter(loaded_range.holds())),
        "event_date_hour",
    )
    if drifted_hours:
        is_drifted = null_safe_isin("event_date_hour", drifted_hours)
        _rebuild_batches(
            run,
            union_df.filter(~is_drifted),
            union_df.filter(is_drifted),
            regional_df.filter(is_drifted),
            drifted_hours,
        )
        with run.step(UNION_TARGET, table.place) as step:
            step.rows = run.write(
                table, regional_df.filter(is_drifted), table.leaves(drifted_hours)
            ).rows
    return drift_df


def _rebuild_batches(
    run: Run,
    unchanged_df: DataFrame,
    old_df: DataFrame,
    new_df: DataFrame,
    drifted_hours: set[str],
) -> None:
    """Re-aggregate the dates in each batch that change when `new_df` replaces `old_df` for the drifted hours."""
    table = run.warehouse.daily
    watermark = run.watermark(DAILY_TARGET)
    aggregated_hours = [
        hour for hour in drifted_hours if watermark is not None and hour <= watermark
    ]
    if not aggregated_hours:
        return
    with run.step(DAILY_TARGET, table.place) as step:
        leaf_partitions = table.leaves()
        existing_starts = {start for _, start in leaf_partitions}
        batch_starts = sorted(
            existing_starts | {min([*existing_starts, *aggregated_hours])}
        )
        batch_ends = [*(shift(start, -1) for start in batch_starts[1:]), watermark]
        affected_batches = {
            batch_starts[i]: batch_ends[i]
            for i in {bisect_right(batch_starts, hour) - 1 for hour in aggregated_hours}
        }
        rollup_dfs, stale_partitions = [], {}
        for start, end in affected_batches.items():
            in_batch = HourRange(start, end).holds()
            stale_dates = _find_stale_dates(
                table,
                start,
                *(df.filter(in_batch) for df in (unchanged_df, old_df, new_df)),
            )
            date_filter = null_safe_isin(
                (
                    table.leaf_columns()[0]
                    if FALLBACK_PARTITION in stale_dates
                    else "event_date"
                ),
                stale_dates,
            )
            usage_df = unchanged_df.unionByName(new_df).filter(in_batch & date_filter)
            rollup_dfs.append(
                roll_up_daily(usage_df).withColumn("batch_start", F.lit(start))
            )
            stale_partitions |= {
                (date, start): row_count for date, row_count in stale_dates.items()
            }
        if stale_partitions:
            with bounded_tasks(table.spark, sum(stale_partitions.values())):
                step.rows = run.write(
                    table,
                    union_all(rollup_dfs),
                    leaf_partitions & stale_partitions.keys(),
                ).rows


def _find_stale_dates(
    daily_table: Table,
    batch_start: str,
    unchanged_df: DataFrame,
    old_df: DataFrame,
    new_df: DataFrame,
) -> dict[str | None, int]:
    """Return the date partitions of a batch that need re-aggregating, mapped to their input row counts.

    These are the dates in `old_df` and `new_df`, plus any with incorrect stored totals, which an interrupted resync can cause.
    """

    def select_signed_volumes(df: DataFrame, changed: bool, sign: int) -> DataFrame:
        volume_exprs = (
            f"{sign} * CAST({name} AS decimal(19)) AS {name}" for name in VOLUME_COLUMNS
        )
        return df.selectExpr(
            "event_date",
            f"{changed} AS changed",
            f"{sign} > 0 AS summed",
            *volume_exprs,
        )

    existing_df = daily_table.read().filter(F.col("batch_start") == batch_start)
    signed_df = union_all(
        [
            select_signed_volumes(unchanged_df, False, 1),
            select_signed_volumes(new_df, True, 1),
            select_signed_volumes(old_df, True, 0),
            select_signed_volumes(existing_df, False, -1),
        ]
    )
    is_stale = F.expr(
        " OR ".join(["any(changed)", *(f"sum({name}) != 0" for name in VOLUME_COLUMNS)])
    )
    dates_df = signed_df.groupBy(daily_table.leaf_columns()[0]).agg(
        F.count_if("summed").alias("rows"), is_stale.alias("stale")
    )
    return dict(dates_df.filter("stale").drop("stale").collect())
