"""Recover matches that hourly loads miss because a flow or record landed in a distant hour partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.clock import SECONDS_PER_HOUR, period_index
from meterline.functions.hours import ALL_HOURS, EARLIEST_HOUR, HourRange
from meterline.operators.matching import (
    select_match_columns,
    to_right_side,
    band_join,
    is_joinable,
    labels_adjacent,
    match_flows_to_records,
    read_candidate_records,
)
from meterline.operators.merge import materialize_with_partitions
from meterline.operators.prepare import (
    with_epoch_hour,
    explode_tags,
    with_flow_time,
    with_record_time,
    fill_default_monitoring_key,
)
from meterline.operators.skew import SaltBuckets, prefilter_by_bitmap
from meterline.parallel import run_in_parallel
from meterline.plans.run import Run
from meterline.scratch import materialize
from meterline.sources.raw import union_all
from meterline.sources.schemas import MATCH
from meterline.sources.tables import Table, null_safe_isin, partition_values


def find_missed_matches(flows_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the pairs of raw flows and records that would match if their hour labels were within tolerance.

    Rows within the time band always match if their labels agree with their event times. Every missed pair thus has a
    *mislabeled* row, so only the few mislabeled rows are joined, against the rows close in time on the other side.
    """
    is_mislabeled = F.col("hour") != period_index("second", SECONDS_PER_HOUR)
    flows_df = with_epoch_hour(with_flow_time(flows_df)).filter(is_joinable())
    records_df = with_epoch_hour(
        with_record_time(fill_default_monitoring_key(records_df))
    ).filter(is_joinable())

    def match_mislabeled_flows() -> DataFrame:
        mislabeled_df = materialize(flows_df.filter(is_mislabeled).distinct())
        return _distant_pairs(
            mislabeled_df, _filter_near_mislabeled(records_df, mislabeled_df)
        )

    def match_mislabeled_records() -> DataFrame:
        mislabeled_df = materialize(records_df.filter(is_mislabeled).distinct())
        return _distant_pairs(
            _filter_near_mislabeled(flows_df.filter(~is_mislabeled), mislabeled_df),
            mislabeled_df,
        )

    return union_all(
        run_in_parallel(
            flows_df.sparkSession, match_mislabeled_flows, match_mislabeled_records
        )
    )


def repair_late_rows(
    run: Run, region: str, since: str = EARLIEST_HOUR, reach_hours: int | None = None
) -> DataFrame:
    """Write the missed matches for a region's loaded hours to their flows' hour partitions, and return them.

    They get the load metadata of step `<target>_repair` and replace rows from earlier repairs, while regularly loaded
    rows keep theirs. Only partitions that are missing a match are rewritten. `resync` propagates the change downstream.
    Records are read from all partitions, or only those within `reach_hours` of the repaired hours if it is set.
    """
    table = run.warehouse.joined(region)
    with run.step(f"{table.name}_repair", table.place) as step:
        loaded_range = HourRange(since, run.watermark(table.name) or EARLIEST_HOUR)
        search_range = (
            ALL_HOURS if reach_hours is None else loaded_range.widened(reach_hours)
        )
        flows_df = run.sources.within(loaded_range).flows(region)
        records_df = run.sources.within(search_range).records()
        missed_df, hours = materialize_with_partitions(
            find_missed_matches(flows_df, records_df), "event_date_hour"
        )
        _reload_missing_hours(run, table, flows_df, hours - table.partitions())

        existing_df = table.read_partitions(hours)
        is_repair_row = F.col("job_id").endswith(f".{step.name}")
        unrepaired_df = missed_df.select(*MATCH.names).exceptAll(
            existing_df.filter(is_repair_row).select(*MATCH.names)
        )
        if hours := partition_values(unrepaired_df, "event_date_hour"):
            partition_filter = null_safe_isin("event_date_hour", hours)
            repair_df = run.stamped(
                step.name, missed_df.filter(partition_filter).drop("region")
            )
            table.replace_partitions(
                existing_df.filter(partition_filter & ~is_repair_row).unionByName(
                    table.clustered(repair_df)
                )
            )
            step.rows = repair_df.count()
    return missed_df


def _reload_missing_hours(
    run: Run, table: Table, flows_df: DataFrame, missing_hours: set[str]
) -> None:
    """Reload missing hour partitions, since an earlier repair may have failed between removing and replacing one."""
    if missing_hours:
        records_df = read_candidate_records(
            run.sources, HourRange(min(missing_hours), max(missing_hours))
        )
        run.write(
            table,
            match_flows_to_records(
                flows_df.filter(null_safe_isin("event_date_hour", missing_hours)),
                records_df,
            ),
        )


def _filter_near_mislabeled(df: DataFrame, mislabeled_df: DataFrame) -> DataFrame:
    """Return distinct rows within one clock hour of their subscriber's mislabeled rows. The join drops false positives."""
    event_hour = period_index("second", SECONDS_PER_HOUR)
    keys_df = mislabeled_df.select(
        "msisdn",
        F.explode(F.sequence(event_hour - 1, event_hour + 1)).alias("own_hour"),
    )
    candidates_df = prefilter_by_bitmap(df.withColumn("own_hour", event_hour), keys_df)
    return materialize(candidates_df.drop("own_hour").distinct())


def _distant_pairs(flows_df: DataFrame, records_df: DataFrame) -> DataFrame:
    flow_buckets, record_buckets = (
        SaltBuckets.measure(
            df, period=period_index("second", SECONDS_PER_HOUR), column=column
        )
        for df, column in ((flows_df, "flow_lane"), (records_df, "record_lane"))
    )
    left_df = record_buckets.copy(flow_buckets.deal(explode_tags(flows_df)))
    right_df = flow_buckets.copy(record_buckets.deal(to_right_side(records_df)))
    return select_match_columns(
        band_join(
            left_df,
            right_df,
            [flow_buckets.column, record_buckets.column],
            ~labels_adjacent(),
        )
    )
