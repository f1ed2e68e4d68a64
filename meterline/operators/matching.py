"""The core join of the warehouse: flows to the quota records that metered them.

A flow and a record *match* if they have the same subscriber, the record's monitoring key is one of the
flow's tags, and both their event times and their hour partition labels are at most an hour apart. The
join is many-to-many: a flow appears once per matching record.

Joining on subscriber and monitoring key alone would cross join a subscriber's whole history in one task.
The join key therefore includes a time slot of a few hours, and subscribers that are still skewed are salted.
Batch loads and streaming micro-batches both join rows that have been partitioned by `Shards`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.clock import SECONDS_PER_HOUR, hour_label, period_index
from meterline.functions.hours import HourRange, format_hour_label, merge_hour_ranges
from meterline.operators.prepare import (
    with_epoch_hour,
    explode_tags,
    with_flow_time,
    with_record_time,
    fill_default_monitoring_key,
)
from meterline.operators.shards import SHARD_KEYS, Shards
from meterline.operators.skew import SaltBuckets
from meterline.scratch import cached
from meterline.sources.raw import Sources, union_all
from meterline.sources.schemas import MATCH

BAND_SECONDS = SECONDS_PER_HOUR
LABEL_TOLERANCE_HOURS = 1

_SLOT_SECONDS = 4 * BAND_SECONDS


class RegionalJoin:
    """Context manager that joins an hour range for each of several regions, giving one DataFrame per region.

    Regions whose record hours overlap share a shard layout, so those records are measured, read, shuffled and parsed
    once. They stay cached until the context exits; partitions lost with an executor are recomputed from the raw table.
    """

    def __init__(self, sources: Sources, hours: Mapping[str, HourRange]) -> None:
        self._sources = sources
        self._hours = {
            region: hour_range for region, hour_range in hours.items() if hour_range
        }
        record_ranges = merge_hour_ranges(
            hour_range.widened(LABEL_TOLERANCE_HOURS)
            for hour_range in self._hours.values()
        )
        self._preparing = {record_range: Lock() for record_range in record_ranges}
        self._joins: dict[str, tuple[Shards, DataFrame, DataFrame]] = {}
        self._cached: list[DataFrame] = []

    def __enter__(self) -> RegionalJoin:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for cached_df in self._cached:
            cached_df.unpersist()

    def matches(self, region: str) -> DataFrame:
        record_range = next(
            candidate
            for candidate in self._preparing
            if self._hours[region].first in candidate
        )
        with self._preparing[record_range]:
            if region not in self._joins:
                self._prepare(record_range)
        return _build_matches(*self._joins[region])

    def last_flow_hour(self, region: str) -> str | None:
        """Return the latest valid flow hour label in the shard layout used for the region's `matches`."""
        shards, _, _ = self._joins[region]
        return format_hour_label(max(shards.stretches)) if shards.stretches else None

    def _prepare(self, record_range: HourRange) -> None:
        hours_by_region = {
            region: hours
            for region, hours in self._hours.items()
            if hours.first in record_range
        }
        flows_by_region = {
            region: self._sources.within(hours).flows(region)
            for region, hours in hours_by_region.items()
        }
        records = self._sources.within(record_range).records()
        shards = Shards.measure(
            union_all(flows_by_region.values()), records, LABEL_TOLERANCE_HOURS
        )
        sharded_records = _shard_right_side(shards, records)
        if len(flows_by_region) > 1:
            sharded_records = cached(sharded_records)
            self._cached.append(sharded_records)
        self._joins |= {
            region: (shards, flows, sharded_records)
            for region, flows in flows_by_region.items()
        }


def match_flows_to_records(flows: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per match of raw flows and records, shuffling each side once. Output is clustered by hour."""
    shards = Shards.measure(flows, records, LABEL_TOLERANCE_HOURS)
    return _build_matches(shards, flows, _shard_right_side(shards, records))


def find_new_matches(
    flows: DataFrame, records: DataFrame, salt_buckets: Sequence[SaltBuckets] = ()
) -> DataFrame:
    """Like `match_flows_to_records`, but keep only matches where the `new` column is true on either side."""
    shards = Shards.measure(flows, records, LABEL_TOLERANCE_HOURS, salt_buckets)
    sharded_records = _shard_right_side(
        shards, records.withColumnRenamed("new", "partner_new")
    )
    return select_match_columns(
        _join_sharded(shards, flows, sharded_records).filter("new OR partner_new")
    )


def find_unmatched_tags(
    flows: DataFrame, records: DataFrame, salt_buckets: Sequence[SaltBuckets] = ()
) -> DataFrame:
    """Return one row per distinct raw flow and `tag` that is joinable but has no match. Output is clustered by hour.

    A record's payload does not affect whether it matches, so one record per subscriber, key and second is enough.
    """
    record_keys = records.select("msisdn", "reserved_2", "time_text", "event_date_hour")
    shards = Shards.measure(flows, record_keys, LABEL_TOLERANCE_HOURS, salt_buckets)
    # The anti join needs all of a subscriber's records in the flow's partition, so deduplicate hot keys instead of salting.
    deduplicated_keys = shards.record_lanes.without_hot_repeats(record_keys)
    shards = replace(shards, record_lanes=SaltBuckets(column="record_lane"))
    return _join_sharded(
        shards, flows, _shard_right_side(shards, deduplicated_keys), "left_anti"
    ).filter(is_joinable())


def match_hours(sources: Sources, hours: HourRange, *regions: str) -> DataFrame:
    """Match the regions' flows in `hours`, reading only those partitions and the record partitions around them."""
    return match_flows_to_records(
        sources.within(hours).flows(*regions), read_candidate_records(sources, hours)
    )


def find_hours_with_matches(
    sources: Sources, hours: HourRange, region: str
) -> DataFrame:
    """Return each `event_date_hour` in the range where the region has a match, using only join keys and times."""
    flow_keys = reduce_to_boundary_rows(
        explode_tags(
            with_epoch_hour(with_flow_time(sources.within(hours).flows(region)))
        )
    )
    record_keys = reduce_to_boundary_rows(
        to_right_side(
            with_epoch_hour(
                with_record_time(
                    fill_default_monitoring_key(read_candidate_records(sources, hours))
                )
            )
        )
    )
    matched_hours = (
        band_join(flow_keys, record_keys, [], labels_adjacent(), "left_semi")
        .select("hour")
        .distinct()
    )
    return matched_hours.select(hour_label(F.col("hour")).alias("event_date_hour"))


def read_candidate_records(sources: Sources, hours: HourRange) -> DataFrame:
    """Read the records that flows in `hours` could match."""
    return sources.within(hours.widened(LABEL_TOLERANCE_HOURS)).records()


def match_all_flows(sources: Sources) -> DataFrame:
    return match_flows_to_records(sources.flows(), sources.records())


def band_join(
    left: DataFrame,
    right: DataFrame,
    salt_columns: Sequence[str],
    label_condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join prepared rows on `msisdn`, `tag` and `salt_columns` where `second` is within the band and `label_condition` holds.

    The right side's `second` and `hour` are renamed to `partner_second` and `partner_hour`; its other column names
    must not collide with the left side's. Each right row is replicated to every time slot its band overlaps (at
    most two), while each left row belongs to exactly one slot, so the join produces no duplicate pairs.
    """
    slot = period_index("second", _SLOT_SECONDS)
    if how in ("inner", "left_semi"):
        left = left.filter(is_joinable())
    else:
        # Rows that cannot match would skew the join on null keys; give them an arbitrary slot to spread them out.
        slot = F.when(is_joinable(), slot).otherwise(F.hash(*left.columns))

    join_keys = ["msisdn", "tag", "slot", *salt_columns]
    first_slot, last_slot = (
        f"floor((second + {sign * BAND_SECONDS}) / {_SLOT_SECONDS})" for sign in (-1, 1)
    )
    right = right.filter(is_joinable()).withColumn(
        "slot", F.expr(f"explode(sequence({first_slot}, {last_slot}))")
    )
    right = right.withColumnsRenamed(
        {name: f"partner_{name}" for name in (*join_keys, "second", "hour")}
    )

    conditions = [
        *(f"{name} = partner_{name}" for name in join_keys),
        f"abs(second - partner_second) <= {BAND_SECONDS}",
    ]
    joined = left.withColumn("slot", slot).join(
        right, F.expr(" AND ".join(conditions)) & label_condition, how
    )
    return joined.drop(
        "slot", *salt_columns, *(f"partner_{name}" for name in join_keys)
    )


def labels_adjacent() -> Column:
    return F.expr(f"abs(hour - partner_hour) <= {LABEL_TOLERANCE_HOURS}")


def is_joinable() -> Column:
    """Return a predicate that is true for prepared rows with a non-null subscriber, event time and hour."""
    return F.expr("msisdn IS NOT NULL AND second IS NOT NULL AND hour IS NOT NULL")


def to_right_side(records: DataFrame) -> DataFrame:
    """Reshape prepared quota records into the right side of `band_join`."""
    return records.withColumn("tag", F.col("reserved_2")).drop("event_date_hour")


def select_match_columns(joined: DataFrame) -> DataFrame:
    """Select `region` followed by the columns of the `MATCH` schema."""
    return joined.withColumnRenamed("tag", "monitoring_key_tag_exploded").selectExpr(
        "region", *MATCH.names
    )


def reduce_to_boundary_rows(df: DataFrame) -> DataFrame:
    """Reduce one join side to the rows needed to decide whether the other side has *any* match in it.

    The band is wider than a clock hour, so if it contains a row it also contains the first or last row of that
    row's clock hour. Keeping only those two makes a semi or anti join linear, even for skewed subscribers.
    """
    grouped = df.filter(is_joinable()).groupBy(
        "msisdn",
        "tag",
        "hour",
        period_index("second", SECONDS_PER_HOUR).alias("clock_hour"),
    )
    boundaries = grouped.agg(
        F.array_distinct(F.array(F.min("second"), F.max("second"))).alias("seconds")
    )
    return boundaries.select(
        "msisdn", "tag", "hour", F.explode("seconds").alias("second")
    )


def _shard_right_side(shards: Shards, records: DataFrame) -> DataFrame:
    return to_right_side(
        with_record_time(shards.place_records(fill_default_monitoring_key(records)))
    )


def _build_matches(
    shards: Shards, flows: DataFrame, sharded_records: DataFrame
) -> DataFrame:
    return select_match_columns(_join_sharded(shards, flows, sharded_records))


def _join_sharded(
    shards: Shards, flows: DataFrame, sharded_records: DataFrame, how: str = "inner"
) -> DataFrame:
    flow_tags = explode_tags(with_flow_time(shards.place_flows(flows)))
    return band_join(
        flow_tags,
        sharded_records.hint(shards.join_strategy),
        SHARD_KEYS,
        labels_adjacent(),
        how,
    )
