"""Per-flow match aggregates computed with window functions instead of a join.

Flow tags and quota records are unioned into one timeline per subscriber, monitoring key and flow hour label, and
a running aggregate propagates record values to the flows. The cost is linear in the row count even if one
subscriber has a third of the flows *and* of the records, in which case the join would be quadratic.

Results have one row per group of distinct flows that share region, subscriber, time, hour label and tag list, and
therefore have the same matches. `flows`, `vol_inc` and `vol_out` hold the group's count and sums. No flow is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.measures import monitoring_tags, total
from meterline.operators.matching import (
    BAND_SECONDS,
    LABEL_TOLERANCE_HOURS,
    to_right_side,
    is_joinable,
)
from meterline.operators.prepare import (
    distinct_flows,
    deduplicate_records,
    with_epoch_hour,
    with_record_time,
    fill_default_monitoring_key,
)
from meterline.operators.skew import SaltBuckets

# All tags of a flow share these partition keys, so the windows and the per-flow aggregation need only one shuffle.
_WINDOW_KEYS = ("msisdn", "hour", "lane")
_FLOW_GROUP_KEYS = (
    *_WINDOW_KEYS,
    "region",
    "second",
    "event_date_hour",
    "monitoring_key_tag",
)
_REPORT_KEYS = ("msisdn", "tag", "hour", "second")


def count_matches(flows_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add per-flow match counts: `matches` in total, and `next_hour_matches` for records with the next hour label."""
    reports_df = (
        to_right_side(deduplicate_records(records_df))
        .filter(is_joinable())
        .groupBy(*_REPORT_KEYS)
        .count()
    )

    # Sweep line: add a record to the running count where its time band starts and subtract it where the band ends.
    boundaries = F.array(
        *(
            _boundary_event(offset, sign)
            for offset, sign in ((-BAND_SECONDS, 1), (BAND_SECONDS + 1, -1))
        )
    )
    events_df = _build_timeline(flows_df, reports_df).select(
        "*",
        F.inline(
            F.when(_is_flow(), F.array(_boundary_event(0, 0))).otherwise(boundaries)
        ),
    )
    running_window = Window.partitionBy(*_WINDOW_KEYS, "tag").orderBy("at")
    delta = F.col("sign") * F.col("count")
    running_counts_df = events_df.withColumn(
        "at", F.col("second") + F.col("shift")
    ).withColumns(
        {
            "matches": F.sum(delta).over(running_window),
            "next_hour_matches": F.sum(F.when(F.col("hours_later") == 1, delta)).over(
                running_window
            ),
        }
    )
    per_flow_aggs = [
        (total(name) / _flow_count()).cast("long").alias(name)
        for name in ("matches", "next_hour_matches")
    ]
    return _aggregate_per_flow(running_counts_df, *per_flow_aggs)


def nearest_match(
    flows_df: DataFrame, records_df: DataFrame, attribute: str
) -> DataFrame:
    """Add `reserved_2` and `attribute` from the matching record nearest in time. Both are null if there is no match.

    Ties are broken by earliest record, then smallest key, then smallest attribute with nulls last.
    """
    prepared_df = to_right_side(
        with_epoch_hour(with_record_time(fill_default_monitoring_key(records_df)))
    ).filter(is_joinable())
    timeline_df = _build_timeline(
        flows_df,
        prepared_df.groupBy(*_REPORT_KEYS).agg(F.min(attribute).alias("value")),
    )

    second, value = F.col("second"), F.col("value")
    candidates = []
    for direction, sort_order, rank in (
        ("before", second.asc(), -second),
        ("after", second.desc(), second),
    ):
        report = F.when(
            ~_is_flow(),
            F.struct(
                rank.alias("rank"), value.isNull().alias("unnamed"), value, second
            ),
        )
        timeline_df = timeline_df.withColumn(
            direction,
            F.min(report).over(
                Window.partitionBy(*_WINDOW_KEYS, "tag").orderBy(sort_order)
            ),
        )
        distance = F.abs(second - F.col(f"{direction}.second")).alias("distance")
        candidate = F.struct(
            distance,
            f"{direction}.second",
            "tag",
            f"{direction}.unnamed",
            f"{direction}.value",
        )
        candidates.append(F.when(distance <= BAND_SECONDS, candidate))

    nearest_df = _aggregate_per_flow(
        timeline_df, F.min(F.least(*candidates)).alias("nearest")
    )
    return nearest_df.withColumns(
        {"reserved_2": F.col("nearest.tag"), attribute: F.col("nearest.value")}
    ).drop("nearest")


def _build_timeline(flows_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Union flows, exploded by tag, with reports replicated per salt bucket and per flow hour label within tolerance."""
    buckets = SaltBuckets.measure(flows_df, period=F.col("event_date_hour"))
    salted_df = buckets.deal(distinct_flows(flows_df), scatter=~is_joinable())
    tags_df = salted_df.select(
        *_FLOW_GROUP_KEYS,
        "vol_inc",
        "vol_out",
        F.posexplode_outer(monitoring_tags()).alias("position", "tag"),
    )
    hour_offsets = F.sequence(
        F.lit(-LABEL_TOLERANCE_HOURS), F.lit(LABEL_TOLERANCE_HOURS)
    )
    replicated_df = buckets.copy(reports_df).withColumn(
        "hours_later", F.explode(hour_offsets)
    )
    replicated_df = replicated_df.withColumn(
        "hour", F.col("hour") - F.col("hours_later")
    )
    return tags_df.unionByName(replicated_df, allowMissingColumns=True).repartition(
        *_WINDOW_KEYS
    )


def _aggregate_per_flow(timeline_df: DataFrame, *aggs: Column) -> DataFrame:
    volume_sums = [
        total(F.when(_is_first_tag(), F.col(name))).alias(name)
        for name in ("vol_inc", "vol_out")
    ]
    return (
        timeline_df.filter(_is_flow())
        .groupBy(*_FLOW_GROUP_KEYS)
        .agg(_flow_count().alias("flows"), *volume_sums, *aggs)
        .drop("lane")
    )


def _boundary_event(offset_seconds: int, sign: int) -> Column:
    return F.struct(F.lit(offset_seconds).alias("shift"), F.lit(sign).alias("sign"))


def _is_flow() -> Column:
    return F.col("region").isNotNull()


def _is_first_tag() -> Column:
    return F.col("position").isNull() | (F.col("position") == 0)


def _flow_count() -> Column:
    return F.count_if(_is_first_tag())
