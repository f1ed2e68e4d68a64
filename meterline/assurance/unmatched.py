"""Reports on flows and quota records that are missing from the joined or the national table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import extract_label_date
from meterline.functions.hours import EARLIEST_HOUR, HourRange
from meterline.functions.measures import (
    flow_bytes,
    monitoring_key,
    monitoring_tags,
    total,
)
from meterline.operators.grids import build_hour_spine
from meterline.operators.matching import (
    LABEL_TOLERANCE_HOURS,
    band_join,
    labels_adjacent,
    match_flows_to_records,
    reduce_to_boundary_rows,
)
from meterline.operators.prepare import (
    RECORD_COLUMNS,
    deduplicate_records,
    with_epoch_hour,
    explode_tags,
    with_flow_time,
)
from meterline.operators.skew import SaltBuckets, salted_join
from meterline.operators.timeline import count_matches
from meterline.plans.control import next_hour_to_load, collect_watermarks
from meterline.plans.warehouse import UNION_TARGET, joined_target
from meterline.scratch import materialize
from meterline.sources.raw import Sources, union_all


def unmatched_flow_reasons(spark: SparkSession, raw_location: str) -> DataFrame:
    """Count distinct flows per region, day and reason: `matched`, or the first applicable cause of the mismatch."""
    sources = Sources(spark, raw_location)
    initial_reason = (
        F.when(F.col("matches") > 0, "matched")
        .when(F.isnull("msisdn"), "no_subscriber")
        .when(F.isnull("second") | F.isnull("hour"), "bad_time")
        .when(F.isnull("monitoring_key_tag"), "no_tag")
    )
    # Only valid but unmatched flows keep the join keys needed to look up their records at other times.
    lookup_keys = [
        F.when(initial_reason.isNull(), F.col(name)).alias(name)
        for name in ("msisdn", "monitoring_key_tag")
    ]
    flow_groups = materialize(
        count_matches(sources.flows(), sources.records())
        .groupBy(
            "region",
            extract_label_date().alias("day"),
            initial_reason.alias("reason"),
            *lookup_keys,
        )
        .agg(F.sum("flows").alias("flows"), total(flow_bytes()).alias("bytes"))
    )
    resolved = _add_unmatched_reason(
        flow_groups.filter(F.isnull("reason")).drop("reason"), sources.records()
    )
    reasons = flow_groups.filter(F.isnotnull("reason")).unionByName(resolved)
    return reasons.groupBy("region", "day", "reason").agg(
        F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes")
    )


def unmatched_quota_records(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return distinct quota records with no matching flow in any region, flagging whether the subscriber has any flows."""
    sources = Sources(spark, raw_location)
    flows = sources.flows()
    records = sources.records()
    salt_buckets = SaltBuckets.measure(records)
    tagged_records = deduplicate_records(records).withColumn("tag", F.col("reserved_2"))
    boundary_flows = reduce_to_boundary_rows(
        explode_tags(with_epoch_hour(with_flow_time(flows)))
    )
    unmatched = band_join(
        salt_buckets.deal(tagged_records),
        salt_buckets.copy(boundary_flows),
        [salt_buckets.column],
        labels_adjacent(),
        "left_anti",
    )
    subscribers = flows.select("msisdn", F.lit(True).alias("known")).distinct()
    joined = salted_join(
        unmatched.select(*RECORD_COLUMNS), subscribers, salt_buckets, "left"
    )
    return joined.select(
        *RECORD_COLUMNS, F.isnotnull("known").alias("subscriber_has_flows")
    )


def union_skipped_hours(spark: SparkSession, raw_location: str) -> DataFrame:
    """List each lagging region's hours that the union's shared watermark has passed, with the matches that would be lost."""
    sources = Sources(spark, raw_location)
    control = sources.load_control()
    watermarks = collect_watermarks(
        control, [UNION_TARGET, *map(joined_target, sources.regions)]
    )
    union_watermark = watermarks[UNION_TARGET] or EARLIEST_HOUR
    skipped = {
        region: HourRange(
            next_hour_to_load(watermarks[joined_target(region)]), union_watermark
        )
        for region in sources.regions
    }

    flows = union_all(
        sources.within(hours).flows(region) for region, hours in skipped.items()
    )
    all_skipped = HourRange(
        min(hours.first for hours in skipped.values()), union_watermark
    )
    keys = ["region", "event_date_hour"]
    losses = (
        match_flows_to_records(
            flows, sources.within(all_skipped.widened(LABEL_TOLERANCE_HOURS)).records()
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("lost_rows"),
            F.count_distinct("msisdn").alias("subscribers"),
            total(flow_bytes()).alias("lost_bytes"),
        )
    )
    hour_spine = union_all(
        build_hour_spine(spark, hours).withColumn("region", F.lit(region))
        for region, hours in skipped.items()
    )
    return hour_spine.join(losses, keys, "left").fillna(0)


def _add_unmatched_reason(flow_groups: DataFrame, records: DataFrame) -> DataFrame:
    """Add a `reason` column: the subscriber has no records, none for the flow's tags, or none in the match window."""
    record_keys = records.select(
        "msisdn", monitoring_key().alias("tag"), F.lit(True).alias("tag_known")
    ).distinct()
    subscribers = record_keys.select(
        "msisdn", F.lit(True).alias("subscriber_known")
    ).distinct()
    joined = (
        flow_groups.join(subscribers, "msisdn", "left")
        .withColumn("tag", F.explode(monitoring_tags()))
        .join(record_keys, ["msisdn", "tag"], "left")
    )
    reason = (
        F.when(F.bool_or("tag_known"), "out_of_window")
        .when(F.bool_or("subscriber_known"), "unknown_tag")
        .otherwise("unknown_subscriber")
    )
    return joined.groupBy(*flow_groups.columns).agg(reason.alias("reason"))
