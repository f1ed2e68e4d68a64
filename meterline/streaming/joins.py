"""Streaming joins of flows and quota records, using the same band join as the hourly loads."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.hours import (
    EARLIEST_HOUR,
    HourRange,
    parse_hour_label,
    format_hour_label,
)
from meterline.functions.measures import flow_bytes
from meterline.operators.marts import VOLUME_COLUMNS
from meterline.operators.matching import (
    LABEL_TOLERANCE_HOURS,
    find_new_matches,
    find_unmatched_tags,
)
from meterline.operators.merge import MergedTable, aggregate_combiner
from meterline.parallel import run_in_parallel
from meterline.plans.warehouse import Warehouse
from meterline.sources.raw import Sources
from meterline.sources.schemas import (
    LONG,
    MATCH,
    TEXT,
    extend_schema,
    select_fields,
    schema,
)
from meterline.sources.tables import Table
from meterline.streaming.arrivals import Arrivals
from meterline.streaming.lanes import StreamLanes
from meterline.streaming.live import Live, append_batch, batched_table
from meterline.streaming.replay import DELIVERIES, replay

_TOTAL_KEYS = ("event_date", "provinsi", "quota_name", "application_category")
_TOTAL_MEASURES = ("matches", *VOLUME_COLUMNS)

_UNMETERED_SCHEMA = schema(
    region=TEXT,
    msisdn=TEXT,
    timestamp_text=TEXT,
    monitoring_key=TEXT,
    application=TEXT,
    bytes=LONG,
    event_date_hour=TEXT,
)


def matches_table(warehouse: Warehouse) -> Table:
    return batched_table(
        warehouse, "live_matches", extend_schema(MATCH, region=TEXT), "event_date_hour"
    )


def daily_totals_table(warehouse: Warehouse) -> MergedTable:
    table_schema = extend_schema(
        select_fields(MATCH, _TOTAL_KEYS), **dict.fromkeys(_TOTAL_MEASURES, LONG)
    )
    combine = aggregate_combiner(_TOTAL_KEYS, dict.fromkeys(_TOTAL_MEASURES, F.sum))
    return warehouse.merged_table(
        "live_daily_totals", table_schema, combine, "event_date"
    )


def unmetered_table(warehouse: Warehouse) -> Table:
    return batched_table(
        warehouse, "unmetered_flows", _UNMETERED_SCHEMA, "event_date_hour"
    )


def enrich(live: Live) -> DataStreamWriter:
    """Append each match as soon as both its flow and its quota record have arrived."""
    return _build_match_writer(
        live,
        "enrich",
        partial(append_batch, matches_table(live.warehouse), laid_out=True),
    )


def daily_totals(live: Live) -> DataStreamWriter:
    """Incrementally aggregate matches by date, province, package and category."""
    table = daily_totals_table(live.warehouse)

    def merge_batch(matches_df: DataFrame, batch_id: int) -> None:
        table.merge(matches_df.withColumn("matches", F.lit(1)), batch_id)

    return _build_match_writer(live, "daily_totals", merge_batch)


def unmetered_flows(live: Live) -> DataStreamWriter:
    """Append each unmatched flow tag once the watermark of all feeds has passed its join window."""
    table = unmetered_table(live.warehouse)
    salt_buckets = _build_salt_buckets(live, "unmetered_flows")

    def process_batch(arrivals: Arrivals) -> None:
        first_hour = max(
            arrivals.passed_before + 1 - LABEL_TOLERANCE_HOURS,
            parse_hour_label(EARLIEST_HOUR),
        )
        last_hour = arrivals.passed - LABEL_TOLERANCE_HOURS
        if first_hour <= last_hour:
            flows_df, records_df = arrivals.with_earlier(
                range(
                    first_hour - LABEL_TOLERANCE_HOURS,
                    last_hour + LABEL_TOLERANCE_HOURS + 1,
                )
            )
            expired_flows_df = flows_df.filter(
                HourRange(
                    format_hour_label(first_hour), format_hour_label(last_hour)
                ).holds()
            )
            columns = {"monitoring_key": F.col("tag"), "bytes": flow_bytes()}
            unmatched_df = find_unmatched_tags(
                expired_flows_df, records_df, salt_buckets
            ).withColumns(columns)
            append_batch(table, unmatched_df, arrivals.batch_id, laid_out=True)

    return live.holding_writer(
        "unmetered_flows",
        live.feeds.delivered().hourly_names(),
        process_batch,
        2 * LABEL_TOLERANCE_HOURS,
    )


def stream_enrich(
    spark: SparkSession, raw_location: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the raw tables through the streaming join and return all matches."""
    warehouse = replay(
        Sources(spark, raw_location), enrich, deliveries, keyed_state=False
    )
    return matches_table(warehouse).read().select("region", *MATCH.names)


def stream_daily_totals(
    spark: SparkSession, raw_location: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the raw tables and return the daily totals."""
    warehouse = replay(
        Sources(spark, raw_location), daily_totals, deliveries, keyed_state=False
    )
    return daily_totals_table(warehouse).read()


def stream_unmetered_flows(
    spark: SparkSession, raw_location: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the raw tables with a final flush and return the flow tags reported as unmetered."""
    warehouse = replay(
        Sources(spark, raw_location),
        unmetered_flows,
        deliveries,
        flush=True,
        keyed_state=False,
    )
    return unmetered_table(warehouse).read().drop("batch")


def _build_match_writer(
    live: Live, job_name: str, write_matches: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `write_matches` with each micro-batch's new matches and its batch ID."""
    salt_buckets = _build_salt_buckets(live, job_name)
    offsets = range(-LABEL_TOLERANCE_HOURS, LABEL_TOLERANCE_HOURS + 1)

    def process_batch(arrivals: Arrivals) -> None:
        flows_df, records_df = arrivals.with_earlier(
            {hour + offset for hour in arrivals.hours for offset in offsets}
        )
        write_matches(
            find_new_matches(flows_df, records_df, salt_buckets), arrivals.batch_id
        )

    return live.holding_writer(
        job_name,
        live.feeds.delivered().hourly_names(),
        process_batch,
        LABEL_TOLERANCE_HOURS,
    )


def _build_salt_buckets(live: Live, job_name: str) -> list[StreamLanes]:
    """Build salt buckets for both join sides. A subscriber is salted on its skewed side and replicated on the other."""
    return run_in_parallel(
        live.feeds.spark,
        lambda: live.lanes(job_name, "flow_lane", Sources.flows),
        lambda: live.lanes(job_name, "record_lane", Sources.records),
    )
