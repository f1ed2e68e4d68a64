"""Streaming sessionization by subscriber and application. A flow can extend or merge sessions however late it arrives.

Sessions are split at midnight and the table is partitioned by day, so rows never move between partitions. Each
micro-batch writes only its own partial sessions. `read_sessions` merges them, including across midnight.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.clock import SECONDS_PER_DAY, format_epoch_day, period_index
from meterline.functions.measures import is_non_empty, flow_bytes
from meterline.operators.merge import MergedTable
from meterline.operators.prepare import filter_valid_flow_times
from meterline.operators.sessions import events_to_spans, merge_spans
from meterline.plans.warehouse import Warehouse
from meterline.sources.raw import Sources
from meterline.sources.schemas import LONG, TEXT, extend_schema, schema
from meterline.streaming.live import Live
from meterline.streaming.replay import DELIVERIES, replay

GAP_SECONDS = 600

_SESSION_SCHEMA = schema(
    msisdn=TEXT, application=TEXT, start=LONG, end=LONG, flows=LONG, bytes=LONG
)
_KEYS = ("msisdn", "application")
_SUM_COLUMNS = ("flows", "bytes")


def sessions_table(warehouse: Warehouse) -> MergedTable:
    combine = partial(
        merge_spans, keys=[*_KEYS, "day"], gap=GAP_SECONDS, sums=_SUM_COLUMNS
    )
    return warehouse.merged_table(
        "live_sessions", extend_schema(_SESSION_SCHEMA, day=TEXT), combine, "day"
    )


def application_sessions(live: Live) -> DataStreamWriter:
    """Incrementally update the sessions table. An event-time gap of more than ten minutes ends a session."""
    flows_df = filter_valid_flow_times(
        live.feeds.distinct_flows().filter(
            is_non_empty("msisdn") & F.isnotnull("application")
        )
    )
    columns = {
        "day": format_epoch_day(period_index("second", SECONDS_PER_DAY)),
        "flows": F.lit(1),
        "bytes": flow_bytes(),
    }
    spans_df = (
        events_to_spans(flows_df)
        .withColumns(columns)
        .select(*_SESSION_SCHEMA.names, "day")
    )
    return live.writer(
        "application_sessions", spans_df, sessions_table(live.warehouse).merge
    )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the current sessions, including those still open."""
    partial_sessions_df = (
        sessions_table(warehouse).read().select(*_SESSION_SCHEMA.names)
    )
    near_midnight = (F.pmod("start", F.lit(SECONDS_PER_DAY)) <= GAP_SECONDS) | (
        F.pmod("end", F.lit(SECONDS_PER_DAY)) >= SECONDS_PER_DAY - GAP_SECONDS
    )
    merged_df = merge_spans(
        partial_sessions_df.filter(near_midnight), _KEYS, GAP_SECONDS, _SUM_COLUMNS
    )
    sessions_df = partial_sessions_df.filter(~near_midnight).unionByName(merged_df)
    timestamp_columns = [
        F.timestamp_seconds(bound).alias(f"{bound}_ts") for bound in ("start", "end")
    ]
    return sessions_df.select(*_KEYS, *timestamp_columns, *_SUM_COLUMNS)


def stream_application_sessions(
    spark: SparkSession, raw_location: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the flow logs and return the resulting sessions."""
    return read_sessions(
        replay(
            Sources(spark, raw_location),
            application_sessions,
            deliveries,
            records=False,
        )
    )
