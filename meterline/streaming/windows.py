"""Streaming traffic aggregations over event-time windows.

A late flow may belong to any past window, so totals are not kept in a watermarked state store. Instead, each
micro-batch is aggregated independently and merged into a table partitioned by the window's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    format_epoch_day,
    epoch_hour_to_timestamp,
    period_index,
)
from meterline.functions.measures import is_non_empty, flow_bytes, total
from meterline.operators.merge import MergedTable, aggregate_combiner
from meterline.operators.prepare import filter_valid_flow_times
from meterline.parallel import run_in_parallel
from meterline.plans.warehouse import Warehouse
from meterline.scratch import materialize
from meterline.sources.raw import Sources
from meterline.sources.schemas import (
    FLOWS,
    LONG,
    TEXT,
    TIMESTAMP,
    extend_schema,
    schema,
)
from meterline.sources.tables import Table
from meterline.streaming.live import Live, append_batch
from meterline.streaming.replay import DELIVERIES, replay

# A flow is late if its partition hour is more than this many hours after its event-time hour.
ON_TIME_HOURS = 2

WINDOW_SECONDS = SECONDS_PER_HOUR
SLIDE_SECONDS = 15 * 60

_TRAFFIC_KEYS = {
    "region": TEXT,
    "window_start": TIMESTAMP,
    "application_category": TEXT,
}
_TRAFFIC_MEASURES = {"flows": F.sum, "bytes": F.sum, "late_flows": F.sum}
_CELL_KEYS = {"location": TEXT, "window_start": TIMESTAMP}
_CELL_MEASURES = {"flows": F.sum, "bytes": F.sum, "max_bytes": F.max}


def hourly_traffic_table(warehouse: Warehouse) -> MergedTable:
    table_schema = schema(
        **_TRAFFIC_KEYS, **dict.fromkeys(_TRAFFIC_MEASURES, LONG), day=TEXT
    )
    combine = aggregate_combiner([*_TRAFFIC_KEYS, "day"], _TRAFFIC_MEASURES)
    return warehouse.merged_table("live_hourly_traffic", table_schema, combine, "day")


def late_flows_table(warehouse: Warehouse) -> Table:
    return warehouse.table("late_flows", extend_schema(FLOWS, batch=LONG), "batch")


def cell_load_table(warehouse: Warehouse) -> MergedTable:
    table_schema = schema(**_CELL_KEYS, **dict.fromkeys(_CELL_MEASURES, LONG), day=TEXT)
    return warehouse.merged_table(
        "live_cell_load",
        table_schema,
        aggregate_combiner([*_CELL_KEYS, "day"], _CELL_MEASURES),
        "day",
    )


def hourly_traffic(live: Live) -> DataStreamWriter:
    """Update hourly totals by region and category. Late flows are counted separately and written to a side table."""
    totals_table = hourly_traffic_table(live.warehouse)
    late_table = late_flows_table(live.warehouse)
    event_hour = period_index("second", SECONDS_PER_HOUR)
    is_late = F.col("hour") - event_hour > ON_TIME_HOURS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A single pass aggregates the on-time flows and keeps each late flow as its own group.
        aggregated_df = materialize(
            batch_df.withColumn("window_start", epoch_hour_to_timestamp(event_hour))
            .groupBy(
                *_TRAFFIC_KEYS,
                F.when(is_late, F.struct(*FLOWS.names)).alias("late_flow"),
            )
            .agg(
                F.count_if(~is_late).alias("flows"),
                total(F.when(~is_late, flow_bytes())).alias("bytes"),
            )
        )
        totals_df = aggregated_df.withColumn(
            "late_flows", F.isnotnull("late_flow").cast("long")
        ).drop("late_flow")
        run_in_parallel(
            live.feeds.spark,
            lambda: totals_table.merge(_with_day_column(totals_df), batch_id),
            lambda: append_batch(
                late_table,
                aggregated_df.dropna(subset="late_flow").select("late_flow.*"),
                batch_id,
            ),
        )

    flows_df = filter_valid_flow_times(live.feeds.distinct_flows()).filter(
        F.isnotnull("hour")
    )
    return live.writer("hourly_traffic", flows_df.drop("filed_at"), process_batch)


def sliding_cell_load(live: Live) -> DataStreamWriter:
    """Update each cell's flow count, total bytes and maximum flow size over 1-hour windows sliding every 15 minutes."""
    table = cell_load_table(live.warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by quarter hour so that only the aggregates are exploded into their four windows.
        quarter_hour_df = batch_df.groupBy(
            "location", period_index("second", SLIDE_SECONDS).alias("quarter")
        ).agg(
            F.count("*").alias("flows"),
            F.sum("bytes").alias("bytes"),
            F.max("bytes").alias("max_bytes"),
        )
        window_starts = [
            (F.col("quarter") - offset) * SLIDE_SECONDS
            for offset in range(WINDOW_SECONDS // SLIDE_SECONDS)
        ]
        windows_df = quarter_hour_df.withColumn(
            "window_start", F.explode(F.array(*map(F.timestamp_seconds, window_starts)))
        )
        table.merge(_with_day_column(windows_df), batch_id)

    flows_df = filter_valid_flow_times(
        live.feeds.distinct_flows().filter(is_non_empty("location"))
    )
    return live.writer(
        "sliding_cell_load",
        flows_df.select("location", "second", flow_bytes().alias("bytes")),
        process_batch,
    )


def stream_hourly_traffic(
    spark: SparkSession, raw_location: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the flow logs and return the hourly traffic totals."""
    warehouse = replay(
        Sources(spark, raw_location), hourly_traffic, deliveries, records=False
    )
    return hourly_traffic_table(warehouse).read().drop("day")


def stream_sliding_cell_load(
    spark: SparkSession, raw_location: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the flow logs and return the sliding-window totals per cell."""
    warehouse = replay(
        Sources(spark, raw_location), sliding_cell_load, deliveries, records=False
    )
    return cell_load_table(warehouse).read().drop("day")


def _with_day_column(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "day",
        format_epoch_day(period_index(F.unix_seconds("window_start"), SECONDS_PER_DAY)),
    )
