"""Fair-use alerts, raised when a subscriber's daily usage on a monitoring key first reaches a threshold.

Late records count at their event time, so they can change an alert's timestamp, and negative usage can retract an
alert. Each group's per-second usage is therefore stored, partitioned by day: per micro-batch until two days after that
day, then compacted into a ledger table. A micro-batch reads only the days its records belong to. A retracted alert
keeps its row with a null timestamp, for consumers that have already acted on it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.hours import parse_hour_label
from meterline.functions.measures import is_non_empty, total
from meterline.operators.merge import (
    MergedTable,
    upsert_combiner,
    materialize_with_partitions,
)
from meterline.operators.prepare import (
    RECORD_COLUMNS,
    filter_valid_record_times,
    fill_default_monitoring_key,
)
from meterline.parallel import run_in_parallel
from meterline.plans.warehouse import Warehouse
from meterline.sources.raw import QUOTA_TABLE, Sources, as_records
from meterline.sources.schemas import LONG, TEXT, TIMESTAMP, extend_schema, schema
from meterline.sources.tables import Table, null_safe_isin
from meterline.streaming.arrivals import Arrivals
from meterline.streaming.live import Live, append_batch, batched_table
from meterline.streaming.replay import DELIVERIES, replay

THRESHOLD_BYTES = (10_000_000, 50_000_000)
OPEN_DAYS = 2

_GROUP_KEYS = {"msisdn": TEXT, "reserved_2": TEXT, "day": TEXT}
_ALERT_SCHEMA = schema(
    **_GROUP_KEYS, threshold=LONG, reached_ts=TIMESTAMP, total_bytes=LONG
)
_USAGE_SCHEMA = schema(**_GROUP_KEYS, second=LONG, used=LONG)


def alerts_table(warehouse: Warehouse) -> MergedTable:
    combine = upsert_combiner(
        [*_GROUP_KEYS, "threshold"], ["last_batch", "reached_ts", "total_bytes"]
    )
    return warehouse.merged_table(
        "usage_alerts", extend_schema(_ALERT_SCHEMA, last_batch=LONG), combine, "day"
    )


def open_days_table(warehouse: Warehouse) -> Table:
    return batched_table(warehouse, "usage_of_open_days", _USAGE_SCHEMA, "day")


def ledger_table(warehouse: Warehouse) -> Table:
    return batched_table(warehouse, "usage_ledger", _USAGE_SCHEMA, "day")


def usage_alerts(live: Live) -> DataStreamWriter:
    """Upsert usage alerts, correcting existing ones when late records change them."""
    alerts, open_usage, ledger = (
        get_table(live.warehouse)
        for get_table in (alerts_table, open_days_table, ledger_table)
    )

    def process_batch(arrivals: Arrivals) -> None:
        batch_id = arrivals.batch_id
        watermark_hour = arrivals.passed
        new_usage_df, batch_days = materialize_with_partitions(
            _usage_per_second(as_records(arrivals.new())), "day"
        )
        closed_days = {day for day, batch in ledger.leaves() if batch < batch_id}
        open_days = (open_usage.partitions() | batch_days) - closed_days
        days_to_close = {
            day
            for day in open_days
            if parse_hour_label(f"{day}--00") + 24 * (1 + OPEN_DAYS) <= watermark_hour
        }

        def read_prior_batches(table: Table, days: Collection[str]) -> DataFrame:
            return (
                table.read_partitions(days)
                .filter(F.col("batch") < batch_id)
                .drop("batch")
            )

        ledger_days = (batch_days & closed_days) | days_to_close
        is_ledger_day = null_safe_isin("day", ledger_days)

        def append_to_ledger() -> None:
            if ledger_days:
                append_batch(
                    ledger,
                    new_usage_df.filter(is_ledger_day).unionByName(
                        read_prior_batches(open_usage, days_to_close)
                    ),
                    batch_id,
                )

        history_df = read_prior_batches(ledger, batch_days & closed_days).unionByName(
            read_prior_batches(open_usage, batch_days - closed_days)
        )
        columns = {
            "reached_ts": F.timestamp_seconds("crossing.second"),
            "total_bytes": F.col("crossing.total"),
            "last_batch": F.lit(batch_id),
        }
        run_in_parallel(
            live.feeds.spark,
            lambda: append_batch(
                open_usage, new_usage_df.filter(~is_ledger_day), batch_id
            ),
            append_to_ledger,
            lambda: alerts.merge(
                _changed_threshold_crossings(history_df, new_usage_df).withColumns(
                    columns
                ),
                batch_id,
            ),
        )

    return live.holding_writer("usage_alerts", [QUOTA_TABLE], process_batch)


def stream_usage_alerts(
    spark: SparkSession, raw_location: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the quota records and return the alerts that have not been retracted."""
    warehouse = replay(
        Sources(spark, raw_location),
        usage_alerts,
        deliveries,
        flows=False,
        keyed_state=False,
    )
    return (
        alerts_table(warehouse)
        .read()
        .filter(F.isnotnull("reached_ts"))
        .select(*_ALERT_SCHEMA.names)
    )


def _usage_per_second(records_df: DataFrame) -> DataFrame:
    """Drop exact duplicates and sum the usage per group and second."""
    deduplicated_df = fill_default_monitoring_key(
        records_df.select(*RECORD_COLUMNS).filter(is_non_empty("msisdn"))
    ).distinct()
    valid_df = filter_valid_record_times(deduplicated_df).withColumn(
        "day", F.substring("time_text", 1, 10)
    )
    return valid_df.groupBy(*_GROUP_KEYS, "second").agg(
        total("quota_usage").alias("used")
    )


def _changed_threshold_crossings(
    history_df: DataFrame, new_usage_df: DataFrame
) -> DataFrame:
    """Return the first `crossing` of each group and threshold where the new usage changes it, or null if retracted.

    The window runs over a day's per-second aggregates rather than its individual records.
    """
    usage_df = history_df.withColumn("known", F.col("used")).unionByName(
        new_usage_df.withColumn("known", F.lit(0))
    )
    cumulative_window = Window.partitionBy(*_GROUP_KEYS).orderBy("second")
    cumulative_df = usage_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("used", "known")}
    )
    exploded_df = cumulative_df.withColumn(
        "threshold", F.explode(F.lit(list(THRESHOLD_BYTES)))
    )
    reached_df = exploded_df.filter(F.greatest("used", "known") >= F.col("threshold"))

    def first_crossing(name: str) -> Column:
        return F.min(
            F.when(
                F.col(name) >= F.col("threshold"),
                F.struct("second", F.col(name).alias("total")),
            )
        )

    agg_exprs = first_crossing("used").alias("crossing"), first_crossing("known").alias(
        "was"
    )
    return (
        reached_df.groupBy(*_GROUP_KEYS, "threshold")
        .agg(*agg_exprs)
        .filter("crossing IS DISTINCT FROM was")
        .drop("was")
    )
