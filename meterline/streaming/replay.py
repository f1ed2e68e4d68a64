"""Replay stored raw tables through a streaming job, to rebuild its tables or test it on historical data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.measures import total
from meterline.operators.prepare import filter_valid_labels
from meterline.operators.skew import rows_per_salt_bucket
from meterline.parallel import parallel_map
from meterline.plans.warehouse import Warehouse
from meterline.scratch import materialize_with_metric, new_scratch_path
from meterline.session import LOCAL_CHECKPOINT_SETTINGS
from meterline.sizing import configure
from meterline.sources.raw import QUOTA_TABLE, Sources, union_all
from meterline.sources.tables import partition_values
from meterline.streaming.feeds import Feeds
from meterline.streaming.live import Live

DELIVERIES = 3

_MAX_ROWS_PER_CORE = 200_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


def replay(
    sources: Sources,
    job: Callable[[Live], DataStreamWriter],
    deliveries: int = DELIVERIES,
    *,
    flows: bool = True,
    records: bool = True,
    flush: bool = False,
    keyed_state: bool = True,
) -> Warehouse:
    """Replay flows, quota records or both in hour-label order and return the scratch warehouse with the job's output.

    With `keyed_state`, large tables are split into more than `deliveries` chunks to keep the state small. The job
    stops after each delivery and resumes from its checkpoint for the next. With `flush`, the end of the feeds is
    signaled, for jobs that buffer rows until the watermark advances.
    """
    spark = sources.spark
    tables = sources.hourly_tables()
    tables = {
        name: df
        for name, df in tables.items()
        if (records if name == QUOTA_TABLE else flows)
    }
    scratch_path = new_scratch_path(spark, "replay")
    rows_per_label, total_rows, skewed_tables = _profile_tables(tables)
    tables_with_duplicates = [
        name
        for name in skewed_tables
        if _has_excess_duplicates(tables[name], rows_per_salt_bucket(spark, total_rows))
    ]
    # The files within a delivery are unordered, so each delivery must be processed as a single micro-batch.
    feeds = Feeds(
        spark,
        f"{scratch_path}/feeds",
        sources.regions,
        thin_copies=tables_with_duplicates,
        batch_bytes=None,
    )
    live = Live(
        feeds,
        Warehouse(spark, f"{scratch_path}/tables"),
        f"{scratch_path}/checkpoints",
        history=sources,
    )

    min_deliveries = math.ceil(
        total_rows / (_MAX_ROWS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    num_deliveries = max(deliveries, min_deliveries) if keyed_state else deliveries
    label_filters = _label_range_filters(
        [chunk[0] for chunk in split_labels(rows_per_label, num_deliveries)[1:]]
    )
    writer = None
    for delivery_number, label_filter in enumerate(label_filters, start=1):
        _deliver(feeds, tables, label_filter)
        flushing = flush and delivery_number == len(label_filters)
        if flushing:
            feeds.announce()
        writer = writer or job(live).trigger(availableNow=True)
        with _stream_start_settings(spark, flushing):
            query = writer.start()
        query.awaitTermination()
    return live.warehouse


def split_labels(rows_per_label: Mapping[str, int], num_chunks: int) -> list[list[str]]:
    """Split labels into `num_chunks` contiguous chunks of similar row count, or one per label if there are fewer."""
    chunks = []
    chunk = []
    chunk_rows = 0
    remaining_rows = sum(rows_per_label.values())
    for labels_seen, (label, row_count) in enumerate(rows_per_label.items(), start=1):
        chunk.append(label)
        chunk_rows += row_count
        remaining_chunks = num_chunks - len(chunks)
        if (
            chunk_rows * remaining_chunks >= remaining_rows
            or len(rows_per_label) - labels_seen < remaining_chunks
        ):
            chunks.append(chunk)
            chunk, chunk_rows, remaining_rows = [], 0, remaining_rows - chunk_rows
    return chunks


def _profile_tables(
    tables: Mapping[str, DataFrame],
) -> tuple[dict[str, int], int, set[str]]:
    """Return the row count per valid label (sorted by label), the total row count and the names of skewed tables.

    A table is skewed if any subscriber has more rows in one hour than fit in a salt bucket.
    """
    keys = ["table", "event_date_hour", "tokenized_msisdn"]
    keys_df = union_all(
        df.withColumn("table", F.lit(name)).select(*keys) for name, df in tables.items()
    )
    counts_df = keys_df.groupBy(*keys).count()
    agg_exprs = [F.sum("count").alias("rows"), F.max("count").alias("peak")]
    label_stats_df, total_rows = materialize_with_metric(
        counts_df.groupBy(*keys[:2]).agg(*agg_exprs), total("rows")
    )
    label_counts = (
        filter_valid_labels(label_stats_df)
        .groupBy("event_date_hour")
        .agg(F.sum("rows"))
        .collect()
    )
    skewed_df = label_stats_df.filter(
        F.col("peak") > rows_per_salt_bucket(label_stats_df.sparkSession, total_rows)
    )
    return dict(sorted(label_counts)), total_rows, partition_values(skewed_df, "table")


def _has_excess_duplicates(df: DataFrame, max_copies: int) -> bool:
    return (
        not df.groupBy(F.xxhash64(*df.columns))
        .count()
        .filter(F.col("count") > max_copies)
        .isEmpty()
    )


def _label_range_filters(boundaries: Sequence[str]) -> list[Column]:
    """Return filters for consecutive lexicographic ranges that cover all labels, including malformed ones."""
    label = F.col("event_date_hour")
    starts = [F.lit(True), *(label >= bound for bound in boundaries)]
    ends = [*(label < bound for bound in boundaries), F.lit(True)]
    return [start & end for start, end in zip(starts, ends, strict=True)]


def _deliver(
    feeds: Feeds, tables: Mapping[str, DataFrame], label_filter: Column
) -> None:
    parallel_map(
        feeds.spark,
        lambda name: feeds.deliver(name, tables[name].filter(label_filter)),
        tables,
    )


@contextmanager
def _stream_start_settings(spark: SparkSession, flushing: bool) -> Iterator[None]:
    """Temporarily apply the settings that a streaming query copies at startup.

    No-data micro-batches are disabled unless `flushing`. In local mode, state store partitions are capped at one
    per core.
    """
    settings = {_NO_DATA_BATCHES_SETTING: str(flushing).lower()}
    if spark.sparkContext.master.startswith("local"):
        num_state_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
            spark.sparkContext.defaultParallelism,
        )
        settings |= {
            _SHUFFLE_PARTITIONS_SETTING: str(num_state_partitions),
            **LOCAL_CHECKPOINT_SETTINGS,
        }
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        configure(spark, settings)
        yield
    finally:
        configure(spark, previous_settings)
