"""Co-partition flows and quota records for the join, with a single shuffle of each side.

Hour labels are grouped into four-hour blocks. Each block gets a contiguous range, proportional to its row count, of a
space that is split into equal *shards*. A hash of the subscriber determines a row's position within its block, and a
record is also replicated to any adjacent block with flows within `reach_hours`. A shard therefore contains

- all duplicates of its rows, so deduplication needs no further shuffle,
- all records that its flows can match, so the join needs none either, and
- only a few adjacent hours, so its output is written as a few large files without repartitioning.

A high-volume hour simply spans more shards. A subscriber too large for one shard is split across salt buckets.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterline.functions.hours import parse_hour_label, format_hour_label, shift
from meterline.operators.packing import pack_columns, unpack_columns
from meterline.operators.prepare import filter_valid_labels
from meterline.operators.skew import (
    SALT_BUCKETS_PER_TASK,
    MAX_SALT_BUCKETS,
    SaltBuckets,
    rows_per_salt_bucket,
)
from meterline.parallel import run_in_parallel
from meterline.sources.schemas import DOUBLE, INT, TEXT, schema
from meterline.sources.tables import create_local_df, partition_values

SHARD_KEYS = ("shard", "flow_lane", "record_lane")

_BLOCK_HOURS = 4

# Spark does not assume that a single partition is small, and would shuffle it again for the join.
_MIN_SHARDS = 2
_MAX_SHARDS = MAX_SALT_BUCKETS // SALT_BUCKETS_PER_TASK
_MIN_ROWS_PER_SHARD = 20_000

# Memory budget per shard. Flow payloads are not scanned for sizing, so a typical row size is assumed.
SHARD_BYTES = 96 * 2**20
_FLOW_BYTES = 300

# Maximum hash table size for a shard's records, and the overhead per row on top of its string data.
HASH_TABLE_BYTES = 256 * 2**20
_ROW_OVERHEAD_BYTES = 200
# A record's band can overlap two of the join's time slots.
_SLOT_COPIES = 2

# Covers decades of hours, about 50 MB. Larger routing tables are not broadcast.
_MAX_BROADCAST_ROUTES = 1_000_000

_ROUTES_SCHEMA = schema(event_date_hour=TEXT, hour=INT, start=DOUBLE, width=DOUBLE)
_HASH_BUCKETS = 2**30
_SUBSCRIBER_BUCKETS = 4096

# A block's shard range as (start, width), both in fractional shards.
ShardInterval = tuple[float, float]


@dataclass(frozen=True)
class Shards:
    """Partitioning plan for one join: the shard range of each hour with flows, and salt buckets for hot subscribers.

    `record_bytes` is the estimated maximum size of a shard's records. `per_lane` is a salt bucket's capacity in rows per hour.
    """

    count: int
    stretches: Mapping[int, ShardInterval]
    reach_hours: int
    flow_lanes: SaltBuckets
    record_lanes: SaltBuckets
    record_bytes: float
    per_lane: int

    @classmethod
    def measure(
        cls,
        flows: DataFrame,
        records: DataFrame,
        reach_hours: int,
        known_salt_buckets: Sequence[SaltBuckets] = (),
    ) -> Shards:
        """Plan the shards for raw flows and records from per-partition row counts.

        Hot subscribers are detected only in hours that exceed a salt bucket's capacity. Detection is skipped if
        `known_salt_buckets` is given for both sides.
        """
        spark = flows.sparkSession
        hourly_stats = filter_valid_labels(
            _hour_partition_sizes(flows, records)
        ).collect()
        total_rows = sum(stats.flows + stats.records for stats in hourly_stats)
        rows_per_bucket = rows_per_salt_bucket(spark, total_rows)
        total_bytes = sum(
            stats.flows * _FLOW_BYTES + stats.bytes for stats in hourly_stats
        )
        num_shards = _shard_count(
            total_rows,
            total_bytes,
            rows_per_bucket * SALT_BUCKETS_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )

        def plan_salt_buckets(df: DataFrame, side: str) -> SaltBuckets:
            hot_hours = {
                stats.event_date_hour
                for stats in hourly_stats
                if stats[f"{side}s"] > rows_per_bucket
            }
            hot_hour_rows = df.filter(F.col("event_date_hour").isin(*hot_hours))
            hot_keys = (
                _find_hot_keys(hot_hour_rows, "msisdn", rows_per_bucket)
                if hot_hours
                else {}
            )
            return SaltBuckets.sized(hot_keys, rows_per_bucket, column=f"{side}_lane")

        salt_buckets = known_salt_buckets or run_in_parallel(
            spark,
            lambda: plan_salt_buckets(flows, "flow"),
            lambda: plan_salt_buckets(records, "record"),
        )
        shard_ranges, record_bytes = _assign_shard_ranges(
            hourly_stats, reach_hours, num_shards
        )
        return cls(
            num_shards,
            shard_ranges,
            reach_hours,
            *salt_buckets,
            record_bytes,
            rows_per_bucket,
        )

    @property
    def join_strategy(self) -> str:
        """The join hint. A hash join cannot spill, so it is used only if the records are small and neither side is salted."""
        is_salted = self.flow_lanes.counts or self.record_lanes.counts
        return (
            "merge"
            if is_salted or self.record_bytes * _SLOT_COPIES > HASH_TABLE_BYTES
            else "shuffle_hash"
        )

    def place_flows(self, flows: DataFrame) -> DataFrame:
        """Shard and deduplicate flows that have a subscriber and a valid label (added as `hour`), for a join on `SHARD_KEYS`."""
        return self._place(flows, self.flow_lanes, self.record_lanes, reach_hours=0)

    def place_records(self, records: DataFrame) -> DataFrame:
        """Like `place_flows`, but replicate each record to every shard with flows it could match within `reach_hours`."""
        return self._place(
            records, self.record_lanes, self.flow_lanes, self.reach_hours
        )

    def _place(
        self,
        df: DataFrame,
        own_buckets: SaltBuckets,
        other_buckets: SaltBuckets,
        reach_hours: int,
    ) -> DataFrame:
        valid_df = df.filter("msisdn IS NOT NULL")
        if any(num_buckets > 1 for num_buckets in own_buckets.counts.values()):
            valid_df = _deduplicate_hot_rows(valid_df, self.per_lane)
        salted = other_buckets.copy(own_buckets.deal(valid_df))
        routed = salted.join(
            self._routes(df.sparkSession, reach_hours), "event_date_hour"
        )
        hash_fraction = f"pmod(xxhash64(msisdn, flow_lane, record_lane), {_HASH_BUCKETS}) / {_HASH_BUCKETS}"
        shard = F.expr(
            f"least(int(start + width * ({hash_fraction})), {self.count - 1})"
        )
        sharded = routed.withColumn("shard", shard).drop("start", "width")
        string_columns = [
            name for name, dtype in df.dtypes if dtype == "string" and name != "msisdn"
        ]
        return unpack_columns(
            pack_columns(sharded, string_columns)
            .repartitionById(self.count, "shard")
            .distinct(),
            string_columns,
        ).select(sharded.columns)

    def _routes(self, spark: SparkSession, reach_hours: int) -> DataFrame:
        label_ranges = {
            (shift(format_hour_label(hour), offset), shard_range)
            for hour, shard_range in self.stretches.items()
            for offset in range(-reach_hours, reach_hours + 1)
        }
        routes = [
            (label, parse_hour_label(label), *shard_range)
            for label, shard_range in sorted(label_ranges)
        ]
        return create_local_df(spark, routes, _ROUTES_SCHEMA).hint(
            "broadcast" if len(routes) <= _MAX_BROADCAST_ROUTES else "merge"
        )


def _hour_partition_sizes(flows: DataFrame, records: DataFrame) -> DataFrame:
    partition_column = "event_date_hour"
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in records.dtypes
        if dtype == "string"
    ]
    record_sizes = records.selectExpr(
        partition_column,
        "0",
        "1",
        " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *length_exprs]),
    )
    combined = flows.selectExpr(
        partition_column, "1 AS flows", "0 AS records", "0L AS bytes"
    ).union(record_sizes)
    return combined.groupBy(partition_column).agg(
        *(F.sum(name).alias(name) for name in ("flows", "records", "bytes"))
    )


def _deduplicate_hot_rows(df: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Deduplicate rows whose copies alone exceed a salt bucket's capacity, since identical rows get the same salt.

    Other duplicates are removed within the shards. Removing them here would concentrate all rows of a hot subscriber
    in a fixed number of tasks.
    """
    hashed = df.withColumn("content", F.xxhash64(*df.columns).cast("string"))
    hot_row_buckets = SaltBuckets.sized(
        _find_hot_keys(hashed, "content", rows_per_bucket),
        rows_per_bucket,
        key="content",
    )
    return hot_row_buckets.without_hot_repeats(hashed).drop("content")


def _find_hot_keys(df: DataFrame, column: str, threshold: int) -> dict[str, int]:
    """Return the values of `column` with more than `threshold` rows in any hour, mapped to their peak hourly count.

    Counting per value and hour would produce nearly as many rows as the table has. Hash buckets are therefore counted
    first, and individual values only within the buckets that exceed the threshold.
    """

    def find_groups_over_threshold(candidates: DataFrame, key: str) -> DataFrame:
        return (
            candidates.groupBy(key, "event_date_hour")
            .count()
            .filter(F.col("count") > threshold)
        )

    bucket = F.pmod(F.xxhash64(column), F.lit(_SUBSCRIBER_BUCKETS))
    bucketed = df.filter(F.col(column).isNotNull()).withColumn("bucket", bucket)
    if not (
        hot_buckets := partition_values(
            find_groups_over_threshold(bucketed, "bucket"), "bucket"
        )
    ):
        return {}
    return dict(
        find_groups_over_threshold(bucketed.filter(bucket.isin(*hot_buckets)), column)
        .groupBy(column)
        .max("count")
        .collect()
    )


def _shard_count(
    total_rows: int, total_bytes: int, rows_per_shard: int, cores: int
) -> int:
    """Return enough shards to meet the per-shard row and byte limits, or more if that fills the last wave of tasks."""
    required = math.ceil(max(total_rows / rows_per_shard, total_bytes / SHARD_BYTES))
    preferred = min(
        math.ceil(required / cores) * cores, total_rows // _MIN_ROWS_PER_SHARD
    )
    return min(max(required, preferred, _MIN_SHARDS), _MAX_SHARDS)


def _assign_shard_ranges(
    hourly_stats: Sequence[Row], reach_hours: int, num_shards: int
) -> tuple[dict[int, ShardInterval], float]:
    """Allocate shard ranges to blocks in proportion to their row counts, and map each flow hour to its block's range.

    Also returns the estimated maximum size of a shard's records in bytes.
    """
    block_by_hour = {
        stats.hour: stats.hour // _BLOCK_HOURS for stats in hourly_stats if stats.flows
    }
    rows_by_block = Counter()
    record_bytes_by_block = Counter()
    for stats in hourly_stats:
        nearby_hours = range(stats.hour - reach_hours, stats.hour + reach_hours + 1)
        target_blocks = {
            block_by_hour[hour] for hour in nearby_hours if hour in block_by_hour
        }
        rows_by_block.update(dict.fromkeys(target_blocks, stats.records))
        record_bytes_by_block.update(dict.fromkeys(target_blocks, stats.bytes))
        if stats.flows:
            rows_by_block[block_by_hour[stats.hour]] += stats.flows

    shard_ranges = {}
    start = 0.0
    total_rows = rows_by_block.total()
    max_record_bytes = 0.0
    for block in sorted(rows_by_block):
        width = rows_by_block[block] * num_shards / total_rows
        # Keep a small block in one shard, since splitting it would only double its file count.
        shard_ranges[block] = (
            (start, width) if width > 0.5 else (float(int(start + width / 2)), 0.0)
        )
        start += width
        max_record_bytes = max(max_record_bytes, record_bytes_by_block[block] / width)
    return {
        hour: shard_ranges[block] for hour, block in block_by_hour.items()
    }, max_record_bytes
