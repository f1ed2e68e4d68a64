"""Skew-resistant joins for data where a few hot keys, such as a gateway subscriber, hold a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.measures import total
from meterline.scratch import materialize_with_metric
from meterline.sources.schemas import INT, TEXT, schema
from meterline.sources.tables import create_local_df

ROWS_PER_SALT_BUCKET_SETTING = "spark.meterline.rowsPerLane"
DEFAULT_ROWS_PER_SALT_BUCKET = 100_000
SALT_BUCKETS_PER_TASK = 10

# Caps the salt buckets per table. Fewer keys than this can overflow a bucket, which bounds the hot key broadcast.
MAX_SALT_BUCKETS = 1_000_000

MAX_BROADCAST_SETTING = "spark.meterline.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

_MIN_ROWS_PER_SALT_BUCKET = 10_000
_ROW_OVERHEAD_BYTES = 32
_NUM_SALTS = 1024

# Size of one 64-bit bitmap word when broadcast as a row.
_BITMAP_WORD_BYTES = 64
_MIN_BITMAP_WORDS = 1024


def rows_per_salt_bucket(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is salted: a fraction of the rows per core, capped by the setting."""
    target_rows = math.ceil(
        total_rows / (spark.sparkContext.defaultParallelism * SALT_BUCKETS_PER_TASK)
    )
    max_rows = int(
        spark.conf.get(ROWS_PER_SALT_BUCKET_SETTING, str(DEFAULT_ROWS_PER_SALT_BUCKET))
    )
    return max(
        min(max(target_rows, _MIN_ROWS_PER_SALT_BUCKET), max_rows),
        math.ceil(total_rows / MAX_SALT_BUCKETS),
    )


@dataclass(frozen=True)
class SaltBuckets:
    """The number of salt buckets for each hot key. All other keys have a single bucket.

    One side of a join is salted across its key's buckets and the other is replicated to all of them. Joining on
    the key and the salt `column` then returns the same rows as joining on the key alone, for any bucket counts.
    """

    key: str = "msisdn"
    counts: Mapping[str, int] = field(default_factory=dict)
    column: str = "lane"

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: str = "msisdn",
        period: Column | None = None,
        column: str = "lane",
    ) -> SaltBuckets:
        """Size the buckets from row counts per key, or per key and `period` if the join key includes time."""
        spark = df.sparkSession
        group_cols = [key] if period is None else [key, period.alias("period")]
        counts_df = df.filter(F.col(key).isNotNull()).groupBy(*group_cols).count()
        # Keys below the minimum bucket size are grouped under null, which collapses them into a single row.
        candidate_key = F.when(
            F.col("count") > rows_per_salt_bucket(spark, 0), F.col(key)
        ).alias("candidate")
        key_stats_df = counts_df.groupBy(candidate_key).agg(
            F.max("count").alias("peak"), F.sum("count").alias("rows")
        )
        key_stats_df, total_rows = materialize_with_metric(key_stats_df, total("rows"))
        bucket_size = rows_per_salt_bucket(spark, total_rows)
        return cls.sized(
            dict(
                key_stats_df.filter(F.col("peak") > bucket_size).drop("rows").collect()
            ),
            bucket_size,
            key,
            column,
        )

    @classmethod
    def sized(
        cls,
        peak_counts: Mapping[str, int],
        bucket_size: int,
        key: str = "msisdn",
        column: str = "lane",
    ) -> SaltBuckets:
        """Build buckets of at most `bucket_size` rows from each key's peak row count."""
        return cls(
            key,
            {
                value: math.ceil(count / bucket_size)
                for value, count in peak_counts.items()
                if count > bucket_size
            },
            column,
        )

    def deal(self, df: DataFrame, scatter: Column | None = None) -> DataFrame:
        """Add the salt column, derived from a hash of the row so that task retries are deterministic.

        Rows where `scatter` is true do not need a join match, so they are spread over arbitrary buckets instead.
        """
        row_hash = F.expr(f"hash({', '.join(f'`{name}`' for name in df.columns)})")
        salt = F.pmod(row_hash, F.col("lanes")) if self.counts else F.lit(0)
        if scatter is not None:
            salt = F.when(scatter, row_hash).otherwise(salt)
        return (
            (self._with_lane_count(df) if self.counts else df)
            .withColumn(self.column, salt)
            .drop("lanes")
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        if not self.counts:
            return df.withColumn(self.column, F.lit(0))
        salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        return self._with_lane_count(df).withColumn(self.column, salt).drop("lanes")

    def without_hot_repeats(self, df: DataFrame) -> DataFrame:
        """Deduplicate the rows of hot keys only. Exact duplicates get the same salt, so salting cannot spread them."""
        if not self.counts:
            return df
        with_counts_df = self._with_lane_count(df)
        return (
            with_counts_df.filter("lanes = 1")
            .union(with_counts_df.filter("lanes > 1").distinct())
            .drop("lanes")
        )

    def _with_lane_count(self, df: DataFrame) -> DataFrame:
        hot_keys_df = create_local_df(
            df.sparkSession,
            self.counts.items(),
            schema(**{self.key: TEXT, "lanes": INT}),
        )
        joined_df = df.join(F.broadcast(hot_keys_df), self.key, "left")
        return joined_df.select(
            *df.columns, F.coalesce("lanes", F.lit(1)).alias("lanes")
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, buckets: SaltBuckets, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup with few rows per key. Null keys never match and are spread out to avoid skew."""
    salted_df = buckets.deal(df, scatter=F.col(buckets.key).isNull())
    return salted_df.join(buckets.copy(lookup_df), [buckets.key, "lane"], how).drop(
        "lane"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, then hint a broadcast join if it is small and a sort-merge join otherwise."""
    materialized_df, is_small = sized(df)
    return F.broadcast(materialized_df) if is_small else materialized_df.hint("merge")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with few rows per key, using a broadcast join if it is small and a salted join otherwise."""
    materialized_df, is_small = sized(lookup_df)
    if is_small:
        return df.join(F.broadcast(materialized_df), list(keys), how)
    composite_key = F.concat_ws("|", *keys)
    keyed_df = df.withColumn("_key", composite_key)
    buckets = SaltBuckets.measure(keyed_df, "_key")
    replicated_df = buckets.copy(
        materialized_df.withColumn("_key", composite_key)
    ).hint("merge")
    return (
        buckets.deal(keyed_df)
        .join(replicated_df, [*keys, "_key", "lane"], how)
        .drop("_key", "lane")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in `keys_df`."""
    return join_lookup(df, keys_df.select(key), [key], "left_semi")


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose keys appear in `keys_df`, plus some false positives, without shuffling `df`.

    Like a Bloom filter, each key sets one bit in a bitmap that can be broadcast however large `keys_df` is.
    """
    num_words = max(
        _max_broadcast_bytes(df.sparkSession) // _BITMAP_WORD_BYTES, _MIN_BITMAP_WORDS
    )
    bit_index_sql = f"pmod(xxhash64({', '.join(f'`{name}`' for name in keys_df.columns)}), {num_words * 64})"
    word_index = F.expr(f"{bit_index_sql} div 64")
    bit_mask = F.expr(f"shiftleft(1L, int({bit_index_sql} % 64))")
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def with_group_aggregate(
    df: DataFrame,
    key: str,
    output_col: str,
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Add a column with `agg_func` (`F.min`, `F.max` or `F.sum`) of `value` over all rows that share the key.

    Equivalent to a window partitioned by the key, but avoids skew by combining partial aggregates per salt.
    """
    salted_df = df.withColumn("salt", F.pmod(F.hash(*df.columns), F.lit(_NUM_SALTS)))
    partial_df = salted_df.groupBy(key, "salt").agg(agg_func(value).alias(output_col))
    final_df = partial_df.groupBy(key).agg(
        agg_func(output_col).alias(output_col), F.collect_list("salt").alias("salts")
    )
    return salted_df.join(
        final_df.select(key, output_col, F.explode("salts").alias("salt")),
        [key, "salt"],
    ).drop("salt")


def sized(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `df` and return it with a flag for whether its estimated size is within the broadcast limit."""
    materialized_df, size_bytes = materialize_with_metric(
        df, total(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    )
    return materialized_df, size_bytes <= _max_broadcast_bytes(df.sparkSession)


def _max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))
