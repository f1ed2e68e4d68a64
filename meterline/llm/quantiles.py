"""Mergeable quantile sketches stored as DataFrame rows, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in geometrically growing buckets, so every quantile has a relative error of at most 1%. Merging
sums the bucket counts and is order-independent. Each key takes a few hundred rows regardless of its number of values,
and because the bucket is part of the shuffle key, skewed keys are distributed across partitions like any other.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values up to about 1e-9 are treated as 0.
_ZERO_BUCKET = -1024


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of a non-negative `value` as a `count` per key and `bucket`. Nulls are ignored."""
    bucket = F.greatest(F.ceil(F.log(value) / math.log(_GAMMA)), F.lit(_ZERO_BUCKET))
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, bucket.cast("int").alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained keys or multiple batches into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's total `count` and one quantile column per name in `probabilities`.

    Each quantile is the smallest value whose cumulative fraction reaches the given probability.
    """
    bucket = F.col("bucket")
    key_window = Window.partitionBy(*keys)
    cumulative = merge(sketches, keys).withColumns(
        {
            "upto": F.sum("count").over(key_window.orderBy(bucket)),
            "of": F.sum("count").over(key_window),
        }
    )
    value = F.when(bucket == _ZERO_BUCKET, 0.0).otherwise(
        2 * F.pow(_GAMMA, bucket) / (_GAMMA + 1)
    )
    quantile_cols = [
        F.min(F.when(F.col("upto") >= p * F.col("of"), value)).alias(name)
        for name, p in probabilities.items()
    ]
    return cumulative.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
