"""Column expression helpers for volumes, ratios and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Used for quota records whose monitoring key is null.
DEFAULT_MONITORING_KEY = "0"

# The quota status of a package with no remaining allowance.
EXHAUSTED = "EXHAUSTED"


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce_zero(F.sum(value))


def flow_bytes() -> Column:
    """Return bytes received plus bytes sent, treating null volumes as 0."""
    return coalesce_zero("vol_inc") + coalesce_zero("vol_out")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return F.try_divide(numerator, denominator)


def is_non_empty(column: str) -> Column:
    """Check that a string column is neither null nor empty. Whitespace is not trimmed."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def monitoring_key() -> Column:
    """Return a quota record's monitoring key, or the default key if it is null."""
    return F.coalesce("reserved_2", F.lit(DEFAULT_MONITORING_KEY))


def monitoring_tags() -> Column:
    """Split a flow's comma-separated tag list into distinct tags, without trimming or dropping empty ones."""
    return F.array_distinct(F.split("monitoring_key_tag", ","))


def argmax_by(score: Column, name: Column | str) -> Column:
    """Aggregate to the `name` with the highest `score`, breaking ties by the smallest name and ignoring null names."""
    name = F.col(name) if isinstance(name, str) else name
    return F.min(
        F.when(name.isNotNull(), F.struct((-score).alias("rank"), name.alias("name")))
    )["name"]
