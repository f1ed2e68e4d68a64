"""Bound the size of write tasks regardless of input size.

Spark sizes tasks by compressed bytes, but usage rows are about 15x larger in memory than in Parquet. At the default
of 128 MB, a task holds gigabytes of rows and sorts them all, spilling to disk, before writing partitioned output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

ROWS_PER_TASK = 200_000

_TASK_BYTES = 32 * 2**20
_MAX_OPEN_FILES = 16

_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Maps each session to its original settings and the `shuffled_rows` of each active `bounded_tasks` context.
_active_contexts: dict[object, tuple[dict[str, str | None], list[int]]] = {}
_lock = Lock()


@contextmanager
def bounded_tasks(spark: SparkSession, shuffled_rows: int = 0) -> Iterator[None]:
    """Temporarily limit task input size and let tasks with few output partitions write without sorting.

    Shuffles get enough partitions for `shuffled_rows`. Contexts may overlap, including across threads; the
    session's original settings are restored when the last one exits.
    """
    with _lock:
        overrides = _sizing_overrides(spark, shuffled_rows)
        original_settings, active_row_counts = _active_contexts.setdefault(
            spark._jsparkSession, ({}, [])
        )
        original_settings |= {
            name: spark.conf.get(name, None)
            for name in overrides
            if name not in original_settings
        }
        configure(spark, overrides)
        active_row_counts.append(shuffled_rows)
    try:
        yield
    finally:
        with _lock:
            active_row_counts.remove(shuffled_rows)
            if not active_row_counts:
                del _active_contexts[spark._jsparkSession]
                configure(spark, original_settings)


def configure(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    """Apply `settings` to the session; a value of None restores the default."""
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _sizing_overrides(spark: SparkSession, shuffled_rows: int) -> dict[str, str]:
    """Return overrides for only those settings that currently allow oversized tasks."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    sizes = {name: spark.conf.get(name, None) for name in _BYTES_SETTINGS}
    overrides = {
        name: _TASK_BYTES
        for name, size in sizes.items()
        if size is None or parse_bytes(size) > _TASK_BYTES
    }
    if int(spark.conf.get(_OPEN_FILES_SETTING)) == 0:
        overrides[_OPEN_FILES_SETTING] = _MAX_OPEN_FILES
    num_partitions = math.ceil(shuffled_rows / ROWS_PER_TASK)
    if num_partitions > int(
        spark.conf.get(_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_PARTITIONS_SETTING] = num_partitions
    return {name: str(value) for name, value in overrides.items()}
