"""Merge-on-read tables whose write cost scales with the incoming batch rather than the table.

Each batch is reduced to one row per key and stored next to earlier ones as a *segment*; readers combine the segments.
When a partition would reach eight segments of the same compaction level, they are compacted into one, so a row is
rewritten only a logarithmic number of times. Committed data is never overwritten: each segment is a new directory that
becomes visible once its batch is in the commits table. Merges are therefore atomic, wherever a failure occurs.

Merging uses a union and an aggregation rather than a join, so null keys compare equal and a hot key is partially
aggregated before the shuffle. The partition value must be determined by the key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.scratch import materialize_with_metric
from meterline.sources.schemas import LONG, TEXT, extend_schema, schema
from meterline.sources.tables import (
    StorageLocation,
    Table,
    conform_to_schema,
    null_safe_isin,
    create_local_df,
)

SEGMENTS_PER_SIZE = 8

Combiner = Callable[[DataFrame], DataFrame]


class Segment(NamedTuple):
    """A partition's data from batches `first` through `last`, at compaction level `size`."""

    last: int
    first: int
    size: int

    def __str__(self) -> str:
        return "-".join(map(str, self))


@dataclass(frozen=True)
class MergedTable:
    """A segmented table whose rows are reduced by `combine`, which must give the same result however they are batched."""

    segments: Table
    commits: Table
    columns: StructType
    combine: Combiner

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: StorageLocation,
        name: str,
        table_schema: StructType,
        combine: Combiner,
        *partition_by: str,
    ) -> MergedTable:
        """Return the table `name` at `location`, with at most one `partition_by` column."""
        segment_schema = extend_schema(table_schema, segment=TEXT)
        segments = location.table(
            spark,
            name,
            segment_schema,
            *partition_by,
            "segment",
            well_formed=not partition_by,
        )
        commits = location.table(
            spark, f"{name}_commits", schema(partitions=LONG, batch=LONG), "batch"
        )
        return cls(segments, commits, table_schema, combine)

    def read(self) -> DataFrame:
        active_segments = self._current(self.last_batch())
        compacted = {
            partition: segments
            for partition, segments in active_segments.items()
            if len(segments) == 1
        }
        fragmented = {
            partition: segments
            for partition, segments in active_segments.items()
            if partition not in compacted
        }
        return self._rows(compacted).unionByName(self._combined(self._rows(fragmented)))

    def last_batch(self) -> int:
        return max(self.commits.partitions(), default=-1)

    def upsert(self, updates: DataFrame) -> None:
        """Merge `updates` as the next batch. Intended for an idempotent `combine`, which duplicates do not affect."""
        self.merge(updates, self.last_batch() + 1)

    def merge(self, batch: DataFrame, batch_id: int, compact: bool = False) -> None:
        """Merge a batch exactly once. Batch IDs must increase, and an interrupted batch must be retried.

        With `compact`, each affected partition is rewritten as a single segment with one stored row per key.
        """
        last_committed = self.last_batch()
        if batch_id <= last_committed:
            # Structured Streaming expects every batch to be evaluated, since that also commits its state.
            batch.write.format("noop").mode("overwrite").save()
            return
        updates, affected_partitions = self._touched(self._combined(batch))
        active_segments = self._current(last_committed, affected_partitions)
        plans = {
            partition: _plan_compaction(active_segments[partition], batch_id, compact)
            for partition in affected_partitions
        }
        if segments_to_compact := {
            partition: replaced
            for partition, (_, replaced) in plans.items()
            if replaced
        }:
            updates = self._combined(
                self._rows(segments_to_compact).unionByName(updates)
            )
        if affected_partitions:
            output_df = updates.withColumn(
                "segment",
                self._segment_name(
                    {partition: segment for partition, (segment, _) in plans.items()}
                ),
            )
            self.segments.replace_partitions(
                self.segments.clustered_if_wide(output_df, len(affected_partitions))
            )
        self.commits.replace_partitions(
            create_local_df(
                self.commits.spark,
                [(len(affected_partitions), batch_id)],
                self.commits.schema,
            )
        )

    def superseded(self) -> set[tuple]:
        """Return the leaf partitions of `segments` replaced by compaction. They are no longer read and can be deleted."""
        last_committed = self.last_batch()
        committed_leaves = {
            leaf
            for leaf in self.segments.leaves()
            if _parse_segment(leaf).last <= last_committed
        }
        return committed_leaves - _to_leaf_partitions(self._current(last_committed))

    def _touched(self, updates: DataFrame) -> tuple[DataFrame, set[tuple]]:
        """Materialize `updates` and return them with their partitions as tuples (one empty tuple if unpartitioned)."""
        if len(self.segments.partition_by) == 1:
            materialized, row_count = materialize_with_metric(updates, F.count("*"))
            return materialized, {()} if row_count else set()
        materialized, partition_values = materialize_with_partitions(
            updates, self.segments.leaf_columns()[0]
        )
        return materialized, {(value,) for value in partition_values}

    def _current(
        self, last_committed: int, partitions: Collection[tuple] | None = None
    ) -> dict[tuple, list[Segment]]:
        """Return each partition's active (committed and not superseded) segments, newest first."""
        partition_values = (
            None
            if partitions is None or () in partitions
            else {value for (value,) in partitions}
        )
        active_segments = defaultdict(list)
        for leaf in sorted(
            self.segments.leaves(partition_values), key=_parse_segment, reverse=True
        ):
            newer_segments = active_segments[leaf[:-1]]
            if _parse_segment(leaf).last < (
                newer_segments[-1].first if newer_segments else last_committed + 1
            ):
                newer_segments.append(_parse_segment(leaf))
        return active_segments

    def _segment_name(self, segments: Mapping[tuple, Segment]) -> Column:
        partitions_by_segment = defaultdict(set)
        for partition, segment in segments.items():
            partitions_by_segment[str(segment)].update(partition)
        name_column = F.lit(partitions_by_segment.popitem()[0])
        for segment_name, partition_values in partitions_by_segment.items():
            name_column = F.when(
                null_safe_isin(self.segments.leaf_columns()[0], partition_values),
                segment_name,
            ).otherwise(name_column)
        return name_column

    def _rows(self, segments: Mapping[tuple, Sequence[Segment]]) -> DataFrame:
        return self.segments.read_leaves(_to_leaf_partitions(segments)).drop("segment")

    def _combined(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            self.combine(conform_to_schema(df, self.columns)), self.columns
        )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return each key's greatest row by the `precedence` columns, with nulls lowest. Other columns are dropped."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*precedence)).alias("winner"))
        .select(*keys, "winner.*")
    )


def upsert_combiner(keys: Sequence[str], precedence: Sequence[str]) -> Combiner:
    """Return a combiner for upserts that is idempotent and independent of batch order."""
    return lambda df: greatest_per_key(df, keys, precedence)


def aggregate_combiner(
    keys: Sequence[str], measures: Mapping[str, Callable[[str], Column]]
) -> Combiner:
    """Return a combiner that groups by `keys` and applies each measure's aggregate function."""
    return lambda df: df.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in measures.items())
    )


def materialize_with_partitions(
    df: DataFrame, partition_column: Column | str
) -> tuple[DataFrame, set]:
    """Materialize `df` and return it with its distinct partition values."""
    materialized, values = materialize_with_metric(
        df, F.collect_set(F.array(partition_column))
    )
    return materialized, {value for (value,) in values}


def _plan_compaction(
    active_segments: Sequence[Segment], batch_id: int, compact_all: bool
) -> tuple[Segment, Sequence[Segment]]:
    """Return the segment a batch writes and the segments it replaces. Compaction cascades through full levels."""
    level, num_replaced, max_per_level = (
        0,
        len(active_segments) if compact_all else 0,
        SEGMENTS_PER_SIZE - 1,
    )
    while [
        segment.size
        for segment in active_segments[num_replaced : num_replaced + max_per_level]
    ] == [level] * max_per_level:
        level, num_replaced = level + 1, num_replaced + max_per_level
    return (
        Segment(
            batch_id,
            active_segments[num_replaced - 1].first if num_replaced else batch_id,
            level,
        ),
        active_segments[:num_replaced],
    )


def _parse_segment(leaf: tuple) -> Segment:
    return Segment(*map(int, leaf[-1].split("-")))


def _to_leaf_partitions(
    segments_by_partition: Mapping[tuple, Sequence[Segment]],
) -> set[tuple]:
    return {
        (*partition, str(segment))
        for partition, segments in segments_by_partition.items()
        for segment in segments
    }
