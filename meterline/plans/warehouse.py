"""Definitions of the warehouse tables written by the load jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterline.functions.hours import SEED_HOUR, HourRange
from meterline.operators.merge import Combiner, MergedTable
from meterline.scratch import new_scratch_path
from meterline.sources import schemas
from meterline.sources.schemas import LOAD_METADATA_COLUMNS, LONG, TEXT, extend_schema
from meterline.sources.tables import StorageLocation, Table

UNION_TARGET = "usage_union"
DAILY_TARGET = "usage_daily"

LAYERS = ("staging", "joined", "union", "daily", "control")


def joined_target(region: str) -> str:
    return f"joined_{region}"


def stored_hours(table: Table, hour_range: HourRange) -> set[str]:
    """Return the partitions of an hour-partitioned table that fall within `hour_range`."""
    return {label for label in table.partitions() if label in hour_range}


@dataclass(frozen=True)
class Warehouse:
    """Tables stored in a directory or in `catalog:<namespace>`, with per-layer location overrides in `layers`.

    A target without a watermark starts at `seed_hour`.
    """

    spark: SparkSession
    location: str
    seed_hour: str = SEED_HOUR
    layers: Mapping[str, StorageLocation] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not set(self.layers) <= set(LAYERS):
            raise ValueError(f"layers must be among {LAYERS}, not {tuple(self.layers)}")

    @classmethod
    def scratch(cls, spark: SparkSession, seed_hour: str = SEED_HOUR) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), seed_hour)

    def place(self, layer: str | None = None) -> StorageLocation:
        return self.layers.get(layer) or StorageLocation(self.location)

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        return self.place().table(self.spark, name, schema, *partition_by)

    def merged_table(
        self, name: str, schema: StructType, combiner: Combiner, *partition_by: str
    ) -> MergedTable:
        return MergedTable.at(
            self.spark, self.place(), name, schema, combiner, *partition_by
        )

    def targets(self, regions: Iterable[str]) -> list[Table]:
        """Return the target tables of the load jobs in dependency order."""
        return [*map(self.joined, regions), self.union, self.daily]

    def joined(self, region: str) -> Table:
        return self._hourly("joined", joined_target(region), schemas.MATCH)

    @property
    def union(self) -> Table:
        return self._hourly("union", UNION_TARGET, schemas.USAGE)

    @property
    def daily(self) -> Table:
        """The daily usage table, partitioned by date and then by batch. `batch_start` is the batch's first due hour."""
        schema = extend_schema(
            schemas.DAILY_USAGE, **LOAD_METADATA_COLUMNS, batch_start=TEXT
        )
        return self.place("daily").table(
            self.spark, DAILY_TARGET, schema, "event_date", "batch_start"
        )

    @property
    def control(self) -> Table:
        return self.place("control").table(self.spark, "load_control", schemas.CONTROL)

    @property
    def audit(self) -> Table:
        return self.place("control").table(self.spark, "run_audit", schemas.AUDIT)

    @property
    def large_counts(self) -> Table:
        """The table of `rows_affected` values that overflow the audit table's 32-bit column and are null there."""
        schema = schemas.schema(result_id=TEXT, rows_affected=LONG)
        return self.place("control").table(self.spark, "run_audit_large_counts", schema)

    def _hourly(self, layer: str, name: str, base_schema: StructType) -> Table:
        schema = extend_schema(base_schema, **LOAD_METADATA_COLUMNS)
        return self.place(layer).table(
            self.spark, name, schema, "event_date_hour", well_formed=True
        )
