"""Readers for the warehouse's raw source tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions.clock import label_hour
from meterline.functions.hours import HourRange, format_hour_label
from meterline.sources import schemas
from meterline.sources.folders import list_partition_paths, read_subfolders
from meterline.sources.tables import (
    CATALOG_PREFIX,
    conform_to_schema,
    create_local_df,
    table_path,
)

REGIONS = ("north", "south")
QUOTA_TABLE = "quota_records"

# Catalog tables may still use the network equipment's original time column names.
_SOURCE_COLUMN_RENAMES = {"timestamp": "timestamp_text", "time": "time_text"}


def flow_table(region: str) -> str:
    return f"flowlog_{region}"


def hourly_schema(table: str) -> StructType:
    return schemas.QUOTA_RECORDS if table == QUOTA_TABLE else schemas.FLOW_LOG


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


@dataclass(frozen=True)
class Sources:
    """Raw tables in a directory (`<name>.parquet`, a file or a partitioned directory) or in `catalog:<namespace>`."""

    spark: SparkSession
    location: str
    regions: Sequence[str] = REGIONS
    hours: HourRange | None = None
    withdrawn: Sequence[HourRange] = ()

    def within(self, hours: HourRange) -> Sources:
        """Return a copy with flow logs and quota records limited to `hours`. Other partitions are never listed."""
        return replace(self, hours=hours)

    def without_records(self, hours: HourRange) -> Sources:
        """Return a copy that excludes the quota records in `hours`."""
        return replace(self, withdrawn=(*self.withdrawn, hours))

    def flow_log(self, region: str) -> DataFrame:
        return self._hourly(flow_table(region), schemas.FLOW_LOG)

    def quota_records(self) -> DataFrame:
        records = self._hourly(QUOTA_TABLE, schemas.QUOTA_RECORDS)
        return reduce(
            lambda df, hours: df.filter(~hours.holds()), self.withdrawn, records
        )

    def load_control(self) -> DataFrame:
        return self._read("load_control", schemas.CONTROL)

    def run_results(self) -> DataFrame:
        return self._read("run_results", schemas.RUN_RESULTS)

    def cluster_apps(self) -> DataFrame:
        return self._read("cluster_apps", schemas.CLUSTER_APPS)

    def flows(self, *regions: str) -> DataFrame:
        """Union the flow logs of `regions` (default: all), with a `region` column and the subscriber as `msisdn`."""
        return union_all(
            as_flows(self.flow_log(region), region)
            for region in regions or self.regions
        )

    def records(self) -> DataFrame:
        """Return the quota records with the subscriber column renamed to `msisdn`."""
        return as_records(self.quota_records())

    def hourly_tables(self) -> dict[str, DataFrame]:
        """Return the untransformed hour-partitioned tables, keyed by name."""
        return dict(
            zip(
                self.hourly_names(),
                [*map(self.flow_log, self.regions), self.quota_records()],
                strict=True,
            )
        )

    def hourly_names(self) -> list[str]:
        return [*map(flow_table, self.regions), QUOTA_TABLE]

    def select_all(self, name: str) -> str:
        """Build a SQL query that selects all rows and columns of an hourly table as of execution time."""
        table_location = table_path(self.location, name)
        if self.location.startswith(CATALOG_PREFIX):
            return f"SELECT * FROM {table_location}"
        return f"SELECT {', '.join(hourly_schema(name).names)} FROM parquet.`{table_location}`"

    def last_flow_hour(self) -> str | None:
        """Return the latest valid hour label across all flow logs, or None if there is none."""
        return _latest_hour(self.flows())

    def last_record_hour(self) -> str | None:
        return _latest_hour(self.records())

    def _hourly(self, name: str, schema: StructType) -> DataFrame:
        df = self._read_hourly(name, schema)
        return df if self.hours is None else df.filter(self.hours.holds())

    def _read_hourly(self, name: str, schema: StructType) -> DataFrame:
        table_location = table_path(self.location, name)
        should_prune = self.hours is not None and not self.location.startswith(
            CATALOG_PREFIX
        )
        partitions = (
            list_partition_paths(self.spark, table_location, ["event_date_hour"])
            if should_prune
            else {}
        )
        if not partitions:
            return self._read(name, schema)
        paths = [path for (label,), path in partitions.items() if label in self.hours]
        return (
            read_subfolders(self.spark, table_location, paths, schema)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        table_location = table_path(self.location, name)
        if not self.location.startswith(CATALOG_PREFIX):
            return self.spark.read.schema(schema).parquet(table_location)
        table = self.spark.read.table(table_location)
        renames = {
            old: new
            for old, new in _SOURCE_COLUMN_RENAMES.items()
            if new not in table.columns
        }
        return conform_to_schema(table.withColumnsRenamed(renames), schema)


def as_flows(flow_log: DataFrame, region: Column | str) -> DataFrame:
    return flow_log.select(F.lit(region).alias("region"), "*").withColumnRenamed(
        "tokenized_msisdn", "msisdn"
    )


def as_records(quota_records: DataFrame) -> DataFrame:
    return quota_records.withColumnRenamed("tokenized_msisdn", "msisdn")


def _latest_hour(df: DataFrame) -> str | None:
    """Return the latest valid hour label. Counting first parses each label once; `distinct` would be optimized away."""
    labels = df.groupBy("event_date_hour").count().filter("count > 0")
    max_hour = labels.agg(F.max(label_hour())).first()[0]
    return None if max_hour is None else format_hour_label(max_hour)
