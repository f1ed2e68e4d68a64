"""Not-null and uniqueness checks for the raw and target tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions.measures import monitoring_key
from meterline.operators.marts import DAILY_KEYS
from meterline.operators.skew import prefilter_by_bitmap
from meterline.parallel import run_in_parallel
from meterline.plans.audit import result_id
from meterline.plans.run import Run
from meterline.plans.trials import CUT_HOUR, fully_loaded
from meterline.plans.warehouse import Warehouse
from meterline.sizing import bounded_tasks
from meterline.sources.raw import QUOTA_TABLE, Sources, flow_table, union_all
from meterline.sources.tables import StorageLocation

# Columns required by the join and aggregations, and by downstream consumers of the target tables.
REQUIRED_IN_FLOWS = (
    "tokenized_msisdn",
    "timestamp_text",
    "monitoring_key_tag",
    "vol_inc",
    "vol_out",
)
REQUIRED_IN_RECORDS = ("tokenized_msisdn", "time_text", "quota_usage", "event_date")
REQUIRED_IN_TARGETS = ("msisdn", "vol_inc", "quota_usage", "event_date")


@dataclass(frozen=True)
class TableChecks:
    """The checks declared for one table: `not_null` columns and `unique` keys, given as (check name, key) pairs."""

    table: str
    place: StorageLocation
    read: Callable[[], DataFrame]
    not_null: Sequence[str] = ()
    unique: Sequence[tuple[str, Column]] = ()

    @property
    def null_checks(self) -> list[str]:
        return [f"not_null_{self.table}_{column}" for column in self.not_null]

    @property
    def names(self) -> list[str]:
        return [*self.null_checks, *(name for name, _ in self.unique)]


def duplicate_values(rows: DataFrame, key: Column) -> DataFrame:
    """Return each non-null `key_value` that occurs more than once, with its number of `occurrences`."""
    counts_df = rows.groupBy(key.alias("key_value")).agg(
        F.count("*").alias("occurrences")
    )
    return counts_df.filter("key_value IS NOT NULL AND occurrences > 1")


def null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with the name of the null column in `column_name`."""
    null_column_names = F.array(*(F.when(F.isnull(name), name) for name in columns))
    return (
        rows.filter(_any_null(columns))
        .withColumn("column_name", F.explode(null_column_names))
        .filter("column_name IS NOT NULL")
    )


def composite_key(columns: Sequence[str]) -> Column:
    """Build a struct key from `columns`. If any column is null, the key is null and uniqueness checks skip it."""
    return F.when(~_any_null(columns), F.struct(*columns))


def raw_checks(sources: Sources) -> list[TableChecks]:
    """Build a natural key uniqueness check for each raw table, plus not-null checks for the hourly tables."""
    separator = F.lit("|")
    port = F.col("client_port").cast("string")
    flow_key = F.concat(
        "tokenized_msisdn",
        separator,
        "timestamp_text",
        separator,
        "client_ip",
        separator,
        port,
    )
    record_key = F.concat(
        "tokenized_msisdn", separator, "time_text", separator, monitoring_key()
    )
    specs = [
        *(
            (
                flow_table(region),
                partial(sources.flow_log, region),
                REQUIRED_IN_FLOWS,
                flow_key,
            )
            for region in sources.regions
        ),
        (QUOTA_TABLE, sources.quota_records, REQUIRED_IN_RECORDS, record_key),
        ("run_results", sources.run_results, (), result_id()),
        ("cluster_apps", sources.cluster_apps, (), F.col("app_id")),
    ]
    location = StorageLocation(sources.location)
    return [
        TableChecks(table, location, read, columns, [(f"unique_{table}", key)])
        for table, read, columns, key in specs
    ]


def target_checks(warehouse: Warehouse, regions: Iterable[str]) -> list[TableChecks]:
    """Build not-null checks for the target tables and a uniqueness check for the daily table.

    A daily key can be duplicated when two batches cover the same date.
    """
    unique_keys = {
        warehouse.daily.name: [
            (f"unique_{warehouse.daily.name}_key", composite_key(DAILY_KEYS))
        ]
    }
    return [
        TableChecks(
            table.name,
            table.place,
            table.read,
            REQUIRED_IN_TARGETS,
            unique_keys.get(table.name, ()),
        )
        for table in warehouse.targets(regions)
    ]


def run_checks(run: Run, table_checks: Iterable[TableChecks]) -> dict[str, int]:
    """Return the violation count per check, and audit each check as a passed or failed test with that count.

    A table's not-null checks share a single scan. Every check runs even if others fail.
    """

    def run_and_audit(
        checks: TableChecks,
        names: Sequence[str],
        count_violations: Callable[[DataFrame], Sequence[int]],
    ) -> dict[str, int]:
        with ExitStack() as stack:
            steps = [
                stack.enter_context(run.step(name, checks.place, resource_type="test"))
                for name in names
            ]
            for step, violation_count in zip(
                steps, count_violations(checks.read()), strict=True
            ):
                step.rows, step.status = violation_count, (
                    "fail" if violation_count else "pass"
                )
        return {step.name: step.rows for step in steps}

    scans = []
    for checks in table_checks:
        if checks.not_null:
            scans.append(
                partial(
                    run_and_audit,
                    checks,
                    checks.null_checks,
                    partial(_count_nulls, checks.not_null),
                )
            )
        scans += [
            partial(run_and_audit, checks, [name], partial(_count_duplicates, key))
            for name, key in checks.unique
        ]
    return {
        name: count
        for counts in run_in_parallel(run.warehouse.spark, *scans)
        for name, count in counts.items()
    }


def column_checks_job(spark: SparkSession, raw_location: str) -> DataFrame:
    """Run all raw table checks and return their results from a new audit table."""
    with Run(Sources(spark, raw_location), Warehouse.scratch(spark)) as run:
        run_checks(run, raw_checks(run.sources))
    return run.warehouse.audit.read().select(
        "name", "resource_type", "status", "rows_affected"
    )


def mart_checks_job(
    spark: SparkSession, raw_location: str, cut_hour: str = CUT_HOUR
) -> DataFrame:
    """Return the audited check results for a fully loaded warehouse with a daily batch ending at `cut_hour`."""
    sources = Sources(spark, raw_location)
    warehouse = fully_loaded(sources, cut_hour)
    table_checks = target_checks(warehouse, sources.regions)
    with Run(sources, warehouse) as run:
        run_checks(run, table_checks)
    map_entries = [
        F.lit(value)
        for checks in table_checks
        for name in checks.names
        for value in (name, checks.table)
    ]
    tests_df = warehouse.audit.read().filter("resource_type = 'test'")
    results_df = tests_df.withColumn(
        "target", F.create_map(*map_entries)[F.col("name")]
    )
    return results_df.selectExpr(
        "name", "target", "bigint(rows_affected) AS failures", "status"
    )


def check_unique(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the duplicate natural keys in each raw table. Keys with a null component are skipped."""
    return union_all(
        duplicate_values(checks.read(), key).select(
            F.lit(checks.table).alias("source"), "*"
        )
        for checks in raw_checks(Sources(spark, raw_location))
        for _, key in checks.unique
    )


def check_not_null(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the raw rows with a null in a column required by the join or aggregations, once per null value."""
    return union_all(
        null_rows(checks.read(), checks.not_null).select(
            F.lit(checks.table).alias("source"),
            "column_name",
            F.col("tokenized_msisdn").alias("msisdn"),
            F.col(
                "time_text" if checks.table == QUOTA_TABLE else "timestamp_text"
            ).alias("time_text"),
            "event_date_hour",
        )
        for checks in raw_checks(Sources(spark, raw_location))
        if checks.not_null
    )


def _any_null(columns: Sequence[str]) -> Column:
    """Build a predicate that is true if any of `columns` is null.

    It supports predicate pushdown, so the scan skips row groups whose statistics show no nulls.
    """
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def _count_nulls(columns: Sequence[str], rows: DataFrame) -> Sequence[int]:
    return (
        rows.filter(_any_null(columns))
        .agg(*(F.count_if(F.isnull(name)) for name in columns))
        .first()
    )


def _count_duplicates(key: Column, rows: DataFrame) -> Sequence[int]:
    """Count the key values that occur more than once.

    A composite key can be as wide as its row, so it is shuffled and compared only if its hash is duplicated.
    """
    keys_df = rows.select(key.alias("key_value")).dropna()
    key_value = F.col("key_value")
    if not isinstance(keys_df.schema["key_value"].dataType, StructType):
        return [duplicate_values(rows, key).count()]
    hashed_df = keys_df.withColumn("key_hash", F.xxhash64(key_value))
    duplicate_hashes_df = duplicate_values(hashed_df, F.col("key_hash")).select(
        key_value.alias("key_hash")
    )
    with bounded_tasks(rows.sparkSession, rows.count()):
        return [
            duplicate_values(
                prefilter_by_bitmap(hashed_df, duplicate_hashes_df), key_value
            ).count()
        ]
