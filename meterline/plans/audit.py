"""The audit table: one row per step of each run.

Its `result_id` (`<run id>.<node id>`) corresponds to `job_id` on loaded rows and to `lst_updtd_job_id`
in the control table. Note that the audit table's own `job_id` column holds only the node id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import SECONDS_PER_DAY, period_index
from meterline.functions.measures import coalesce_zero
from meterline.operators.merge import MergedTable, upsert_combiner
from meterline.plans.warehouse import Warehouse
from meterline.sources.raw import Sources
from meterline.sources.schemas import DOUBLE, INT, TEXT, TIMESTAMP, schema
from meterline.sources.tables import partition_values

_LATEST_RESULTS_SCHEMA = schema(
    result_id=TEXT,
    status=TEXT,
    execution_time=DOUBLE,
    rows_affected=INT,
    completed_at=TIMESTAMP,
)
_RECENCY_ORDER = ("completed_at", "status", "execution_time", "rows_affected")


def result_id() -> Column:
    return F.concat("invocation_id", F.lit("."), "node.unique_id")


def rows_affected() -> Column:
    return coalesce_zero("adapter_response.rows_affected")


def flatten_run_results(results_df: DataFrame) -> DataFrame:
    """Flatten the scheduler's nested run results to the audit table schema."""
    return results_df.select(
        result_id().alias("result_id"),
        "invocation_id",
        F.col("node.unique_id").alias("job_id"),
        "node.database_name",
        "node.schema_name",
        "node.name",
        "node.resource_type",
        "status",
        "execution_time",
        rows_affected().alias("rows_affected"),
    )


def append_results(warehouse: Warehouse, results_df: DataFrame) -> None:
    """Append run results to the audit table, creating it if needed. The append is skipped for empty input."""
    warehouse.audit.create()
    if not results_df.isEmpty():
        warehouse.audit.append(flatten_run_results(results_df))


def latest_results_table(warehouse: Warehouse) -> MergedTable:
    return warehouse.merged_table(
        "latest_results",
        _LATEST_RESULTS_SCHEMA,
        upsert_combiner(["result_id"], _RECENCY_ORDER),
    )


def upsert_results(warehouse: Warehouse, results_df: DataFrame) -> None:
    """Upsert the latest attempt for each result id, regardless of duplicate or out-of-order delivery."""
    flattened_df = results_df.withColumns(
        {"result_id": result_id(), "rows_affected": rows_affected()}
    )
    latest_results_table(warehouse).upsert(
        flattened_df.filter(F.isnotnull("result_id"))
    )


def run_audit_job(spark: SparkSession, raw_location: str) -> DataFrame:
    """Append all run results to a new audit table and return that table."""
    warehouse = Warehouse.scratch(spark)
    append_results(warehouse, Sources(spark, raw_location).run_results())
    return warehouse.audit.read()


def audit_results_upsert(spark: SparkSession, raw_location: str) -> DataFrame:
    """Upsert run results into a new table in daily batches, null `completed_at` first, and return that table."""
    warehouse = Warehouse.scratch(spark)
    results_df = Sources(spark, raw_location).run_results()
    completed_at = F.col("completed_at")
    upsert_results(warehouse, results_df.filter(completed_at.isNull()))
    for day in sorted(
        partition_values(
            results_df, period_index(F.unix_seconds(completed_at), SECONDS_PER_DAY)
        )
        - {None}
    ):
        start, end = (
            F.timestamp_seconds(F.lit(epoch_day * SECONDS_PER_DAY))
            for epoch_day in (day, day + 1)
        )
        upsert_results(
            warehouse, results_df.filter((completed_at >= start) & (completed_at < end))
        )
    return latest_results_table(warehouse).read()
