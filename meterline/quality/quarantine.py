"""Pre-load validation. Every raw row is written, unchanged, to either a clean table or a quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import compact_second, label_hour, spaced_second
from meterline.functions.measures import is_non_empty, flow_bytes, total
from meterline.operators.layout import laid_out_by_hour
from meterline.operators.prepare import RECORD_COLUMNS
from meterline.parallel import run_in_parallel
from meterline.plans.warehouse import Warehouse
from meterline.sources.raw import Sources
from meterline.sources.tables import Table

PASSED = "ok"


def flow_validation_status() -> Column:
    """Return a flow's first validation error, or `ok` if it is valid."""
    return (
        F.when(~is_non_empty("msisdn"), "no_subscriber")
        .when(
            compact_second("timestamp_text").isNull() | label_hour().isNull(),
            "bad_time",
        )
        .when(~is_non_empty("monitoring_key_tag"), "no_tag")
        .when(_null_or_negative("vol_inc") | _null_or_negative("vol_out"), "bad_volume")
        .otherwise(PASSED)
    )


def record_validation_errors() -> Column:
    """Return a quota record's validation errors as a comma-separated string, which is empty if it is valid."""
    is_invalid_time = spaced_second("time_text").isNull()
    error_conditions = {
        "no_subscriber": ~is_non_empty("msisdn"),
        "bad_time": is_invalid_time | label_hour().isNull(),
        "bad_usage": _null_or_negative("quota_usage"),
        "bad_date": F.isnull("event_date")
        | (~is_invalid_time & (F.substring("time_text", 1, 10) != F.col("event_date"))),
    }
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in error_conditions.items())
    )


def quarantine_flows(warehouse: Warehouse, flows: DataFrame) -> tuple[Table, Table]:
    """Append valid flows to the clean table and quarantine the rest with their `verdict`. Return both tables."""
    return _split_clean_and_quarantine(
        warehouse, "flows", flows, "verdict", flow_validation_status(), PASSED
    )


def quarantine_records(warehouse: Warehouse, records: DataFrame) -> tuple[Table, Table]:
    """Append valid records to the clean table and quarantine the rest with their `faults`. Return both tables."""
    return _split_clean_and_quarantine(
        warehouse,
        "quota_records",
        records.select(*RECORD_COLUMNS),
        "faults",
        record_validation_errors(),
        "",
    )


def flow_validation_quarantine(spark: SparkSession, raw_location: str) -> DataFrame:
    """Split flows into new clean and quarantine tables and total their rows and bytes per region, hour and verdict."""
    clean_table, quarantine_table = quarantine_flows(
        Warehouse.scratch(spark), Sources(spark, raw_location).flows()
    )
    stored_df = (
        clean_table.read()
        .withColumn("verdict", F.lit(PASSED))
        .unionByName(quarantine_table.read())
    )
    return stored_df.groupBy("region", "event_date_hour", "verdict").agg(
        F.count("*").alias("row_count"), total(flow_bytes()).alias("bytes")
    )


def quota_validation_quarantine(spark: SparkSession, raw_location: str) -> DataFrame:
    """Split the quota records into new clean and quarantine tables and return the quarantined records."""
    _, quarantine_table = quarantine_records(
        Warehouse.scratch(spark), Sources(spark, raw_location).records()
    )
    return quarantine_table.read()


def _split_clean_and_quarantine(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    status_column: str,
    status_expr: Column,
    valid_status: str,
) -> tuple[Table, Table]:
    invalid_df = df.withColumn(status_column, status_expr).filter(
        F.col(status_column) != valid_status
    )
    clean_table = warehouse.table(f"clean_{name}", df.schema, "event_date_hour")
    quarantine_table = warehouse.table(f"quarantined_{name}", invalid_df.schema)
    run_in_parallel(
        warehouse.spark,
        lambda: clean_table.append(
            laid_out_by_hour(df).filter(status_expr == valid_status)
        ),
        lambda: quarantine_table.append(quarantine_table.clustered(invalid_df)),
    )
    return clean_table, quarantine_table


def _null_or_negative(column: str) -> Column:
    return F.isnull(column) | (F.col(column) < 0)
