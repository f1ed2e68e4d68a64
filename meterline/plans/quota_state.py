"""A table of each subscriber's latest quota state per monitoring key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import extract_label_date
from meterline.functions.measures import is_non_empty
from meterline.operators.merge import MergedTable, upsert_combiner
from meterline.operators.prepare import (
    with_epoch_hour,
    filter_valid_record_times,
    fill_default_monitoring_key,
)
from meterline.plans.warehouse import Warehouse
from meterline.sources.raw import Sources
from meterline.sources.schemas import LONG, TEXT, schema
from meterline.sources.tables import partition_values

_STATE_SCHEMA = schema(
    msisdn=TEXT,
    reserved_2=TEXT,
    time_text=TEXT,
    quota_name=TEXT,
    quota_status=TEXT,
    quota_usage=LONG,
    cgi=TEXT,
)

# Valid `time_text` values sort chronologically. The other columns are tiebreakers, deterministic across batches.
_RECENCY_ORDER = ("time_text", "quota_usage", "quota_status", "quota_name", "cgi")


def quota_state_table(warehouse: Warehouse) -> MergedTable:
    return warehouse.merged_table(
        "quota_state",
        _STATE_SCHEMA,
        upsert_combiner(["msisdn", "reserved_2"], _RECENCY_ORDER),
    )


def upsert_quota_state(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Upsert a batch of quota records. A late-arriving record never overwrites a newer one."""
    quota_state_table(warehouse).upsert(
        filter_valid_record_times(
            fill_default_monitoring_key(records_df).filter(is_non_empty("msisdn"))
        )
    )


def quota_state_upsert(spark: SparkSession, raw_location: str) -> DataFrame:
    """Upsert quota records into a new state table, one batch per partition date, and return that table.

    Records with malformed hour labels that do not start with any of these dates form one final batch.
    """
    warehouse = Warehouse.scratch(spark)
    records_df = Sources(spark, raw_location).records()
    labels_df = with_epoch_hour(records_df.select("event_date_hour").distinct())
    label_dates = partition_values(
        labels_df, F.when(F.isnotnull("hour"), extract_label_date())
    )
    valid_dates = sorted(label_dates - {None})
    for date in valid_dates:
        upsert_quota_state(
            warehouse, records_df.filter(F.col("event_date_hour").startswith(date))
        )
    if None in label_dates:
        upsert_quota_state(
            warehouse, records_df.filter(~extract_label_date().isin(valid_dates))
        )
    return quota_state_table(warehouse).read()
