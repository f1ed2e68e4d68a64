"""Deduplicate and parse raw flows and quota records for all downstream processing.

Prepared rows have numeric `second` (event time) and `hour` (partition label) columns, which are null if invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import compact_second, label_hour, spaced_second
from meterline.functions.measures import monitoring_key, monitoring_tags
from meterline.sources.raw import Sources

# A flow's payload columns, excluding the region and hour it is partitioned by.
FLOW_CONTENT_COLUMNS = (
    "msisdn",
    "timestamp_text",
    "rat",
    "application",
    "application_category",
    "vol_inc",
    "vol_out",
    "client_ip",
    "client_port",
    "location",
    "monitoring_key_tag",
)

RECORD_COLUMNS = (
    "msisdn",
    "time_text",
    "provinsi",
    "kabupaten",
    "kecamatan",
    "quota_name",
    "quota_status",
    "reserved_2",
    "cgi",
    "quota_usage",
    "event_date",
    "event_date_hour",
)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Catalyst inlines a plain projection into every filter it pushes down, which would parse the same string
    three or four times. It does not inline the output of a generator.
    """
    return df.select("*", F.stack(F.lit(1), value).alias(name))


def with_epoch_hour(df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(df, "hour", label_hour())


def with_flow_time(flows: DataFrame) -> DataFrame:
    return with_column_evaluated_once(flows, "second", compact_second("timestamp_text"))


def with_record_time(records: DataFrame) -> DataFrame:
    return with_column_evaluated_once(records, "second", spaced_second("time_text"))


def filter_valid_labels(df: DataFrame) -> DataFrame:
    return with_epoch_hour(df).filter(F.col("hour").isNotNull())


def filter_valid_flow_times(flows: DataFrame) -> DataFrame:
    return with_flow_time(flows).filter(F.col("second").isNotNull())


def filter_valid_record_times(records: DataFrame) -> DataFrame:
    return with_record_time(records).filter(F.col("second").isNotNull())


def fill_default_monitoring_key(records: DataFrame) -> DataFrame:
    return records.withColumn("reserved_2", monitoring_key())


def distinct_flows(flows: DataFrame) -> DataFrame:
    """Drop exact duplicate flows. Rows that differ in hour label or region are not duplicates."""
    return with_epoch_hour(with_flow_time(flows.distinct()))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop exact duplicate quota records, treating a null monitoring key as the default key."""
    return with_epoch_hour(
        with_record_time(fill_default_monitoring_key(records).distinct())
    )


def explode_tags(flows: DataFrame) -> DataFrame:
    """Return one row per flow and distinct `tag`. Flows with a null tag list are dropped."""
    return flows.withColumn("tag", F.explode(monitoring_tags()))


def flow_tags_distinct(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the flow side of the join: one row per distinct flow and tag, with its time parsed (null if invalid)."""
    flow_tags = explode_tags(
        with_flow_time(Sources(spark, raw_location).flows().distinct())
    )
    return flow_tags.select(
        "region",
        *FLOW_CONTENT_COLUMNS,
        F.col("tag").alias("monitoring_key_tag_exploded"),
        "event_date_hour",
        F.timestamp_seconds("second").alias("timestamp_ts"),
    )


def quota_records_distinct(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return the record side of the join: distinct records with the key defaulted and time parsed (null if invalid)."""
    records = with_record_time(
        fill_default_monitoring_key(Sources(spark, raw_location).records()).distinct()
    )
    return records.select(
        *RECORD_COLUMNS, F.timestamp_seconds("second").alias("time_ts")
    )
