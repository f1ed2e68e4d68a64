"""Explicit table schemas. Schema inference is not used, so date-like partition values remain strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    return StructType([*base, *schema(**columns)])


def select_fields(base: StructType, names: Iterable[str]) -> StructType:
    return StructType([base[name] for name in names])


def drop_fields(base: StructType, *names: str) -> StructType:
    return StructType([field for field in base if field.name not in names])


FLOW_LOG = schema(
    tokenized_msisdn=TEXT,
    timestamp_text=TEXT,
    rat=TEXT,
    application=TEXT,
    application_category=TEXT,
    vol_inc=LONG,
    vol_out=LONG,
    client_ip=TEXT,
    client_port=INT,
    location=TEXT,
    monitoring_key_tag=TEXT,
    event_date_hour=TEXT,
)

# Normalized flow log schema that the jobs use for all regions.
FLOWS = StructType(
    [*schema(region=TEXT, msisdn=TEXT), *drop_fields(FLOW_LOG, "tokenized_msisdn")]
)

QUOTA_RECORDS = schema(
    tokenized_msisdn=TEXT,
    provinsi=TEXT,
    kabupaten=TEXT,
    kecamatan=TEXT,
    time_text=TEXT,
    quota_name=TEXT,
    quota_status=TEXT,
    reserved_2=TEXT,
    cgi=TEXT,
    quota_usage=LONG,
    event_date=TEXT,
    event_date_hour=TEXT,
)

CONTROL = schema(
    tgt_tbl_name=TEXT,
    lst_tgt_prtn_hr_val=TEXT,
    lst_tgt_prtn_dt_val=TEXT,
    lst_updtd_job_id=TEXT,
)

RUN_RESULTS = schema(
    invocation_id=TEXT,
    node=schema(
        unique_id=TEXT,
        database_name=TEXT,
        schema_name=TEXT,
        name=TEXT,
        resource_type=TEXT,
    ),
    status=TEXT,
    execution_time=DOUBLE,
    adapter_response=schema(code=TEXT, rows_affected=INT),
    message=TEXT,
    completed_at=TIMESTAMP,
)

CLUSTER_APPS = schema(
    app_id=TEXT,
    app_user=TEXT,
    app_name=TEXT,
    queue=TEXT,
    application_type=TEXT,
    started_time=TEXT,
    finished_time=TEXT,
    elapsed_time=DOUBLE,
    memory_seconds=LONG,
    vcore_seconds=LONG,
)

AUDIT = schema(
    result_id=TEXT,
    invocation_id=TEXT,
    job_id=TEXT,
    database_name=TEXT,
    schema_name=TEXT,
    name=TEXT,
    resource_type=TEXT,
    status=TEXT,
    execution_time=FloatType(),
    rows_affected=INT,
)

# One flow tag joined to one quota record. `event_date` comes from the record and `event_date_hour` from the flow.
MATCH = schema(
    msisdn=TEXT,
    rat=TEXT,
    application=TEXT,
    application_category=TEXT,
    vol_inc=LONG,
    vol_out=LONG,
    client_ip=TEXT,
    client_port=INT,
    location=TEXT,
    monitoring_key_tag=TEXT,
    monitoring_key_tag_exploded=TEXT,
    provinsi=TEXT,
    kabupaten=TEXT,
    kecamatan=TEXT,
    quota_name=TEXT,
    quota_status=TEXT,
    reserved_2=TEXT,
    cgi=TEXT,
    quota_usage=LONG,
    event_date=TEXT,
    event_date_hour=TEXT,
)
USAGE = drop_fields(MATCH, "monitoring_key_tag")
DAILY_USAGE = drop_fields(USAGE, "event_date_hour")

# Columns with so many distinct values that dictionary encoding costs more space than it saves.
HIGH_CARDINALITY_COLUMNS = (
    "msisdn",
    "tokenized_msisdn",
    "client_ip",
    "client_port",
    "vol_inc",
    "vol_out",
    "quota_usage",
)

LOAD_METADATA_COLUMNS = {
    "load_ts": TIMESTAMP,
    "load_user": TEXT,
    "wrkflw_exec_id": TEXT,
    "job_id": TEXT,
}
