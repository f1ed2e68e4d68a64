from __future__ import annotations

import re
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.operators.merge import MergedTable, aggregate_combiner, upsert_combiner
from meterline.plans.audit import audit_results_upsert
from meterline.plans.quota_state import quota_state_upsert
from meterline.sources.dumps import read_app_dumps, write_app_dump
from meterline.sources.raw import Sources
from meterline.sources.schemas import LONG, TEXT, schema
from meterline.sources.tables import (
    FALLBACK_PARTITION,
    StorageLocation,
    create_local_df,
    open_table,
)
from tests.comparison import collect_sorted
from tests.sessions import get_executed_plan, plans_run

ROW_SCHEMA = schema(key=TEXT, amount=LONG, day=TEXT)
MONDAY, TUESDAY = "2024-02-05", "2024-02-06"


@pytest.fixture
def namespace(spark):
    name = f"n{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture(params=["folder", "catalog"])
def location(request, tmp_path, namespace):
    return str(tmp_path) if request.param == "folder" else f"catalog:{namespace}"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, ROW_SCHEMA)


def test_table_reads_as_empty_until_rows_are_appended(spark, location, frame):
    table = open_table(spark, location, "t", ROW_SCHEMA)
    assert (table.exists(), table.read().dtypes, collect_sorted(table.read())) == (
        False,
        frame().dtypes,
        [],
    )
    table.append(frame(("a", 1, "x")))
    table.create()
    table.append(frame(("a", 1, "x")))
    assert collect_sorted(table.read()) == [("a", 1, "x")] * 2


def test_replace_partitions_preserves_other_partitions_and_keeps_dates_as_strings(
    spark, location, frame
):
    table = open_table(spark, location, "t", ROW_SCHEMA, ["day"])
    table.append(frame(("a", 1, "2024-02-01"), ("b", 2, "2024-02-02")))
    table.replace_partitions(frame(("c", 3, "2024-02-02")))
    table.replace_partitions(frame())
    assert collect_sorted(table.read()) == [
        ("a", 1, "2024-02-01"),
        ("c", 3, "2024-02-02"),
    ]


def test_partition_values_round_trip_and_unsafe_values_use_fallback_partition(
    spark, location, frame
):
    unsafe_values = [
        "",
        " ",
        "007",
        "_x",
        "a/b=c%",
        "..",
        "é",
        "__HIVE_DEFAULT_PARTITION__",
        FALLBACK_PARTITION,
        f"{MONDAY}\n",
        "long" * 90,
    ]
    df = frame(*(("a", 1, day) for day in [None, MONDAY, TUESDAY, *unsafe_values]))
    table = open_table(spark, location, "t", ROW_SCHEMA, ["day"])
    table.replace_partitions(df)
    assert collect_sorted(table.read()) == collect_sorted(df)
    assert table.partitions() == {None, MONDAY, TUESDAY, FALLBACK_PARTITION}
    assert collect_sorted(
        table.read_partitions({None, FALLBACK_PARTITION, "missing"}), "day"
    ) == [(day,) for day in [None, *sorted(unsafe_values)]]
    assert collect_sorted(table.read_partitions(set())) == []
    assert "PartitionFilters: []" not in get_executed_plan(
        table.read().filter(F.col("day") == MONDAY)
    )

    table.rebuild(frame(("b", 2, "007")), [(None,), (MONDAY,), (FALLBACK_PARTITION,)])
    assert collect_sorted(table.read()) == [("a", 1, TUESDAY), ("b", 2, "007")]


def test_catalog_table_rejects_static_partition_overwrite(spark, namespace):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    table = open_table(session, f"catalog:{namespace}", "t", ROW_SCHEMA, ["day"])
    with pytest.raises(RuntimeError, match="dynamic"):
        table.replace_partitions(table.no_rows())


def test_raw_catalog_tables_accept_source_column_names(spark, awkward, namespace):
    records_df = Sources(spark, awkward).quota_records()
    records_df.withColumnRenamed("time_text", "time").withColumn(
        "extra", F.lit(1)
    ).write.saveAsTable(f"{namespace}.quota_records")
    assert collect_sorted(
        Sources(spark, f"catalog:{namespace}").quota_records()
    ) == collect_sorted(records_df)


def test_upsert_keeps_max_row_per_key_in_any_order_without_rewriting_files(
    spark, location, frame
):
    table = MergedTable.at(
        spark,
        StorageLocation(location),
        "t",
        ROW_SCHEMA,
        upsert_combiner(["key"], ["amount", "day"]),
    )
    files = set()
    newer_df = frame(("a", 5, "x"), (None, 2, None))
    older_df = frame(("a", 4, "x"), ("b", None, "y"), (None, None, None))
    for batch_df in (newer_df, older_df, frame(), newer_df):
        table.upsert(batch_df)
        assert files <= (files := set(table.segments.read().inputFiles()))
    assert collect_sorted(table.read()) == [
        (None, 2, None),
        ("a", 5, "x"),
        ("b", None, "y"),
    ]


@pytest.fixture
def totals(spark, location):
    return MergedTable.at(
        spark,
        StorageLocation(location),
        "t",
        ROW_SCHEMA,
        aggregate_combiner(["key", "day"], {"amount": F.sum}),
        "day",
    )


@pytest.mark.parametrize("compact", [False, True])
def test_batch_is_merged_exactly_once_after_partial_write_failure(
    totals, frame, monkeypatch, compact
):
    first_df = frame(("a", 1, "x"), ("a", 1, None))
    second_df = frame(("a", 10, "x"), ("a", 10, None), ("b", 10, "x"))
    totals.merge(first_df, 1)
    original_replace_partitions = type(totals.segments).replace_partitions

    def fail_after_partial_write(table, rows):
        original_replace_partitions(table, rows.filter("key = 'b'"))
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(
            type(totals.segments), "replace_partitions", fail_after_partial_write
        )
        totals.merge(second_df, 2, compact)
    assert collect_sorted(totals.read()) == collect_sorted(first_df)

    for batch_id, batch_df in ((2, second_df), (2, second_df), (1, first_df)):
        totals.merge(batch_df, batch_id, compact)
    assert collect_sorted(totals.read()) == [
        ("a", 11, None),
        ("a", 11, "x"),
        ("b", 10, "x"),
    ]


def test_segments_are_compacted_as_they_accumulate_in_a_partition(
    totals, frame, monkeypatch
):
    monkeypatch.setattr("meterline.operators.merge.SEGMENTS_PER_SIZE", 2)
    for batch_id in range(5):
        totals.merge(
            frame(("a", 1, TUESDAY), *[("a", 1, MONDAY)] * (batch_id == 3)), batch_id
        )
    assert collect_sorted(totals.read()) == [("a", 1, MONDAY), ("a", 5, TUESDAY)]
    active_segments_df = totals.segments.read_leaves(
        totals.segments.leaves() - totals.superseded()
    )
    assert collect_sorted(active_segments_df, "day", "amount") == [
        (MONDAY, 1),
        (TUESDAY, 1),
        (TUESDAY, 4),
    ]


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (quota_state_upsert, "StringStartsWith.event_date_hour"),
        (audit_results_upsert, "LessThan.completed_at"),
    ],
)
def test_batch_filter_is_pushed_down_to_scan(spark, awkward, job, pushed):
    with plans_run(spark) as plans:
        job(spark, awkward)
    assert re.search(f"PushedFilters: .*{pushed}", "".join(plans))


def test_application_dumps_round_trip_exactly(spark, awkward, tmp_path):
    apps_df = Sources(spark, awkward).cluster_apps()
    write_app_dump(apps_df, str(tmp_path / "dump"))
    assert collect_sorted(
        read_app_dumps(spark, str(tmp_path / "dump"), line_end="\n")
    ) == collect_sorted(apps_df)


def test_read_app_dumps_accepts_different_headers_and_crlf_line_endings(
    spark, tmp_path
):
    (tmp_path / "dump.csv").write_bytes(
        b"a,b,c,d,e,f,g,h,i,j\r\napp1,etl,job,q,BATCH,t0,t1,0.5,,3\r\n"
    )
    apps_df = read_app_dumps(spark, str(tmp_path))
    assert collect_sorted(apps_df) == [
        ("app1", "etl", "job", "q", "BATCH", "t0", "t1", 0.5, None, 3)
    ]


@pytest.mark.parametrize("in_catalog", [False, True])
@pytest.mark.parametrize(("setting", "codec"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_parquet_writes_use_selective_dictionary_encoding_and_respect_session_codec(
    spark, tmp_path, in_catalog, setting, codec
):
    session = spark.newSession()
    if setting:
        session.conf.set("spark.sql.parquet.compression.codec", setting)
    df = session.range(0, 100, 1, 1).selectExpr("'4G' AS rat", "id % 10 AS vol_inc")
    storage = StorageLocation(
        f"catalog:n{uuid.uuid4().hex}" if in_catalog else str(tmp_path),
        file_format="parquet",
    )
    table = storage.table(session, "t", df.schema)
    table.append(df)
    file_metadata = (
        pq.read_metadata(path.removeprefix("file:"))
        for path in table.read().inputFiles()
    )
    (row_group,) = (
        metadata.row_group(0) for metadata in file_metadata if metadata.num_rows
    )
    column_encodings = [
        (column.compression, column.has_dictionary_page)
        for column in map(row_group.column, range(2))
    ]
    assert column_encodings == [(codec, True), (codec, False)]
