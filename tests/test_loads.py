"""Test the load jobs on small inputs with one match per hour, so every output row is known in advance."""

from __future__ import annotations

import re
import shutil
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from meterline.plans.audit import append_results
from meterline.plans.full import load_pending, run_loads
from meterline.plans.repair import find_missed_matches, repair_late_rows
from meterline.plans.resync import resync
from meterline.plans.run import Run
from meterline.plans.warehouse import Warehouse
from meterline.sources.raw import Sources
from meterline.sources.schemas import MATCH
from meterline.sources.tables import StorageLocation
from tests.comparison import collect_sorted
from tests.made_up import at, flow, label, record, write_raw
from tests.sessions import plans_run, count_sorts


@pytest.fixture
def traffic(spark, tmp_path):
    """Return a factory that builds sources with one match per given hour in each region."""

    def make_sources(north, south=(), extra_records=()):
        flows = [
            [flow(at(hour), f"{prefix}{hour}") for hour in hours]
            for prefix, hours in (("n", north), ("s", south))
        ]
        records = [
            record(at(hour), f"{prefix}{hour}")
            for prefix, hours in (("n", north), ("s", south))
            for hour in hours
        ]
        return Sources(
            spark,
            write_raw(tmp_path / uuid.uuid4().hex, *flows, [*records, *extra_records]),
        )

    return make_sources


@pytest.fixture(params=["folder", "catalog"])
def anywhere(request, spark, warehouse):
    return (
        warehouse
        if request.param == "folder"
        else Warehouse(spark, f"catalog:n{uuid.uuid4().hex}")
    )


def stored_hours(table):
    return [hour for (hour,) in collect_sorted(table.read(), "event_date_hour")]


def recorded_hours(warehouse, target):
    control_df = warehouse.control.read().filter(F.col("tgt_tbl_name") == target)
    return [hour for (hour,) in collect_sorted(control_df, "lst_tgt_prtn_hr_val")]


def labels(*hours):
    return [label(hour) for hour in hours]


def list_input_files(*tables):
    return {path for table in tables for path in table.read().inputFiles()}


def test_job_id_links_data_control_and_audit_and_rerun_is_idempotent(traffic, anywhere):
    sources = traffic([0, 1], [1])
    warehouse = anywhere
    tables = {
        f"joined_{region}": warehouse.joined(region) for region in sources.regions
    }
    tables |= {"usage_daily": warehouse.daily, "usage_union": warehouse.union}
    run_loads(sources, warehouse, "first")

    job_ids = [(f"first.{target}",) for target in tables]
    stored_job_ids = [
        collect_sorted(table.read().filter("load_ts IS NOT NULL"), "job_id")[0]
        for table in tables.values()
    ]
    audit_df = warehouse.audit.read().filter("name NOT LIKE 'stg%'")
    assert stored_job_ids == job_ids == collect_sorted(audit_df, "result_id")
    assert set(collect_sorted(warehouse.control.read(), "lst_updtd_job_id")) == set(
        job_ids
    )
    assert [
        row_count
        for _, row_count in collect_sorted(audit_df, "job_id", "rows_affected")
    ] == [2, 1, 3, 3]

    files_before = list_input_files(*tables.values(), warehouse.control)
    run_loads(sources, warehouse, "second")
    assert list_input_files(*tables.values(), warehouse.control) == files_before


def test_appending_empty_results_only_creates_audit_table(spark, empty, warehouse):
    append_results(warehouse, Sources(spark, empty).run_results())
    initial_files = list_input_files(warehouse.audit)
    append_results(warehouse, Sources(spark, empty).run_results())
    assert (
        warehouse.audit.exists() and list_input_files(warehouse.audit) == initial_files
    )


def test_load_can_wait_for_next_hour_records(traffic, warehouse):
    with Run(traffic([0, 1, 2]), warehouse) as run:
        load_pending(run, ["hourly"], wait_for_records=True)
    assert stored_hours(warehouse.joined("north")) == labels(0, 1)


def test_repair_rewrites_only_partitions_with_missed_matches_and_is_idempotent(
    traffic, warehouse
):
    sources = traffic(
        [0, 1],
        extra_records=[record(at(1), "n1", quota_usage=50, event_date_hour=label(9))],
    )
    table = warehouse.joined("north")
    run_loads(sources, warehouse, "load")
    initial_files = list_input_files(table)
    for run_id in ("repair", "again"):
        with Run(sources, warehouse, run_id) as run:
            repair_late_rows(run, "north")
            resync(run)
    assert collect_sorted(table.read(), "msisdn", "wrkflw_exec_id") == [
        ("n0", "load"),
        ("n1", "load"),
        ("n1", "repair"),
    ]
    assert initial_files & list_input_files(table) == {
        path for path in initial_files if label(0) in path
    }
    assert collect_sorted(warehouse.daily.read(), "msisdn", "quota_usage") == [
        ("n0", 7),
        ("n1", 57),
    ]


def test_repair_restores_partition_deleted_by_interrupted_repair(traffic, warehouse):
    sources = traffic(
        [0, 1],
        extra_records=[record(at(1), "n1", quota_usage=50, event_date_hour=label(9))],
    )
    run_loads(sources, warehouse, "load", groups=["hourly"])
    shutil.rmtree(f"{warehouse.joined('north').address}/event_date_hour={label(1)}")
    with Run(sources, warehouse) as run:
        repair_late_rows(run, "north")
    assert collect_sorted(
        warehouse.joined("north").read(), "msisdn", "quota_usage"
    ) == [("n0", 7), ("n1", 7), ("n1", 50)]


def test_repair_joins_only_rows_near_late_rows(traffic, monkeypatch):
    sources = traffic(
        range(40), extra_records=[record(at(1), "n1", event_date_hour=label(9))]
    )
    join_inputs = []
    monkeypatch.setattr(
        "meterline.plans.repair._distant_pairs",
        lambda *dfs: join_inputs.extend(dfs) or dfs[0],
    )
    find_missed_matches(sources.flows(), sources.records())
    assert [row for df in join_inputs for row in collect_sorted(df, "msisdn")] == [
        ("n1",),
        ("n1",),
    ]


def test_layers_use_configured_location_and_format_and_audit_records_location(
    spark, traffic, tmp_path
):
    namespace = f"n{uuid.uuid4().hex}"
    layers = {
        "union": StorageLocation(str(tmp_path / "national"), file_format="orc"),
        "daily": StorageLocation(
            f"catalog:{namespace}", str(tmp_path / "published"), "orc"
        ),
    }
    warehouse = Warehouse(spark, str(tmp_path / "rest"), layers=layers)
    run_loads(traffic([0]), warehouse, "load")
    for table, directory in (
        (warehouse.union, "national"),
        (warehouse.daily, "published"),
    ):
        assert table.read().count() == 1
        assert all(
            f"/{directory}/" in path and Path(path).suffix == ".orc"
            for path in list_input_files(table)
        )
    assert collect_sorted(
        warehouse.audit.read(), "name", "database_name", "schema_name"
    )[1:] == [
        ("joined_south", str(tmp_path), "rest"),
        ("usage_daily", "spark_catalog", namespace),
        ("usage_union", str(tmp_path), "national"),
    ]


def test_loads_event_date_too_long_for_directory_name(traffic, anywhere):
    run_loads(
        traffic([0], extra_records=[record(at(0), "n0", event_date="é" * 300)]),
        anywhere,
        "load",
    )
    assert collect_sorted(anywhere.daily.read(), "event_date") == [
        ("2024-01-31",),
        ("é" * 300,),
    ]


def test_row_count_overflowing_int32_is_null_in_audit_and_stored_in_large_counts(
    traffic, warehouse
):
    with Run(traffic([]), warehouse, "run") as run:
        for name, row_count in (("fits", 2**31 - 1), ("huge", 3 * 10**9)):
            with run.step(name, warehouse.place()) as step:
                step.rows = row_count
    assert collect_sorted(warehouse.audit.read(), "name", "rows_affected") == [
        ("fits", 2**31 - 1),
        ("huge", None),
    ]
    assert collect_sorted(warehouse.large_counts.read()) == [("run.huge", 3 * 10**9)]


def test_repair_excludes_unaffected_subscribers_with_too_many_late_rows_to_list(
    large, tmp_path, monkeypatch
):
    flows = [flow(at(1), f"n{i}") for i in range(40)]
    join_inputs = []
    sources = Sources(
        large,
        write_raw(
            tmp_path, flows, records=[record(at(1), "n1", event_date_hour=label(9))]
        ),
    )
    monkeypatch.setattr(
        "meterline.plans.repair._distant_pairs",
        lambda *dfs: join_inputs.extend(dfs) or dfs[0],
    )
    find_missed_matches(sources.flows(), sources.records())
    assert [row for df in join_inputs for row in collect_sorted(df, "msisdn")] == [
        ("n1",),
        ("n1",),
    ]


def daily_shuffle_partition_counts(plans):
    """Return the distinct partition counts of the shuffles on the daily grouping keys."""
    return {
        int(count)
        for count in re.findall(
            r"hashpartitioning\(msisdn#\d+, rat#.*?, (\d+)\)", "".join(plans)
        )
    }


def test_daily_rollup_shuffle_partitions_scale_with_row_count(
    spark, traffic, warehouse, monkeypatch
):
    monkeypatch.setattr("meterline.sizing.ROWS_PER_TASK", 2)
    sources = traffic(range(10))
    run_loads(sources, warehouse, "load", groups=["hourly"])
    with plans_run(spark) as plans:
        run_loads(sources, warehouse, "sum", groups=["daily"])
    assert daily_shuffle_partition_counts(plans) == {5} and count_sorts(plans) == 0
    assert warehouse.daily.read().count() == 10
