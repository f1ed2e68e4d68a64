from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterline.plans.run import Run
from meterline.quality.checks import (
    TableChecks,
    check_not_null,
    column_checks_job,
    duplicate_values,
    composite_key,
    null_rows,
    run_checks,
)
from meterline.quality.quarantine import quarantine_flows, quarantine_records
from meterline.sources.raw import Sources
from meterline.sources.schemas import INT, schema
from meterline.sources.tables import create_local_df
from tests.comparison import assert_same_rows, collect_sorted
from tests.sessions import get_executed_plan, plans_run


def ids(spark, *values):
    return create_local_df(spark, [(value,) for value in values], schema(id=INT))


def test_not_null_check_fails_until_nulls_are_filtered_out(spark):
    df = ids(spark, 1).union(ids(spark, None))
    assert collect_sorted(null_rows(df, ["id"])) == [(None, "id")]
    assert collect_sorted(null_rows(df.filter("id = 1"), ["id"])) == []


def test_duplicate_check_ignores_nulls(spark):
    assert collect_sorted(
        duplicate_values(ids(spark, 1, 1, 2, None, None), F.col("id"))
    ) == [(1, 2)]


def test_not_null_check_uses_predicate_pushdown(spark, awkward):
    assert "PushedFilters: []" not in get_executed_plan(check_not_null(spark, awkward))


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward, warehouse):
    sources = Sources(spark, awkward)
    for quarantine_fn, df in (
        (quarantine_flows, sources.flows()),
        (quarantine_records, sources.records()),
    ):
        clean, quarantined = (
            collect_sorted(table.read(), *df.columns)
            for table in quarantine_fn(warehouse, df)
        )
        assert clean and quarantined
        assert_same_rows(clean + quarantined, collect_sorted(df))


def test_not_null_checks_share_one_scan_per_table(spark, awkward):
    with plans_run(spark) as plans:
        column_checks_job(spark, awkward)
    assert (
        sum("flowlog_north" in plan and "Scan parquet" in plan for plan in plans) == 2
    )


def test_all_checks_are_audited_even_if_one_raises(spark, empty, warehouse):
    table_checks = [
        TableChecks(
            "broken", warehouse.place(), lambda: ids(spark, 1), not_null=["missing"]
        ),
        TableChecks(
            "ids",
            warehouse.place(),
            lambda: ids(spark, 1, 1, 2),
            ["id"],
            [("unique_ids", composite_key(["id"]))],
        ),
    ]
    with pytest.raises(AnalysisException), Run(Sources(spark, empty), warehouse) as run:
        run_checks(run, table_checks)
    assert collect_sorted(
        warehouse.audit.read(), "name", "status", "rows_affected"
    ) == [
        ("not_null_broken_missing", "error", 0),
        ("not_null_ids_id", "pass", 0),
        ("unique_ids", "fail", 1),
    ]


def check_duplicate_keys(spark, warehouse):
    """Run a uniqueness check on 1,000 composite keys, two of them duplicated, plus a repeated key with null fields."""
    df = ids(spark, *range(1000), 5, 5, 7, None, None).withColumn(
        "name", F.col("id").cast("string")
    )
    table_checks = TableChecks(
        "ids",
        warehouse.place(),
        lambda: df,
        unique=[("unique_ids", composite_key(["id", "name"]))],
    )
    return run_checks(
        Run(Sources(spark, warehouse.location), warehouse), [table_checks]
    )["unique_ids"]


def test_composite_keys_are_compared_only_when_hashes_match(
    spark, warehouse, monkeypatch
):
    compared_dfs = []

    def spy_duplicate_values(df, value):
        compared_dfs.append(df)
        return duplicate_values(df, value)

    monkeypatch.setattr(
        "meterline.quality.checks.duplicate_values", spy_duplicate_values
    )
    assert check_duplicate_keys(spark, warehouse) == 2 and compared_dfs[-1].count() == 5


def test_hash_collisions_are_not_reported_as_duplicates(spark, warehouse, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key: F.hash(key) % 3)
    assert check_duplicate_keys(spark, warehouse) == 2
