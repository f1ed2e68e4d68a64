from __future__ import annotations

import pytest

from meterline.catalog import discover_queries
from meterline.cli import main
from tests.comparison import collect_sorted
from tests.made_up import at, flow, label, record, write_raw


@pytest.fixture
def command(spark, warehouse, tmp_path):
    common_args = [
        "--raw",
        str(tmp_path / "raw"),
        "--warehouse",
        warehouse.location,
        "--regions",
        "north",
    ]
    return lambda *args: main([*args, *common_args], spark)


def test_raw_table_correction_propagates_to_daily_table(command, warehouse, tmp_path):
    records = [record(at(0)), record(at(1), quota_usage=1, event_date_hour=label(9))]
    write_raw(tmp_path / "raw", [flow(at(0)), flow(at(1))], records=records)
    assert command("hourly") == command("load") == 0
    assert collect_sorted(warehouse.daily.read(), "vol_inc", "quota_usage") == [
        (200, 14)
    ]

    write_raw(tmp_path / "raw", [flow(at(0)), flow(at(1), vol_inc=5)], records=records)
    assert command("backfill", "--first", label(1)) == command("resync") == 0
    assert collect_sorted(warehouse.daily.read(), "vol_inc", "quota_usage") == [
        (105, 14)
    ]

    assert command("repair", "--reach", "7") == 0
    assert warehouse.joined("north").read().count() == 2
    assert command("repair") == command("resync") == 0
    assert collect_sorted(warehouse.daily.read(), "vol_inc", "quota_usage") == [
        (210, 16)
    ]


def test_failed_check_sets_exit_code_and_writes_audit_record(
    command, warehouse, tmp_path
):
    write_raw(tmp_path / "raw", [flow(at(0))])
    assert command("check") == 0
    write_raw(tmp_path / "raw", [flow(at(0), vol_out=None)])
    assert command("check", "--run-id", "night") == 1
    failed_df = warehouse.audit.read().filter("status = 'fail'")
    assert collect_sorted(failed_df, "result_id", "rows_affected") == [
        ("night.not_null_flowlog_north_vol_out", 1)
    ]


def test_query_accepts_parameters_and_writes_to_output_directory(
    spark, awkward, tmp_path
):
    output_path = str(tmp_path / "out")
    main(
        [
            "query",
            "top_applications_by_province",
            "--raw",
            awkward,
            "--set",
            "places=2",
            "--output",
            output_path,
        ],
        spark,
    )
    assert set(collect_sorted(spark.read.parquet(output_path), "place")) == {(1,), (2,)}


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(discover_queries())


@pytest.mark.parametrize(
    "words",
    [
        ["backfill", "--warehouse", "w", "--first", "2024-02-30--00"],
        ["query", "cell_communities", "--set", "iterations=many"],
        ["query", "cell_communities", "--set", "colour=red"],
    ],
)
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit):
        main([*words, "--raw", "r"])
