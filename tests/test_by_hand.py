"""Test every report, assurance and operations query against hand-computed results on small inputs with ties and nulls.

By default, a row belongs to subscriber `ann`, a flow has 100 + 10 bytes and tag `0`, and a quota record uses 7 bytes.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from meterline.catalog import discover_queries
from tests.comparison import assert_same_rows, collect_sorted
from tests.made_up import at, control_row, flow, label, record, write_raw

DAY = "2024-01-31"
NEXT_DAY = "2024-02-01"
THIRD_DAY = "2024-02-02"
NULL_VOLUMES = {"vol_inc": None, "vol_out": None}


def time(hour: float, second: int = 0) -> datetime:
    return at(hour, second).replace(tzinfo=None)


def result(
    run_id: str,
    node_id: str | None,
    status: str,
    hour: int | None,
    seconds: float = 1.0,
    rows: int | None = None,
):
    return {
        "invocation_id": run_id,
        "node": {"unique_id": node_id},
        "status": status,
        "execution_time": seconds,
        "adapter_response": rows and {"rows_affected": rows},
        "completed_at": None if hour is None else at(hour),
    }


def app(
    app_id: str,
    start_hour: float,
    end_hour: float | None,
    minutes: float = 1.0,
    cores: int | None = None,
) -> dict:
    return {
        "app_id": app_id,
        "app_user": "etl",
        "application_type": "BATCH",
        "started_time": str(time(start_hour)),
        "finished_time": (
            "1970-01-01 00:00:00" if end_hour is None else str(time(end_hour))
        ),
        "elapsed_time": minutes,
        "vcore_seconds": cores,
    }


REPORT_CASES = {
    "top_applications_by_province": (
        {
            "north": [flow(at(1), application=name) for name in ("b", "a", None)]
            + [flow(at(1), **NULL_VOLUMES)],
            "records": [record(at(1), provinsi=None)],
        },
        [
            (DAY, None, 1, "a", 110, 1),
            (DAY, None, 2, "b", 110, 1),
            (DAY, None, 3, "Chirp", 0, 1),
        ],
    ),
    "area_usage_subtotals": (
        {
            "north": [flow(at(1))],
            "records": [record(at(1)), record(at(1), kecamatan=None, quota_usage=None)],
        },
        [
            (DAY, "district", "Coast", "Bay", "Pier", 110, 7, 1),
            (DAY, "district", "Coast", "Bay", None, 110, 0, 1),
            (DAY, "regency", "Coast", "Bay", None, 220, 7, 1),
            (DAY, "province", "Coast", None, None, 220, 7, 1),
            (DAY, "nation", None, None, None, 220, 7, 1),
        ],
    ),
    "package_category_mix": (
        {
            "north": [
                flow(at(1)),
                flow(at(1), application_category=None, vol_inc=320),
                flow(at(1), "bob", **NULL_VOLUMES),
            ],
            "records": [
                record(at(1), quota_status="EXHAUSTED"),
                record(at(1), "bob", quota_name=None),
            ],
        },
        [
            ("Weekly", "chat", 110, 1, 110, 0.25),
            ("Weekly", None, 330, 1, 330, 0.75),
            (None, "chat", 0, 1, 0, None),
        ],
    ),
    "radio_traffic_by_hour": (
        {
            "north": [
                flow(at(1), rat=rat) for rat in ("4G", "4G", "4g", " 4G", None, "5G")
            ]
            + [flow(at(2), **NULL_VOLUMES)]
        },
        [
            ("north", label(1), 0, 0, 220, 110, 220, 0.2),
            ("north", label(2), 0, 0, 0, 0, 0, None),
        ],
    ),
    "cell_busy_hour": (
        {
            "north": [
                flow(at(9), vol_inc=210),
                flow(at(3)),
                flow(at(3), None),
                flow(at(5), location="", vol_inc=999),
            ]
        },
        [("cell-1", DAY, 3, 220, 1, 440)],
    ),
    "application_daily_trend": (
        {
            "north": [
                flow(at(1), **NULL_VOLUMES),
                flow(at(25), None),
                flow(at(49), vol_inc=45),
                flow(at(97)),
            ]
        },
        [
            ("Chirp", DAY, 0, 1, None, None),
            ("Chirp", NEXT_DAY, 110, 0, 0, None),
            ("Chirp", THIRD_DAY, 55, 1, 110, -0.5),
            ("Chirp", "2024-02-04", 110, 1, None, None),
        ],
    ),
    "traffic_anomalies": (
        {
            "north": [
                flow(at(hour, second))
                for hour, count in ((1, 11), (26, 10))
                for second in range(count)
            ],
            "south": [flow(at(50), application_category=None)],
        },
        [
            ("north", "chat", label(1), 11, 5.5, "surge"),
            ("north", "chat", label(25), 0, 5.5, "drop"),
        ],
    ),
    "frequent_application_sets": (
        {
            "north": [
                flow(at(hour), application=name)
                for hour in (1, 2, 25)
                for name in ("b", "a", "", None)
            ],
            "south": [
                flow(at(1), msisdn, application="c") for msisdn in ("bob", "", None)
            ]
            + [flow(at(1), "cy")],
        },
        [(("a",), 1, 2, 0.5), (("b",), 1, 2, 0.5), (("a", "b"), 2, 2, 0.5)],
    ),
    "subscriber_daily_usage": (
        {
            "north": [
                flow(at(1), application="b"),
                flow(at(2), application="a"),
                flow(at(2), application=None),
            ],
            "south": [
                flow(at(1), "bob", application=None, **NULL_VOLUMES),
                flow(at(1), ""),
            ],
        },
        [("ann", DAY, 3, 300, 30, 2, 2, "a"), ("bob", DAY, 1, 0, 0, 1, 0, None)],
    ),
    "subscriber_sessions": (
        {
            "north": [
                flow(at(23.75)),
                flow(at(24.75, 1), **NULL_VOLUMES),
                flow(at(24.5), timestamp_text=None),
            ],
            "south": [flow(at(24.25), application=None, location="")],
        },
        [
            ("ann", 1, time(23.75), time(24.25), 2, 220, 1, 2),
            ("ann", 2, time(24.75, 1), time(24.75, 1), 1, 0, 1, 1),
        ],
    ),
    "quota_status_periods": (
        {
            "records": [
                record(
                    at(hour),
                    quota_status=status,
                    reserved_2=None if hour == 30 else "0",
                )
                for hour, status in (
                    (1, "ACTIVE"),
                    (1, "LOW"),
                    (2, None),
                    (30, "LOW"),
                    (31, "ACTIVE"),
                )
            ]
        },
        [
            ("ann", "0", time(1), time(31), "LOW", 2),
            ("ann", "0", time(31), None, "ACTIVE", 1),
        ],
    ),
    "usage_concentration": (
        {
            "north": [
                flow(at(1)),
                flow(at(1), "bob"),
                flow(at(1), "cy", **NULL_VOLUMES),
                flow(at(1), None),
            ]
        },
        [
            (1, 1, 110, 110, 110, 0.5),
            (34, 1, 110, 110, 110, 1.0),
            (67, 1, 0, 0, 0, 1.0),
        ],
    ),
    "retention_cohorts": (
        {
            "north": [
                flow(at(1)),
                flow(at(1), "bob"),
                flow(at(49)),
                flow(at(49), "cy"),
                flow(at(99), None),
            ]
        },
        [
            (DAY, 0, 2, 2, 1.0),
            (DAY, 1, 2, 0, 0.0),
            (DAY, 2, 2, 1, 0.5),
            (THIRD_DAY, 0, 1, 1, 1.0),
        ],
    ),
    "rolling_active_subscribers": (
        {
            "north": [
                flow(at(0)),
                flow(at(23), "bob"),
                flow(at(24), "bob"),
                flow(at(30), application_category=None),
            ]
        },
        [
            *(("chat", label(hour), int(hour == 0), 1) for hour in range(23)),
            ("chat", label(23), 1, 2),
            ("chat", label(24), 1, 1),
        ],
    ),
    "subscriber_panel_sample": (
        # The SHA-256 digest of "b" begins with 3e, and that of "a" with ca.
        {
            "north": [flow(at(1), "b")] * 2,
            "records": [
                record(at(1), "a", provinsi=name)
                for name in ("Hills", "Coast", None, None)
            ]
            + [record(at(1), "b"), record(at(1), "c", provinsi="Hills")],
        },
        [("b", "Coast", 2, 2.0, 2), ("c", "Hills", 1, 1.0, 0)],
    ),
    "shared_address_groups": (
        {
            "north": [
                flow(at(1)),
                flow(at(1), "bob"),
                flow(at(25), "bob"),
                flow(at(25), "cy"),
                flow(at(49), "di"),
            ],
            "south": [
                flow(at(1), msisdn, client_ip=address)
                for msisdn in ("di", "ed")
                for address in ("", None)
            ],
        },
        [
            ("ann", "ann", 3),
            ("bob", "ann", 3),
            ("cy", "ann", 3),
            ("di", "di", 1),
            ("ed", "ed", 1),
        ],
    ),
    "subscriber_home_and_work": (
        {
            "north": [
                flow(at(7), location="b"),
                flow(at(7.5), location="b"),
                flow(at(18), location="a"),
            ],
            "south": [flow(at(8), "bob")],
        },
        [("ann", "a", 1, None, 0), ("bob", None, 0, "cell-1", 1)],
    ),
    "cell_moves": (
        {
            "north": [
                flow(at(hour), location=cell)
                for hour, cell in ((1, "c"), (1, "a"), (2, None), (30, "c"), (31, "c"))
            ]
        },
        [("a", "c", 1, 1, 29 * 3600.0)],
    ),
}

ASSURANCE_CASES = {
    "unmatched_flow_reasons": (
        {
            "north": [
                flow(at(1), monitoring_key_tag="x,0"),
                flow(at(1), None, timestamp_text=None),
                flow(at(1), timestamp_text=None, monitoring_key_tag=None),
                flow(at(1), "bob", monitoring_key_tag=None),
                flow(at(1), "bob"),
                flow(at(1), monitoring_key_tag="x"),
                flow(at(2, 1), **NULL_VOLUMES),
            ],
            "records": [record(at(1), reserved_2=None)],
        },
        [
            *(
                ("north", DAY, reason, 1, 110)
                for reason in ("matched", "no_subscriber", "bad_time", "no_tag")
            ),
            *(
                ("north", DAY, reason, 1, 110)
                for reason in ("unknown_subscriber", "unknown_tag")
            ),
            ("north", DAY, "out_of_window", 1, 0),
        ],
    ),
    "unmatched_quota_records": (
        {
            "south": [flow(at(1)), flow(at(3), None)],
            "records": [
                record(at(2)),
                record(at(3)),
                record(at(3), reserved_2=None),
                record(at(3), None),
            ],
        },
        [
            (
                msisdn,
                f"{DAY} 03:00:00",
                "Coast",
                "Bay",
                "Pier",
                "Weekly",
                "ACTIVE",
                "0",
                "cell-1",
                7,
                DAY,
                label(3),
                is_known,
            )
            for msisdn, is_known in (("ann", True), (None, False))
        ],
    ),
    "union_skipped_hours": (
        {
            "south": [flow(at(1), vol_out=None), flow(at(2))],
            "records": [record(at(1))],
            "control": [
                control_row(target, label(1))
                for target in ("joined_north", "usage_union")
            ]
            + [control_row("joined_south", None)],
        },
        [("south", label(0), 0, 0, 0), ("south", label(1), 1, 1, 100)],
    ),
    "fanout_by_hour": (
        {
            "north": [flow(at(1)), flow(at(1), None), flow(at(9))],
            "records": [record(at(1)), record(at(2))],
        },
        [
            ("north", label(1), 2, 1, 2, 1, 110, 220, 2.0),
            ("north", label(9), 1, 0, 0, 0, 0, 0, None),
        ],
    ),
    "daily_date_spill": (
        {
            "north": [flow(at(23.5), vol_inc=None)],
            "records": [record(at(24)), record(at(23), event_date=None)],
        },
        [(DAY, NEXT_DAY, 1, 10, 0.5), (DAY, None, 1, 10, 0.5)],
    ),
    "nearest_record_attribution": (
        {
            "north": [
                flow(at(2), monitoring_key_tag="0,a,b"),
                flow(at(2), None, **NULL_VOLUMES),
            ],
            "records": [
                record(at(2, offset), reserved_2=key, quota_name=name)
                for offset, key, name in (
                    (9, "0", "A"),
                    (-9, "b", "A"),
                    (-9, "a", None),
                    (-9, "a", "Z"),
                    (-10, "0", "A"),
                )
            ],
        },
        [("ann", DAY, "a", "Z", 1, 100, 10), (None, DAY, None, None, 1, 0, 0)],
    ),
    "usage_reconciliation": (
        {
            "north": [flow(at(1), vol_out=5, monitoring_key_tag="0,a,")],
            "records": [
                record(at(1), reserved_2=key, quota_usage=usage)
                for key, usage in ((None, 100), ("a", 99), ("b", None))
            ],
        },
        [
            ("ann", "0", DAY, 105, 100, 5, "agree"),
            ("ann", "a", DAY, 105, 99, 6, "differ"),
            ("ann", "", DAY, 105, 0, 105, "flows_only"),
            ("ann", "b", DAY, 0, 0, 0, "quota_only"),
        ],
    ),
    "monitoring_key_coverage": (
        {
            "north": [
                flow(at(1), monitoring_key_tag="0,free"),
                flow(at(1), "bob"),
                flow(at(1), None),
            ],
            "records": [
                record(at(1), reserved_2=None, quota_usage=55),
                record(at(1), reserved_2="idle"),
            ],
        },
        [
            ("0", 2, 1, 220, 110, 55, 0.25),
            ("free", 1, 1, 110, 110, 0, 0.0),
            ("idle", 0, 0, 0, 0, 7, None),
        ],
    ),
    "usage_after_exhaustion": (
        {
            "north": [
                flow(at(1)),
                flow(at(1, 1)),
                flow(at(60), **NULL_VOLUMES),
                flow(at(60, 1)),
            ],
            "records": [
                record(at(1), quota_status=status) for status in ("EXHAUSTED", "LOW")
            ]
            + [record(at(60), quota_status=None)],
        },
        [("ann", "0", 2, 110, time(1, 1), time(60))],
    ),
}

OPERATIONS_CASES = {
    "load_lineage": (
        {
            "control": [
                control_row("a", label(1), "r.n"),
                control_row("b", None, "r.n"),
            ]
            * 2
            + [control_row("a", None), control_row("a", label(2), None)],
            "results": [
                result("r", "n", status, hour)
                for status, hour in (("error", 2), ("pass", 2), ("warn", None))
            ]
            + [result("r", "m", "skipped", None), result("r", None, "pass", 1)],
        },
        [
            ("r.n", 2, 3, "b", label(1), "pass", "both"),
            ("manual", 1, 0, "a", None, None, "control_only"),
            ("r.m", 0, 1, None, None, "skipped", "result_only"),
        ],
    ),
    "partition_lineage": (
        {
            "north": [flow(at(1)), flow(at(2))],
            "records": [record(at(1))],
            "control": [
                control_row("joined_north", label(1), job_id)
                for job_id in ("a.n", "b.n", None)
            ],
            "results": [
                result("b", "n", "pass", hour, seconds)
                for hour, seconds in ((3, 1.0), (3, 2.0), (None, 9.0))
            ],
        },
        [
            ("north", label(1), 1, "b.n", "pass", 2.0),
            ("north", label(2), 1, None, None, None),
        ],
    ),
    "watermark_history_faults": (
        {
            "control": [control_row("a", label(hour)) for hour in (0, 0, 0, 2, 6)]
            + [
                control_row("a", "junk"),
                control_row("b", label(9)),
                control_row("c", None),
            ]
        },
        [
            ("a", 6, 1, 1, 4, 3, label(6), 3),
            ("b", 1, 0, 0, 0, 0, label(9), 0),
            ("c", 1, 1, 0, 0, 0, None, None),
        ],
    ),
    "load_backlog": (
        {
            "north": [
                flow(at(1)),
                flow(at(2)),
                flow(at(2)),
                flow(at(5), **NULL_VOLUMES),
                flow(at(6), event_date_hour="3"),
            ],
            "control": [
                control_row("joined_north", label(1)),
                control_row("joined_south", None),
            ],
        },
        [("north", label(2), label(5), 4, 3, 220), ("south", label(0), None, 0, 0, 0)],
    ),
    "run_health_by_node": (
        {
            "results": [
                result("z", "n", "error", None, 1.0),
                result("a", "n", "fail", 1, 2.0, rows=5),
                result("b", "n", "pass", 1, 4.0),
                result("c", "n", "error", 1, 8.0),
                result("d", "n", "skipped", 2, 99.0),
                result("e", None, "error", 3),
            ]
        },
        [("n", 4, 3, 2, 3.0, 8.0, 5)],
    ),
    "cluster_usage_job": (
        {
            "apps": [
                app("a", 1, None, 5.0, 9),
                app("a", 1, 2, 5.0),
                app("a", 1, 2, 5.0, 3),
                app("b", 1, None),
            ]
        },
        [(DAY, "etl", "BATCH", 2, 1, 6.0, 0, 3)],
    ),
    "cluster_hourly_load": (
        {
            "apps": [
                app("a", 0.5, 1.5),
                app("a", 0.5, 1.5, cores=100),
                app("b", 1.5, 2),
                app("c", 1, None, cores=9),
            ]
        },
        [(label(0), 1, 1, 50.0), (label(1), 2, 1, 50.0)],
    ),
}

CASES = REPORT_CASES | ASSURANCE_CASES | OPERATIONS_CASES


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_same_rows(
        collect_sorted(discover_queries()[name](spark, write_raw(tmp_path, **tables))),
        expected,
    )
