"""Test that sketch estimates stay within their documented error bounds of the exact values."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from meterline.reports import sketches
from tests.comparison import collect_sorted, sql_rows
from tests.made_up import at, flow, record, write_raw
from tests.sessions import get_executed_plan


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write a dataset with more subscribers than any of the sketches can represent exactly."""
    subscriber_ids = range(90_000)
    flows = [
        flow(at(n % 48), "gateway" if n % 150 == 0 else f"s{n}", vol_inc=n * n % 99_991)
        for n in subscriber_ids
    ]
    records = [
        record(at(0), f"s{n % 70_000}", quota_name="Daily" if n < 45_000 else "Weekly")
        for n in subscriber_ids
    ]
    return write_raw(tmp_path_factory.mktemp("crowd"), flows, flows[:100], records)


@pytest.fixture(params=["generated", "awkward", "crowd"])
def raw(request, data):
    return (
        str(data / "sf0.01")
        if request.param == "generated"
        else request.getfixturevalue(request.param)
    )


def test_application_reach(spark, raw):
    exact = sql_rows(
        raw,
        """SELECT application, coalesce(day, 'all'), count(*), count(DISTINCT msisdn)
        FROM raw_flows WHERE application IS NOT NULL AND msisdn <> ''
        GROUP BY GROUPING SETS ((application, day), (application))""",
    )
    for actual, expected in zip(
        collect_sorted(sketches.approx_application_reach(spark, raw)),
        sorted(exact),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_volume_quantiles(spark, raw):
    volumes_sql = "SELECT application_category, rat, list(vol_inc) FROM flows WHERE vol_inc IS NOT NULL GROUP BY ALL"
    exact = {
        (category, rat): sorted(volumes)
        for category, rat, volumes in sql_rows(raw, volumes_sql)
    }
    for category, rat, flow_count, *estimates in collect_sorted(
        sketches.approx_volume_quantiles(spark, raw)
    ):
        volumes = exact.pop((category, rat))
        assert flow_count == len(volumes) and estimates == sorted(estimates)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(volumes, value) + 1
            max_rank = bisect_right(volumes, value)
            tolerance = 0.002 * flow_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * flow_count
                <= max_rank + tolerance
            )
    assert not exact


def test_heavy_hitters(spark, raw):
    exact = sql_rows(
        raw,
        """SELECT region, name, value, count(*), any_value(n)
        FROM (
            UNPIVOT (SELECT *, msisdn AS tokenized_msisdn, count(*) OVER (PARTITION BY region) AS n FROM raw_flows)
            ON tokenized_msisdn, client_ip, location, application
        )
        GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted(sketches.approx_heavy_hitters(spark, raw))
    }
    for *key, row_count, region_total in exact:
        if tuple(key) in estimates:
            assert row_count >= 0.004 * region_total
            assert estimates.pop(tuple(key)) == (
                pytest.approx(row_count, abs=0.001 * region_total),
                region_total,
            )
        else:
            assert row_count < 0.005 * region_total
    assert not estimates


def test_audience_overlap(spark, raw):
    audiences_sql = "SELECT quota_name, list(msisdn) FROM records WHERE quota_name IS NOT NULL AND msisdn <> '' GROUP BY ALL"
    audiences = {
        package: set(subscribers)
        for package, subscribers in sql_rows(raw, audiences_sql)
    }
    result = collect_sorted(sketches.approx_audience_overlap(spark, raw))
    assert [row[:2] for row in result] == list(combinations(sorted(audiences), 2))
    for left, right, approx_union, approx_intersection in result:
        union = len(audiences[left] | audiences[right])
        intersection = len(audiences[left] & audiences[right])
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, intersection), abs=max(0.04 * union, 2)
        )
        assert 0 <= approx_intersection <= approx_union


def test_heavy_hitter_sketches_are_merged_in_two_stages(spark, awkward):
    plan = get_executed_plan(sketches.approx_heavy_hitters(spark, awkward))
    assert re.findall(r"Exchange hashpartitioning\(region#\d+, ([a-z]*)", plan) == [
        "",
        "merger",
    ]


def test_audience_pairs_are_exploded_after_block_shuffle(spark, tmp_path):
    records = [
        record(at(0), f"s{subscriber_id}", quota_name=f"p{n:02}")
        for n in range(70)
        for subscriber_id in (n, n + 1)
    ]
    overlap_df = sketches.approx_audience_overlap(
        spark, write_raw(tmp_path, records=records)
    )
    pairs = combinations(range(70), 2)
    assert collect_sorted(overlap_df) == [
        (f"p{a:02}", f"p{b:02}", 4 - (b == a + 1), int(b == a + 1)) for a, b in pairs
    ]
    assert re.findall("inline|Exchange", get_executed_plan(overlap_df))[:3] == [
        "inline",
        "inline",
        "Exchange",
    ]
