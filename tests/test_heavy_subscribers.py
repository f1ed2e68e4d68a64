"""Loads with subscribers too heavy for one lane: their rows meet only in shards, whose number follows the input."""

from __future__ import annotations

import re

import pytest

from meterline.operators.matching import match_all_flows
from meterline.plans.drills import hourly_restart_job
from meterline.sources.raw import Sources
from tests.comparison import assert_matches_reference_sql, collect_sorted
from tests.made_up import at, flow, record, write_raw
from tests.sessions import plans_run

# The hour at which drills stop, and its neighbours.
HOURS = (67, 68, 69)


@pytest.fixture(scope="module")
def heavy(tmp_path_factory):
    """A gateway with many flows and a meter with many records, each row twice."""
    north = [
        flow(at(hour, second), "gateway") for hour in HOURS for second in range(25)
    ]
    south = [flow(at(hour), "meter") for hour in HOURS]
    records = [
        record(at(hour, second), "meter") for hour in HOURS for second in range(25)
    ]
    records += [record(at(hour), "gateway") for hour in HOURS]
    return write_raw(
        tmp_path_factory.mktemp("heavy"), north * 2, south * 2, records * 2
    )


def assert_joins_only_within_shards(session, job, raw_location):
    with plans_run(session) as plans:
        result = job(session, raw_location)
    shuffles = re.findall(r"hashpartitioning\(.*", "".join(filter(None, plans)))
    assert shuffles and not [
        keys for keys in shuffles if "timestamp_text#" in keys or "time_text#" in keys
    ]
    assert assert_matches_reference_sql(job, result, raw_location) > 0


def test_a_mass_of_copies_counts_once_and_does_not_hide_a_row_with_the_same_hash(
    large, tmp_path
):
    # A hash skips nulls, so it cannot tell these two apart.
    copied, alike = (
        flow(at(1), "gateway", vol_inc=inc, vol_out=out)
        for inc, out in ((5, None), (None, 5))
    )
    raw = write_raw(
        tmp_path,
        [copied] * 50 + [alike, flow(at(1), "gateway")] * 2,
        records=[record(at(1), "gateway")],
    )
    assert collect_sorted(
        match_all_flows(Sources(large, raw)), "vol_inc", "vol_out"
    ) == [(None, 5), (5, None), (100, 10)]


def test_a_restart_holds_heavy_subscribers_only_in_shards(large, heavy):
    assert_joins_only_within_shards(large, hourly_restart_job, heavy)
