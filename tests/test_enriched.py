from __future__ import annotations

import re

import pytest

from meterline.reports.enriched import (
    area_usage_subtotals,
    package_category_mix,
    top_applications_by_province,
)
from tests.made_up import at, flow, record, write_raw
from tests.sessions import plans_run


@pytest.mark.parametrize(
    "report", [top_applications_by_province, area_usage_subtotals, package_category_mix]
)
def test_subscriber_count_shuffle_partitions_scale_with_flow_count(
    spark, tmp_path, monkeypatch, report
):
    monkeypatch.setattr("meterline.sizing.ROWS_PER_TASK", 2)
    flows, records = (
        [make_row(at(1), f"n{i}") for i in range(10)] for make_row in (flow, record)
    )
    with plans_run(spark) as plans:
        rows = report(spark, write_raw(tmp_path, flows, records=records)).collect()
    assert set(
        re.findall(r"hashpartitioning\([^)]*msisdn#[^)]*, (\d+)\)", "".join(plans))
    ) == {"5"}
    assert {(row.bytes, row.subscribers) for row in rows} == {(1100, 10)}
