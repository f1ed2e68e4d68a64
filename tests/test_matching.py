from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from meterline.operators.marts import roll_up_daily
from meterline.operators.matching import match_all_flows
from meterline.operators.shards import Shards
from meterline.sources.raw import Sources
from tests.comparison import collect_sorted
from tests.made_up import at, flow, label, record, write_raw
from tests.sessions import get_executed_plan, plans_run


@pytest.fixture
def matches(spark, tmp_path):
    return lambda north_flows, records: match_all_flows(
        Sources(spark, write_raw(tmp_path, north_flows, records=records))
    )


def test_match_window_bounds_are_inclusive(matches):
    flows = [
        flow(at(12, offset), client_port=offset)
        for offset in (-3601, -3600, 0, 3600, 3601)
    ]
    assert collect_sorted(matches(flows, [record(at(12))]), "client_port") == [
        (-3600,),
        (0,),
        (3600,),
    ]


def test_matches_hour_labels_at_most_one_hour_apart(matches):
    records = [
        record(at(12), quota_usage=hour, event_date_hour=label(hour))
        for hour in range(10, 15)
    ]
    assert collect_sorted(matches([flow(at(12))], records), "quota_usage") == [
        (11,),
        (12,),
        (13,),
    ]


def test_each_distinct_tag_matches_once_without_trimming(matches):
    flows = [
        flow(at(1), monitoring_key_tag=tags) for tags in ("a,,b,a,", "", " a", None)
    ]
    matched_df = matches(
        flows, [record(at(1), reserved_2=key) for key in ("a", "b", "")]
    )
    assert collect_sorted(
        matched_df, "monitoring_key_tag", "monitoring_key_tag_exploded"
    ) == [
        ("", ""),
        ("a,,b,a,", ""),
        ("a,,b,a,", "a"),
        ("a,,b,a,", "b"),
    ]


def test_deduplicates_rows_and_treats_null_key_as_default(matches):
    matched_df = matches(
        [flow(at(1))] * 3,
        [record(at(1), reserved_2=None), record(at(1), reserved_2="0")],
    )
    assert collect_sorted(matched_df, "reserved_2") == [("0",)]


def test_empty_msisdn_matches_but_null_does_not(matches):
    matched_df = matches(
        [flow(at(1), ""), flow(at(1), None)], [record(at(1), ""), record(at(1), None)]
    )
    assert collect_sorted(matched_df, "msisdn") == [("",)]


def test_match_takes_date_from_record_and_hour_from_flow(matches):
    matched_df = matches([flow(at(23, 3000))], [record(at(24, 600))])
    assert collect_sorted(matched_df, "event_date", "event_date_hour") == [
        ("2024-02-01", "2024-01-31--23")
    ]


def test_daily_rollup_counts_flow_once_per_matched_record(matches):
    matched_df = matches(
        [flow(at(1), vol_inc=100, vol_out=None)], [record(at(1)), record(at(1, 60))]
    )
    assert collect_sorted(
        roll_up_daily(matched_df), "vol_inc", "vol_out", "quota_usage"
    ) == [(200, None, 14)]


def test_join_shuffles_each_side_once_without_sorting(spark, data):
    plan = get_executed_plan(match_all_flows(Sources(spark, str(data / "sf0.001"))))
    assert plan.count(" Exchange ") == 2
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_wide_records_fall_back_to_sort_merge_join_with_same_matches(
    matches, monkeypatch
):
    monkeypatch.setattr("meterline.operators.shards.HASH_TABLE_BYTES", 100_000)
    for quota_name, strategy in (
        ("narrow", "ShuffledHashJoin"),
        ("wide" * 5000, "SortMergeJoin"),
    ):
        matched_df = matches(
            [flow(at(1))],
            [record(at(1, second), quota_name=quota_name) for second in range(20)],
        )
        assert strategy in get_executed_plan(matched_df) and matched_df.count() == 20


def test_skewed_subscribers_use_spillable_sort_merge_join(spark, large, awkward):
    matched_df = match_all_flows(Sources(large, awkward))
    assert "SortMergeJoin" in get_executed_plan(matched_df) and collect_sorted(
        matched_df
    ) == collect_sorted(match_all_flows(Sources(spark, awkward)))


HOT_FLOWS = {
    "subscriber": lambda i: flow(at(5, i), "gateway"),
    "hour": lambda i: flow(at(5), f"visitor{i}"),
    "copies": lambda i: flow(at(5), "gateway"),
}


@pytest.mark.parametrize("hot", HOT_FLOWS)
def test_shards_stay_balanced_under_skew(large, tmp_path, hot):
    uniform_flows = [flow(at(i % 24), f"s{i}") for i in range(2000)]
    records = [record(at(5, i), "meter") for i in range(1000)]
    sources = Sources(
        large,
        write_raw(
            tmp_path,
            [*uniform_flows, *map(HOT_FLOWS[hot], range(1000))],
            records=records,
        ),
    )
    shards = Shards.measure(sources.flows(), sources.records(), reach_hours=1)
    flows_df = shards.place_flows(sources.flows())
    records_df = shards.place_records(sources.records())

    combined_df = flows_df.select("shard").union(records_df.select("shard"))
    sizes = [size for _, size in combined_df.groupBy("shard").count().collect()]
    assert max(sizes) < sum(sizes) / 8
    assert (
        flows_df.groupBy("shard")
        .agg(F.count_distinct("hour").alias("hours"))
        .agg(F.max("hours"))
        .first()[0]
        <= 8
    )


def test_shards_are_bounded_by_bytes_as_well_as_rows(spark):
    df = spark.range(1000).selectExpr(
        "string(id) AS msisdn", f"'{label(1)}' AS event_date_hour"
    )
    wide_df = df.withColumn("quota_name", F.rpad("msisdn", 2**19, "wide" * 256))
    assert [
        Shards.measure(df, records_df, reach_hours=1).count
        for records_df in (df, wide_df)
    ] == [2, 6]


def test_busy_hour_without_hot_subscriber_skips_per_subscriber_count(large):
    df = large.range(1000).selectExpr(
        "string(id) AS msisdn", f"'{label(1)}' AS event_date_hour"
    )
    with plans_run(large) as plans:
        shards = Shards.measure(df, df, reach_hours=1)
    assert not shards.flow_lanes.counts and "hashpartitioning(msisdn" not in "".join(
        plans
    )


def test_subscribers_sharing_hash_bucket_are_salted_by_own_peak_hour(
    large, monkeypatch
):
    monkeypatch.setattr("meterline.operators.shards._SUBSCRIBER_BUCKETS", 1)
    counts = {
        ("gateway", 1): 50,
        ("gateway", 2): 30,
        ("steady", 1): 20,
        ("steady", 2): 20,
        (None, 1): 90,
    }
    input_rows = [
        (msisdn, label(hour))
        for (msisdn, hour), count in counts.items()
        for _ in range(count)
    ]
    df = large.createDataFrame(input_rows, "msisdn string, event_date_hour string")
    assert Shards.measure(df, df, reach_hours=1).flow_lanes.counts == {"gateway": 3}
