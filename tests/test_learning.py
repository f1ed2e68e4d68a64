"""Test the ML models on held-out days of generated data and on inputs with little or no training data."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from meterline.learning.categories import flow_category_classifier
from meterline.learning.forecast import hourly_traffic_forecast
from meterline.learning.recommendations import application_recommendations
from meterline.learning.risks import (
    quota_exhaustion_prediction,
    subscriber_inactivity_prediction,
)
from meterline.learning.segments import subscriber_segments
from tests.comparison import assert_same_rows, collect_sorted, sql_rows
from tests.made_up import at, flow, label, record, write_raw

HOURLY_TABLES = ("flowlog_north", "flowlog_south", "quota_records")


@pytest.fixture
def generated(data):
    return str(data / "sf0.01")


def hourly_rows(raw_dir):
    return [
        pq.read_table(Path(raw_dir) / f"{name}.parquet").to_pylist()
        for name in HOURLY_TABLES
    ]


def area_under_curve(outcomes, scores):
    positives = sum(outcomes)
    rank_sum = pd.Series(scores).rank()[list(outcomes)].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(outcomes) - positives)
    )


def applications_used(raw_dir, condition):
    usage_sql = f"SELECT msisdn, application FROM raw_flows WHERE msisdn <> '' AND application <> '' AND {condition}"
    apps_by_subscriber = defaultdict(set)
    for msisdn, application in sql_rows(raw_dir, usage_sql):
        apps_by_subscriber[msisdn].add(application)
    return apps_by_subscriber


@pytest.mark.parametrize("categories", ["generated", 300])
def test_segments_have_low_variance_and_assign_nearest_centroid(
    spark, request, tmp_path, categories
):
    if categories == "generated":
        raw_dir = request.getfixturevalue("generated")
    else:
        # One subscriber makes 294 categories frequent; the other subscribers differ in the six rarest.
        usage = [("all", i) for i in range(6, 300) for _ in range(101)]
        usage += [
            (f"s{i}", category)
            for i in range(150)
            for category in [i % 6] * 4 + [6 + i]
        ]
        flows = [
            flow(at(0, second), msisdn, application_category=f"c{category}")
            for second, (msisdn, category) in enumerate(usage)
        ]
        raw_dir = write_raw(tmp_path, flows)
    counts_sql = "SELECT msisdn, application_category, count(*) FROM flows WHERE msisdn <> '' GROUP BY ALL"
    counts = (
        pd.DataFrame(sql_rows(raw_dir, counts_sql))
        .dropna()
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    result = pd.DataFrame(
        collect_sorted(subscriber_segments(spark, raw_dir))
    ).set_index(0)
    assert result[1].to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments = result[2][counts.index].to_numpy()
    centroids = profiles.groupby(segments).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (
        distances[range(len(segments)), segments].sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95


@pytest.mark.parametrize("mixes", [1, 4, 6])
def test_few_distinct_profiles_get_separate_segments_even_if_similar(
    spark, tmp_path, mixes
):
    flows = [
        flow(
            at(0, second),
            f"s{chat_pct}-{scale}",
            application_category="chat" if second % 100 < chat_pct else "video",
        )
        for chat_pct in (100, 0, 1, 2, 3, 4)[:mixes]
        for scale in (1, 3)
        for second in range(100 * scale)
    ]
    result = collect_sorted(subscriber_segments(spark, write_raw(tmp_path, flows)))
    assert {segment for _, _, segment in result} == set(range(mixes))
    assert (
        len({(msisdn.split("-")[0], segment) for msisdn, _, segment in result}) == mixes
    )


def test_classifier_beats_majority_class_baseline(spark, generated):
    result = collect_sorted(
        flow_category_classifier(spark, generated),
        "application_category",
        "predicted_category",
    )
    labeled = [
        (actual, predicted) for actual, predicted in result if actual is not None
    ]
    majority_count = max(Counter(actual for actual, _ in labeled).values())
    assert sum(
        actual == predicted for actual, predicted in labeled
    ) >= majority_count + 0.45 * len(labeled)


def test_classifier_handles_high_cardinality_categories(spark, tmp_path):
    examples = [
        {"application_category": f"c{i}", "monitoring_key_tag": f"t{i}"}
        for i in range(1200)
    ]
    raw_dir = write_raw(
        tmp_path,
        [flow(at(hour), **columns) for columns in examples for hour in (0, 150)],
    )
    result = collect_sorted(
        flow_category_classifier(spark, raw_dir),
        "application_category",
        "predicted_category",
    )
    assert sum(actual == predicted for actual, predicted in result) == 1200


def test_classifier_assigns_known_category_to_every_non_training_flow(large, awkward):
    training_filter = (
        "application_category IS NOT NULL AND event_date_hour < '2024-02-06--00'"
    )
    columns = "region, msisdn, timestamp_text, client_port, event_date_hour, application_category"
    result = collect_sorted(flow_category_classifier(large, awkward))
    non_training_rows = sql_rows(
        awkward, f"SELECT {columns} FROM flows WHERE NOT ({training_filter})"
    )
    categories = sql_rows(
        awkward, f"SELECT application_category FROM flows WHERE {training_filter}"
    )
    assert_same_rows([row[:-1] for row in result], non_training_rows)
    assert {row[-1:] for row in result} <= set(categories)


@pytest.mark.parametrize("taught", [None, "chat"])
def test_classifier_handles_zero_or_one_training_example(spark, tmp_path, taught):
    null_features = dict.fromkeys(
        ["vol_inc", "vol_out", "rat", "client_port", "monitoring_key_tag"]
    )
    raw_dir = write_raw(
        tmp_path,
        [flow(at(0), application_category=taught), flow(at(150), **null_features)],
    )
    assert set(
        collect_sorted(flow_category_classifier(spark, raw_dir), "predicted_category")
    ) == {(taught,)}


RISK_MODEL_CASES = [
    (
        quota_exhaustion_prediction,
        """SELECT msisdn, reserved_2, count(*) FILTER (label_ts >= '2024-02-05' AND quota_status = 'EXHAUSTED') > 0
        FROM records WHERE msisdn <> '' GROUP BY msisdn, reserved_2 HAVING min(label_ts) < '2024-02-05'""",
        0.85,
    ),
    (
        subscriber_inactivity_prediction,
        """SELECT msisdn, count(*) FILTER (label_ts < '2024-02-05') AS history, max(label_ts) < '2024-02-05'
        FROM flows WHERE msisdn <> '' GROUP BY msisdn HAVING history > 0""",
        0.73,
    ),
]


@pytest.mark.parametrize(
    ("predict", "outcomes", "least_area"),
    RISK_MODEL_CASES,
    ids=["exhaustion", "inactivity"],
)
def test_risk_models_meet_minimum_auc(
    spark, large, generated, awkward, predict, outcomes, least_area
):
    for session, raw_dir in ((large, awkward), (spark, generated)):
        result = collect_sorted(predict(session, raw_dir))
        assert_same_rows([row[:-1] for row in result], sql_rows(raw_dir, outcomes))
        assert all(0 <= row[-1] <= 1 for row in result)
    assert (
        area_under_curve([row[-2] for row in result], [row[-1] for row in result])
        >= least_area
    )


@pytest.mark.parametrize(
    "predict", [quota_exhaustion_prediction, subscriber_inactivity_prediction]
)
def test_risk_probability_defaults_to_half_with_insufficient_history(
    spark, tmp_path, predict
):
    raw_dir = write_raw(tmp_path, [flow(at(119))], records=[record(at(119))])
    assert collect_sorted(predict(spark, raw_dir), "probability") == [(0.5,)]


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (quota_exhaustion_prediction, "2024-02-05", "exhausted"),
        (subscriber_inactivity_prediction, "2024-02-05", "inactive"),
        (hourly_traffic_forecast, "2024-02-06", "flows"),
        (application_recommendations, "2024-02-05", "none"),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, generated, tmp_path, query, cutoff, outcome
):
    history = [
        [row for row in rows if row["event_date_hour"] < cutoff]
        for rows in hourly_rows(generated)
    ]
    raw_dirs = generated, write_raw(tmp_path, *history)
    assert_same_rows(
        *(collect_sorted(query(spark, raw_dir).drop(outcome)) for raw_dir in raw_dirs)
    )


def test_forecast_beats_previous_day_baseline(spark, data):
    raw_dir = str(data / "sf0.1")
    counts_sql = "SELECT region, application_category, event_date_hour, count(*) FROM flows GROUP BY ALL"
    actual = Counter({row[:3]: row[3] for row in sql_rows(raw_dir, counts_sql)})
    error = naive_error = 0
    for region, category, hour, flow_count, forecast in collect_sorted(
        hourly_traffic_forecast(spark, raw_dir)
    ):
        assert flow_count == actual[region, category, hour]
        error += abs(flow_count - forecast)
        naive_error += abs(
            flow_count - actual[region, category, hour.replace("02-06", "02-05")]
        )
    assert 0 < error <= 0.85 * naive_error


@pytest.mark.parametrize("days", [1, 3, 6])
def test_outliers_with_old_hour_labels_do_not_lower_forecast(spark, tmp_path, days):
    steady_flows = [
        flow(at(hour, second))
        for hour in range(24 * (6 - days), 168)
        for second in range(130)
    ]
    outliers = [flow(at(0), event_date_hour=label(-100 * i)) for i in (1, 2, 3)]
    result = collect_sorted(
        hourly_traffic_forecast(spark, write_raw(tmp_path, steady_flows + outliers)),
        "flows",
        "forecast",
    )
    assert result == [(130, pytest.approx(130))] * 24


def test_forecast_covers_every_series_and_hour(large, awkward):
    series_sql = """SELECT DISTINCT region, application_category FROM flows
        WHERE application_category IS NOT NULL AND label_ts < '2024-02-06'"""
    result = collect_sorted(hourly_traffic_forecast(large, awkward))
    expected = [
        (*key, f"2024-02-06--{hour:02}")
        for key in sql_rows(awkward, series_sql)
        for hour in range(24)
    ]
    assert [row[:3] for row in result] == sorted(expected)
    assert min(row[-1] for row in result) >= 0


def test_recommendations_beat_popularity_baseline(spark, data):
    raw_dir = str(data / "sf0.1")
    train_apps, test_apps = (
        applications_used(raw_dir, f"label_ts {op} '2024-02-05'") for op in ("<", ">=")
    )
    user_counts = Counter(
        application for used in train_apps.values() for application in used
    )
    ranked_apps = sorted(
        user_counts, key=lambda application: (-user_counts[application], application)
    )
    baseline = [
        (msisdn, name)
        for msisdn, used in train_apps.items()
        for name in [a for a in ranked_apps if a not in used][:5]
    ]
    result = collect_sorted(
        application_recommendations(spark, raw_dir), "msisdn", "application"
    )
    hits, baseline_hits = (
        sum(name in test_apps[msisdn] for msisdn, name in pairs)
        for pairs in (result, baseline)
    )
    assert hits >= 1.2 * baseline_hits


def test_recommends_up_to_five_unused_applications_per_subscriber(large, awkward):
    train_apps = applications_used(awkward, "label_ts < '2024-02-05'")
    recommendations = defaultdict(dict)
    for msisdn, rank, application in collect_sorted(
        application_recommendations(large, awkward)
    ):
        recommendations[msisdn][application] = rank
    assert set(recommendations) <= set(train_apps)
    for msisdn, used in train_apps.items():
        unused = set().union(*train_apps.values()) - used
        assert set(recommendations[msisdn]) <= unused
        assert list(recommendations[msisdn].values()) == list(
            range(1, min(len(unused), 5) + 1)
        )
