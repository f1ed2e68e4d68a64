from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from meterline.functions.clock import (
    compact_second,
    hour_label,
    label_hour,
    spaced_second,
)
from meterline.functions.hours import HourRange, parse_hour_label, is_label, shift
from meterline.sources.schemas import TEXT, schema
from meterline.sources.tables import create_local_df

# Leap days, both sides of the Unix epoch, New York's DST gap and overlap, and calendar boundaries.
TIMES = [
    datetime(*parts, tzinfo=timezone.utc)
    for parts in (
        (2024, 2, 29, 23, 59, 59),
        (2000, 2, 29, 0, 0, 0),
        (1970, 1, 1, 0, 0, 0),
        (1969, 12, 31, 23, 59, 59),
        (2024, 3, 10, 2, 30, 0),
        (2024, 11, 3, 1, 30, 0),
        (1582, 10, 10, 12, 0, 0),
        (9999, 12, 31, 23, 0, 0),
    )
]
TIME_FORMATS = [
    (compact_second, "%Y%m%d%H%M%S", 1),
    (spaced_second, "%Y-%m-%d %H:%M:%S", 1),
    (label_hour, "%Y-%m-%d--%H", 3600),
]


def parse_texts(spark, parse, texts):
    df = create_local_df(spark, [(text,) for text in texts], schema(text=TEXT))
    return [value for (value,) in df.select(parse("text")).collect()]


@pytest.mark.parametrize(("parse", "form", "unit"), TIME_FORMATS)
def test_valid_timestamps_parse_as_utc_regardless_of_session_time_zone(
    large, parse, form, unit
):
    assert parse_texts(large, parse, [time.strftime(form) for time in TIMES]) == [
        time.timestamp() // unit for time in TIMES
    ]


@pytest.mark.parametrize(("parse", "form", "unit"), TIME_FORMATS)
def test_malformed_and_out_of_range_timestamps_parse_to_null(spark, parse, form, unit):
    # Deliberately corrupt a valid timestamp to build the invalid inputs.
    valid = datetime(2023, 2, 28, 17, 45, 56).strftime(form)
    replacements = [
        ("28", "29"),
        ("28", "00"),
        ("17", "24"),
        ("17", "7"),
        ("17", " 7"),
        ("17", "١٧"),
        ("2023", "0000"),
    ]
    invalid = [
        "",
        f"{valid}\n",
        f" {valid}",
        f"{valid}0",
        f"+{valid[1:]}",
        *(valid.replace(old, new) for old, new in replacements),
    ]
    assert set(parse_texts(spark, parse, [None, *invalid])) == {None}
    assert not any(map(is_label, invalid))


def test_hour_labels_are_consistent_between_spark_and_python(large):
    labels = [f"{time:%Y-%m-%d--%H}" for time in TIMES]
    assert parse_texts(large, label_hour, labels) == [
        parse_hour_label(label) for label in labels
    ]
    assert (
        parse_texts(large, lambda column: hour_label(label_hour(column)), labels)
        == labels
    )
    assert (
        large.range(1).select(hour_label(F.lit(None).cast("long"))).first()[0] is None
    )


@pytest.mark.parametrize(
    ("last", "following"),
    [
        ("2024-01-31--23", "2024-02-01--00"),
        ("2024-02-28--23", "2024-02-29--00"),
        ("2024-12-31--23", "2025-01-01--00"),
        ("2024-11-03--01", "2024-11-03--02"),
    ],
)
def test_hours_roll_over(last, following):
    assert (shift(last, 1), shift(following, -1)) == (following, last)


def test_hour_ranges():
    assert HourRange.single("2024-02-01--00").widened(1) == HourRange(
        "2024-01-31--23", "2024-02-01--01"
    )
    assert not HourRange("2024-02-01--01", "2024-02-01--00")
    with pytest.raises(ValueError):
        HourRange("2024-02-01", "2024-02-02--00")
