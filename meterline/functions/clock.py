"""Column expressions for timestamp strings and hour labels.

Timestamps are represented as epoch seconds and labels as epoch hours (since 1970-01-01 UTC). Only dates and
integers are involved, so results do not depend on the session time zone or parser policy. A string is valid
if it matches its format exactly and denotes a real time; anything else parses to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Time formats used by partitions, flow logs and quota records, respectively.
HOUR_LABEL_FORMAT = "yyyy-MM-dd--HH"
COMPACT_TIMESTAMP_FORMAT = "yyyyMMddHHmmss"
SPACED_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Regex for each format field. The cast to date checks that the calendar date exists.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[01][0-9]",
    "dd": "[0-3][0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_FIELD_SECONDS = {"HH": SECONDS_PER_HOUR, "mm": 60, "ss": 1}


def label_hour(column: str = "event_date_hour") -> Column:
    """Parse a `yyyy-MM-dd--HH` label to epoch hours."""
    return _parse_epoch_units(column, HOUR_LABEL_FORMAT, unit=SECONDS_PER_HOUR)


def compact_second(column: str) -> Column:
    """Parse a `yyyyMMddHHmmss` string to epoch seconds."""
    return _parse_epoch_units(column, COMPACT_TIMESTAMP_FORMAT, unit=1)


def spaced_second(column: str) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string to epoch seconds."""
    return _parse_epoch_units(column, SPACED_TIMESTAMP_FORMAT, unit=1)


def hour_label(epoch_hour: Column) -> Column:
    """Format an epoch hour as a `yyyy-MM-dd--HH` label."""
    return F.concat(
        format_epoch_day(period_index(epoch_hour, 24)),
        F.lit("--"),
        F.lpad(F.pmod(epoch_hour, F.lit(24)).cast("string"), 2, "0"),
    )


def format_epoch_day(epoch_day: Column) -> Column:
    """Format an epoch day as `yyyy-MM-dd`."""
    return F.date_from_unix_date(epoch_day.cast("int")).cast("string")


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def extract_label_date(column: str = "event_date_hour") -> Column:
    """Extract the date part of an hour label without validating it."""
    return F.substring(column, 1, 10)


def period_index(value: Column | str, length: int) -> Column:
    """Return the index of the `length`-unit period containing `value`. Floor division also handles pre-1970 values."""
    return F.floor((F.col(value) if isinstance(value, str) else value) / length)


def _parse_epoch_units(column: str, time_format: str, unit: int) -> Column:
    def extract_field(field: str) -> str:
        return f"substr(`{column}`, {time_format.index(field) + 1}, {len(field)})"

    pattern = time_format
    for field, field_pattern in _FIELD_PATTERNS.items():
        pattern = pattern.replace(field, field_pattern)
    date_sql = f"try_cast(concat_ws('-', {extract_field('yyyy')}, {extract_field('MM')}, {extract_field('dd')}) AS date)"
    time_terms = [
        f"int({extract_field(field)}) * {seconds // unit}"
        for field, seconds in _FIELD_SECONDS.items()
        if field in time_format
    ]
    value = F.expr(
        " + ".join(
            [f"bigint(unix_date({date_sql})) * {SECONDS_PER_DAY // unit}", *time_terms]
        )
    )
    return F.when(F.col(column).rlike(rf"\A{pattern}\z"), value)
