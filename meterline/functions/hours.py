"""Hour labels as Python values, so that loads filter on literals and benefit from partition pruning."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first hour to load for a target that has no watermark in the control table.
SEED_HOUR = "2024-01-31--00"

EARLIEST_HOUR = "0001-01-01--00"
LATEST_HOUR = "9999-12-31--23"

_HOUR_LABEL_PATTERN = re.compile(r"(\d{4}-\d\d-\d\d)--([01]\d|2[0-3])", re.ASCII)
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def parse_hour_label(label: str) -> int:
    """Parse an hour label to epoch hours. Raise ValueError if the label is invalid."""
    match = _HOUR_LABEL_PATTERN.fullmatch(label)
    if match is None:
        raise ValueError(f"{label!r} is not an hour label of the form yyyy-MM-dd--HH")
    return (date.fromisoformat(match[1]).toordinal() - _EPOCH_ORDINAL) * 24 + int(
        match[2]
    )


def is_label(text: str) -> bool:
    """Return True if the string is a valid hour label."""
    try:
        parse_hour_label(text)
    except ValueError:
        return False
    return True


def format_hour_label(epoch_hour: int) -> str:
    """Format an epoch hour as an hour label."""
    epoch_day, hour_of_day = divmod(epoch_hour, 24)
    return (
        f"{date.fromordinal(epoch_day + _EPOCH_ORDINAL).isoformat()}--{hour_of_day:02d}"
    )


def shift(label: str, hours: int) -> str:
    """Shift a label by `hours` (backwards if negative), clamping to `EARLIEST_HOUR` and `LATEST_HOUR`."""
    return format_hour_label(
        min(
            max(parse_hour_label(label) + hours, parse_hour_label(EARLIEST_HOUR)),
            parse_hour_label(LATEST_HOUR),
        )
    )


@dataclass(frozen=True)
class HourRange:
    """An inclusive range of hour labels from `first` to `last`; empty if `last` precedes `first`."""

    first: str
    last: str

    def __post_init__(self) -> None:
        parse_hour_label(self.first)
        parse_hour_label(self.last)

    @classmethod
    def single(cls, label: str) -> HourRange:
        return cls(label, label)

    def __len__(self) -> int:
        return max(parse_hour_label(self.last) - parse_hour_label(self.first) + 1, 0)

    def __contains__(self, label: str | None) -> bool:
        return label is not None and self.first <= label <= self.last

    def widened(self, hours: int) -> HourRange:
        return HourRange(shift(self.first, -hours), shift(self.last, hours))

    def holds(self, column: str = "event_date_hour") -> Column:
        """Return a range predicate that is pushed down to the scan. Label strings sort chronologically."""
        label = F.col(column)
        return (
            label == self.first
            if self.first == self.last
            else label.between(self.first, self.last)
        )


ALL_HOURS = HourRange(EARLIEST_HOUR, LATEST_HOUR)
NO_HOURS = HourRange(LATEST_HOUR, EARLIEST_HOUR)


def merge_hour_ranges(ranges: Iterable[HourRange]) -> list[HourRange]:
    """Merge overlapping ranges into a sorted list of disjoint ranges covering the same hours."""
    merged: list[HourRange] = []
    for hour_range in sorted(filter(None, ranges), key=lambda r: r.first):
        if merged and hour_range.first <= merged[-1].last:
            merged[-1] = HourRange(
                merged[-1].first, max(merged[-1].last, hour_range.last)
            )
        else:
            merged.append(hour_range)
    return merged
