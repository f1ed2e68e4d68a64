"""Test streaming behavior across micro-batches: late rows, a lagging source, and a batch that Spark redelivers."""

from __future__ import annotations

from dataclasses import replace

import pytest
from meterline.sources.schemas import FLOW_LOG, QUOTA_RECORDS
from meterline.streaming.replay import split_labels
from tests.made_up import at, flow


def to_naive_datetime(timestamp):
    return timestamp.replace(tzinfo=None)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([1, 1, 1, 1, 1, 1], ["ab", "cd", "ef"]),
        ([99, 1, 1, 1, 1], ["a", "bc", "de"]),
        ([1, 1, 1, 99], ["ab", "c", "d"]),
        ([5, 5], ["a", "b"]),
        ([], []),
    ],
)
def test_replay_splits_into_multiple_batches_despite_skewed_labels(sizes, expected):
    assert [
        "".join(batch) for batch in split_labels(dict(zip("abcdef", sizes)), 3)
    ] == expected
