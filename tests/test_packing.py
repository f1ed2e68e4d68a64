from __future__ import annotations

import re
from itertools import product

from meterline.operators.marts import roll_up_daily
from meterline.operators.matching import match_all_flows
from meterline.operators.packing import PACKED_COLUMN, pack_columns, unpack_columns
from meterline.sources.raw import Sources
from tests.comparison import collect_sorted
from tests.sessions import get_executed_plan, plans_run

# Synthetic edge cases: control characters, their escape sequences, and invalid UTF-8.
TEXTS = (
    None,
    b"",
    b"a",
    "é".encode(),
    b"\x1f",
    b"\x1b",
    b"\x1bs",
    b"\x1bx",
    b"\x1b\x1f\x1b",
    b"\xff",
    b"\xe2\x82",
)
COLUMN_NAMES = ["a", "b", "c"]


def test_packing_round_trips_arbitrary_strings_without_collisions(spark):
    input_rows = [
        tuple(None if text is None else text.hex().upper() for text in row)
        for row in product(TEXTS, repeat=3)
    ]
    df = spark.createDataFrame(input_rows, COLUMN_NAMES).selectExpr(
        *(f"string(unhex({name})) AS {name}" for name in COLUMN_NAMES)
    )
    unpacked_df = unpack_columns(
        pack_columns(df.union(df), COLUMN_NAMES).distinct(), COLUMN_NAMES
    )
    result = collect_sorted(
        unpacked_df.selectExpr(*(f"hex({name}) AS {name}" for name in COLUMN_NAMES))
    )
    assert sorted(result, key=repr) == sorted(input_rows, key=repr)


def test_filter_on_unpacked_column_does_not_repack_row(spark):
    df = spark.range(3).selectExpr(*(f"string(id) AS {name}" for name in COLUMN_NAMES))
    filtered_df = unpack_columns(
        pack_columns(df, COLUMN_NAMES).repartition(2), COLUMN_NAMES
    ).filter("b = '1'")
    assert get_executed_plan(filtered_df).count("concat_ws") == 1 and collect_sorted(
        filtered_df
    ) == [("1", "1", "1")]


def test_flows_records_and_daily_rollup_are_packed_before_shuffle(spark, awkward):
    daily_df = roll_up_daily(match_all_flows(Sources(spark, awkward)))
    with plans_run(spark) as plans:
        daily_df.collect()
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert len(shuffle_inputs) >= 3 and all(
        PACKED_COLUMN in columns for columns in shuffle_inputs
    )
    assert not re.search("application#|provinsi#", "".join(shuffle_inputs))
