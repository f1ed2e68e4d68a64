"""Builders for raw test rows. All subscribers, addresses, messages and malformed strings are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from meterline.sources import schemas

START = datetime(2024, 1, 31, tzinfo=timezone.utc)


def at(hour: float, second: int = 0) -> datetime:
    """Return the timestamp at the given offset from the seed hour, `START`."""
    return START + timedelta(hours=hour, seconds=second)


def label(hour: float) -> str:
    return f"{at(hour):%Y-%m-%d--%H}"


def flow(time: datetime, msisdn: str | None = "ann", **changes: object) -> dict:
    return {
        "tokenized_msisdn": msisdn,
        "timestamp_text": f"{time:%Y%m%d%H%M%S}",
        "rat": "4G",
        "application": "Chirp",
        "application_category": "chat",
        "vol_inc": 100,
        "vol_out": 10,
        "client_ip": "10.0.0.1",
        "client_port": 4000,
        "location": "cell-1",
        "monitoring_key_tag": "0",
        "event_date_hour": f"{time:%Y-%m-%d--%H}",
    } | changes


def record(time: datetime, msisdn: str | None = "ann", **changes: object) -> dict:
    return {
        "tokenized_msisdn": msisdn,
        "provinsi": "Coast",
        "kabupaten": "Bay",
        "kecamatan": "Pier",
        "time_text": f"{time:%Y-%m-%d %H:%M:%S}",
        "quota_name": "Weekly",
        "quota_status": "ACTIVE",
        "reserved_2": "0",
        "cgi": "cell-1",
        "quota_usage": 7,
        "event_date": f"{time:%Y-%m-%d}",
        "event_date_hour": f"{time:%Y-%m-%d--%H}",
    } | changes


def control_row(target: str, hour: str | None, job_id: str | None = "manual") -> dict:
    return dict(
        zip(
            schemas.CONTROL.names,
            (target, hour, hour and hour[:10], job_id),
            strict=True,
        )
    )


def write_raw(
    directory: Path,
    north: Sequence[dict] = (),
    south: Sequence[dict] = (),
    records: Sequence[dict] = (),
    control: Sequence[dict] = (),
    results: Sequence[dict] = (),
    apps: Sequence[dict] = (),
) -> str:
    """Write all raw tables as Parquet, overwriting any existing ones, and return their location."""
    tables = {
        "flowlog_north": (north, schemas.FLOW_LOG),
        "flowlog_south": (south, schemas.FLOW_LOG),
        "quota_records": (records, schemas.QUOTA_RECORDS),
        "load_control": (control, schemas.CONTROL),
        "run_results": (results, schemas.RUN_RESULTS),
        "cluster_apps": (apps, schemas.CLUSTER_APPS),
    }
    directory.mkdir(exist_ok=True)
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(schema)),
            directory / f"{name}.parquet",
        )
    return str(directory)


def edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with ties, nulls, duplicates and malformed strings.

    The data is skewed: one subscriber accounts for a third of the rows.
    """
    rng = _RandomDataGenerator(seed)
    north, south = (
        [_edge_case_flow(rng) for _ in range(count)] for count in (500, 300)
    )
    redelivered_flows = [
        row | {"event_date_hour": label(rng.choice(_HOURS))} for row in north[:30]
    ]
    records = [_edge_case_record(rng) for _ in range(450)]
    null_key_records = [
        row | {"reserved_2": None} for row in records if row["reserved_2"] == "0"
    ][:20]
    return {
        "north": rng.with_repeats(
            [*north, *redelivered_flows, *[flow(at(68, 600), "gateway")] * 150]
        ),
        "south": rng.with_repeats([*south, *north[20:40]]),
        "records": rng.with_repeats(
            [*records, *null_key_records, *[record(at(69), "gateway")] * 100]
        ),
        "control": rng.with_repeats(_edge_case_control(rng)),
        "results": rng.with_repeats([_edge_case_result(rng) for _ in range(150)]),
        "apps": rng.with_repeats([_edge_case_app(rng) for _ in range(80)]),
    }


# Hour offsets around the seed hour, two day boundaries, the trials' cutoff and the models' cutoffs.
_HOURS = (
    -2,
    -1,
    0,
    1,
    2,
    9,
    23,
    24,
    67,
    68,
    68,
    69,
    69,
    70,
    71,
    72,
    81,
    119,
    120,
    143,
    144,
    153,
)
_MALFORMED_LABELS = (
    "",
    "junk/=%",
    "2024-02-01--24",
    "2024-02-30--01",
    "2024-02-01--1",
    "2024-02-02--20 ",
    "2024-02-02",
)
_EDGE_CASE_TEXTS = (
    "",
    " ",
    "Zed",
    "zed",
    "é",
    "é",
    "～",
    "\U0001f600",
    'a,"b"',
    "x|y",
)


class _RandomDataGenerator(random.Random):
    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random() < 0.88 else self.choice(edge_cases)

    def text(self, *common_values: str) -> str | None:
        return self.mostly(self.choice(common_values), None, None, *_EDGE_CASE_TEXTS)

    def subscriber(self) -> str | None:
        return (
            "gateway"
            if self.random() < 0.33
            else self.text(*(f"s{i}" for i in range(24)))
        )

    def time(self) -> datetime:
        """Return a timestamp within one second of a ten-minute mark, so many gaps fall on or just past a threshold."""
        return at(
            self.choice(_HOURS), 600 * self.randrange(6) + self.choice((0, 0, 0, 1, -1))
        )

    def filing(self, time: datetime) -> str:
        partition_time = time + timedelta(hours=self.mostly(0, -2, -1, 1, 2, 3, 30))
        return (
            f"{partition_time:%Y-%m-%d--%H}"
            if self.random() < 0.96
            else self.choice(_MALFORMED_LABELS)
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def _edge_case_flow(rng: _RandomDataGenerator) -> dict:
    time = rng.time()
    text = f"{time:%Y%m%d%H%M%S}"
    invalid_timestamps = (
        None,
        "",
        "bad",
        f"{text}\n",
        f" {text}",
        text[:-1],
        "２" + text[1:],
        "20240230010000",
    )
    return flow(
        time,
        rng.subscriber(),
        timestamp_text=rng.mostly(
            text,
            *invalid_timestamps,
            "20240201240000",
            "19700101000000",
            "19691231235959",
        ),
        rat=rng.text("2G", "3G", "4G", "4g", "5G", "UNKNOWN"),
        application=rng.text("Chirp", "Flick", "Tune", "Atlas", "Vault"),
        application_category=rng.text("chat", "video", "music"),
        vol_inc=rng.mostly(rng.choice((100, 200, 5000)), None, 0, -100, 2**40),
        vol_out=rng.mostly(rng.choice((0, 100)), None, -200),
        client_ip=rng.mostly(
            rng.choice((f"10.0.{rng.randrange(9000)}", "0.0.0.0")), None, ""
        ),
        client_port=rng.mostly(rng.choice((1, 2)), None, -1),
        location=rng.text("cell-1", "cell-2", "cell-3", "cell-4"),
        monitoring_key_tag=rng.mostly(
            rng.choice(("0", "a", "a,0", "b")),
            None,
            "",
            "a,,b,",
            "a,a",
            " a",
            "00",
            "z",
        ),
        event_date_hour=rng.filing(time),
    )


def _edge_case_record(rng: _RandomDataGenerator) -> dict:
    time = rng.time()
    text = f"{time:%Y-%m-%d %H:%M:%S}"
    invalid_timestamps = (
        None,
        "",
        text.replace(" ", "T"),
        f"{text}.0",
        "2023-02-29 01:00:00",
        f"{text[:-2]}60",
    )
    return record(
        time,
        rng.mostly(rng.subscriber(), "stranger"),
        time_text=rng.mostly(text, *invalid_timestamps, "1970-01-01 00:00:00"),
        provinsi=rng.text("Coast", "Hills"),
        kabupaten=rng.text("Bay", "Peak"),
        kecamatan=rng.text("Pier", "Mill"),
        quota_name=rng.text("Weekly", "Daily"),
        quota_status=rng.text("ACTIVE", "LOW", "EXHAUSTED", "exhausted"),
        reserved_2=rng.mostly(rng.choice(("0", None, "a", "b")), "", "00", "a,0"),
        cgi=rng.text("cell-1", "cell-2"),
        quota_usage=rng.mostly(
            rng.choice((100, 210, 5_000_000, 25_000_000)), None, 0, -30_000_000
        ),
        event_date=rng.mostly(
            text[:10], None, "", "2024-2-1", "a/b=c", "_x", "__HIVE_DEFAULT_PARTITION__"
        ),
        event_date_hour=rng.filing(time),
    )


def _edge_case_control(rng: _RandomDataGenerator) -> list[dict]:
    watermarks = {
        "joined_north": 68,
        "joined_south": 22,
        "usage_union": 68,
        "usage_daily": 23,
        "other": 100,
    }
    rows = [
        control_row(
            target, label(hour), rng.mostly(f"run{hour % 6}.{target}", None, "manual")
        )
        for target, watermark in watermarks.items()
        for hour in (*rng.choices(range(watermark), k=25), watermark)
    ]
    return rows + [
        control_row(target, invalid_label)
        for target in ("joined_south", "new")
        for invalid_label in (None, *_MALFORMED_LABELS)
    ]


def _edge_case_result(rng: _RandomDataGenerator) -> dict:
    node_id = rng.mostly(
        rng.choice(("joined_north", "joined_south", "check")), None, ""
    )
    return {
        "invocation_id": f"run{rng.randrange(8)}",
        "node": {
            "unique_id": node_id,
            "name": rng.text("it's"),
            "resource_type": rng.text("model", "test"),
        },
        "status": rng.choice(
            ("success", "error", "error", "fail", "skipped", "pass", "warn")
        ),
        "execution_time": rng.choice((0.0, 0.1, 2.5, 1e9)),
        "adapter_response": rng.choice(
            (None, {"code": "OK"}, {"rows_affected": 0}, {"rows_affected": 2**31 - 1})
        ),
        "message": rng.text("done", 'line one\n"two"'),
        "completed_at": rng.mostly(at(rng.randrange(0, 60, 6)), None),
    }


def _edge_case_app(rng: _RandomDataGenerator) -> dict:
    started_at = rng.time()
    finished_at = started_at + timedelta(seconds=rng.choice((0, 1, 600, 3600, 20_000)))
    return {
        "app_id": f"app{rng.randrange(40)}",
        "app_user": rng.mostly(
            "etl", *_EDGE_CASE_TEXTS, "#etl", "a\\", "two\nlines", "cr\r\nlf"
        ),
        "app_name": rng.text('select "a",\n b', "\\"),
        "queue": rng.text("default"),
        "application_type": rng.choice(("BATCH", "SHELL")),
        "started_time": rng.mostly(f"{started_at:%Y-%m-%d %H:%M:%S}", "", "soon"),
        "finished_time": rng.mostly(
            f"{finished_at:%Y-%m-%d %H:%M:%S}", "1970-01-01 00:00:00"
        ),
        "elapsed_time": rng.choice((0.1, 1 / 3, 1e-7)),
        "memory_seconds": rng.mostly(rng.randrange(3), None),
        "vcore_seconds": rng.mostly(rng.randrange(3) * 1000, None),
    }
