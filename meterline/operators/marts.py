"""Build the national and daily usage marts from matched flows and records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.packing import PACKED_COLUMN, pack_columns, unpack_columns
from meterline.sources.raw import union_all
from meterline.sources.schemas import DAILY_USAGE, USAGE

VOLUME_COLUMNS = ("vol_inc", "vol_out", "quota_usage")
DAILY_KEYS = tuple(name for name in DAILY_USAGE.names if name not in VOLUME_COLUMNS)

# The location, billing and application dimensions of a connection.
_PACKED_KEYS = (
    *("client_ip", "location", "cgi", "kecamatan", "kabupaten", "provinsi"),
    *(
        "event_date",
        "quota_status",
        "quota_name",
        "reserved_2",
        "monitoring_key_tag_exploded",
    ),
    *("application", "application_category"),
)


def union_regions(regional_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all regions' matches, keeping duplicates and dropping the raw tag list and upstream load metadata."""
    return union_all(matches.select(*USAGE.names) for matches in regional_dfs)


def roll_up_daily(usage: DataFrame) -> DataFrame:
    """Sum volumes by subscriber, connection, application, location, quota and record date.

    The sums are over joined rows, so a flow counts once per matching record and a record once per matching flow.
    """
    return sum_by_daily_key(usage, VOLUME_COLUMNS).select(*DAILY_USAGE.names)


def sum_by_daily_key(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the `measures` by daily key, treating null key values as equal."""
    grouped = pack_columns(df, _PACKED_KEYS).groupBy(
        *(name for name in DAILY_KEYS if name not in _PACKED_KEYS), PACKED_COLUMN
    )
    sums = grouped.agg(*(F.sum(name).alias(name) for name in measures))
    return unpack_columns(sums, _PACKED_KEYS).select(*DAILY_KEYS, *measures)


def add_load_metadata(
    df: DataFrame, load_user: str, run_id: str, job_id: str
) -> DataFrame:
    """Add the load timestamp, user, run id and job id. `job_id` also appears in the control and audit tables."""
    return df.withColumns(
        {
            "load_ts": F.current_timestamp(),
            "load_user": F.lit(load_user),
            "wrkflw_exec_id": F.lit(run_id),
            "job_id": F.lit(job_id),
        }
    )
