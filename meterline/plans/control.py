"""The control table: an append-only log of each target's load progress.

A target's *watermark* is its maximum valid hour label. Duplicate rows, malformed labels and row order do not affect it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import hour_label, extract_label_date, label_hour
from meterline.functions.hours import (
    SEED_HOUR,
    HourRange,
    parse_hour_label,
    format_hour_label,
    shift,
)
from meterline.operators.grids import build_hour_spine
from meterline.operators.matching import LABEL_TOLERANCE_HOURS
from meterline.sources.raw import Sources


def watermarks(control_df: DataFrame) -> DataFrame:
    """Return each `tgt_tbl_name`'s watermark as an epoch hour in `loaded`, or null if it has no valid label."""
    return control_df.groupBy("tgt_tbl_name").agg(
        F.max(label_hour("lst_tgt_prtn_hr_val")).alias("loaded")
    )


def collect_watermarks(
    control_df: DataFrame, targets: Collection[str]
) -> dict[str, str | None]:
    """Collect the targets' watermarks to the driver in one scan, so that filters on them can prune partitions."""
    hour_by_target = dict(
        watermarks(control_df.filter(F.col("tgt_tbl_name").isin(*targets)))
        .dropna()
        .collect()
    )
    return {
        target: (
            format_hour_label(hour_by_target[target])
            if target in hour_by_target
            else None
        )
        for target in targets
    }


def next_hour_to_load(watermark: str | None, seed_hour: str = SEED_HOUR) -> str:
    """Return the hour after the watermark, or `seed_hour` if there is no watermark."""
    return seed_hour if watermark is None else shift(watermark, 1)


def control_rows(
    spark: SparkSession, target: str, hours: HourRange, job_id: str
) -> DataFrame:
    """Build one control row per hour in the range."""
    return build_hour_spine(spark, hours).select(
        F.lit(target).alias("tgt_tbl_name"),
        F.col("event_date_hour").alias("lst_tgt_prtn_hr_val"),
        extract_label_date().alias("lst_tgt_prtn_dt_val"),
        F.lit(job_id).alias("lst_updtd_job_id"),
    )


def load_hour_windows(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return each target's watermark, its next hour to load, and the range of record hour labels that load needs."""
    next_hour = F.coalesce(F.col("loaded") + 1, F.lit(parse_hour_label(SEED_HOUR)))
    return watermarks(Sources(spark, raw_location).load_control()).select(
        "tgt_tbl_name",
        hour_label(F.col("loaded")).alias("watermark"),
        hour_label(next_hour - LABEL_TOLERANCE_HOURS).alias("hour_minus"),
        hour_label(next_hour).alias("hour_current"),
        hour_label(next_hour + LABEL_TOLERANCE_HOURS).alias("hour_plus"),
    )
