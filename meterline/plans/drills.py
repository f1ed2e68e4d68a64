"""Recovery drills: trial runs that inject a failure between writing the data and appending its control rows.

Each restart is a new run whose only state comes from the persisted tables.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.hours import EARLIEST_HOUR, HourRange, shift
from meterline.functions.measures import total
from meterline.operators.marts import VOLUME_COLUMNS
from meterline.operators.matching import match_hours
from meterline.plans.daily import load_daily, load_union
from meterline.plans.hourly import catch_up
from meterline.plans.run import Run
from meterline.plans.trials import CUT_HOUR, joined_rows, totals
from meterline.plans.warehouse import Warehouse, joined_target
from meterline.sources.raw import Sources, union_all


class SimulatedFailure(Exception):
    """The failure injected by a recovery drill."""


class InterruptedRun(Run):
    """A run whose steps write their data and then fail before updating the control table."""

    def record(self, target: str, hours: HourRange) -> None:
        raise SimulatedFailure(
            f"{target} is written through {hours.last} but not recorded"
        )


def hourly_restart_job(
    spark: SparkSession, raw_location: str, stop_hour: str = CUT_HOUR
) -> DataFrame:
    """Fail an initial load at `stop_hour`, resume it, and return totals and control row counts per region and hour."""
    sources = Sources(spark, raw_location)
    warehouse = Warehouse.scratch(spark)
    last_hour = sources.last_flow_hour() or EARLIEST_HOUR
    stop_hour = min(stop_hour, last_hour)

    with Run(sources, warehouse) as run:
        catch_up(run, shift(stop_hour, -1))
    with suppress(SimulatedFailure), InterruptedRun(sources, warehouse) as run:
        catch_up(run, stop_hour)
    with Run(sources, warehouse) as run:
        catch_up(run, last_hour)

    control_df = warehouse.control.read().withColumnRenamed(
        "lst_tgt_prtn_hr_val", "event_date_hour"
    )
    regional_control_df = union_all(
        control_df.filter(F.col("tgt_tbl_name") == joined_target(region)).withColumn(
            "region", F.lit(region)
        )
        for region in sources.regions
    )
    keys = ["region", "event_date_hour"]
    totals_df = joined_rows(warehouse, sources.regions).groupBy(*keys).agg(*totals())
    return totals_df.join(
        regional_control_df.groupBy(*keys).agg(F.count("*").alias("control_rows")),
        keys,
        "full",
    ).fillna(0)


def daily_restart_job(
    spark: SparkSession, raw_location: str, cutoff_hour: str = CUT_HOUR
) -> DataFrame:
    """Load two batches split at `cutoff_hour`, failing each step once in the second, and return totals per date."""
    sources = Sources(spark, raw_location)
    warehouse = Warehouse.scratch(spark, seed_hour=EARLIEST_HOUR)
    union_step = partial(
        load_union, usage=lambda run, hours: match_hours(run.sources, hours)
    )

    with Run(sources, warehouse) as run:
        union_step(run, through=cutoff_hour)
        load_daily(run)
    for step in (union_step, load_daily):
        with suppress(SimulatedFailure), InterruptedRun(sources, warehouse) as run:
            step(run)
        with Run(sources, warehouse) as run:
            step(run)

    union_df = warehouse.union.read().select("event_date", F.lit(1).alias("union_rows"))
    daily_df = warehouse.daily.read().select(
        "event_date", F.lit(1).alias("daily_rows"), *VOLUME_COLUMNS
    )
    aggs = [
        total(name).alias(name)
        for name in ("union_rows", "daily_rows", *VOLUME_COLUMNS)
    ]
    return (
        union_df.unionByName(daily_df, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(*aggs)
    )
