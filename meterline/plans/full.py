"""The end-to-end pipeline: load all layers in dependency order, from the raw tables to the daily table."""

from __future__ import annotations

from collections.abc import Collection

from meterline.functions.hours import EARLIEST_HOUR, LATEST_HOUR, HourRange, shift
from meterline.operators.matching import LABEL_TOLERANCE_HOURS
from meterline.parallel import run_in_parallel
from meterline.plans.daily import run_daily
from meterline.plans.hourly import catch_up
from meterline.plans.run import Run
from meterline.plans.staging import expose
from meterline.plans.warehouse import Warehouse, joined_target
from meterline.sources.raw import Sources

STEP_GROUPS = ("hourly", "daily")


def run_loads(
    sources: Sources,
    warehouse: Warehouse,
    run_id: str,
    groups: Collection[str] = STEP_GROUPS,
) -> None:
    """Load all pending data for the given step groups in a new audited run."""
    with Run(sources, warehouse, run_id) as run:
        load_pending(run, groups)


def load_pending(
    run: Run,
    groups: Collection[str] = STEP_GROUPS,
    wait_for_records: bool = False,
    wait_for_regions: bool = False,
) -> None:
    """Run the given step groups. No data rows are added if nothing is pending.

    An hour loaded before the next hour's records arrive misses its matches with those records. With
    `wait_for_records`, it stays pending until they arrive. See `run_daily` for `wait_for_regions`.
    """
    if not set(groups) <= set(STEP_GROUPS):
        raise ValueError(f"groups must be among {STEP_GROUPS}, not {tuple(groups)}")
    if "hourly" in groups:
        run_in_parallel(
            run.warehouse.spark,
            lambda: expose(run),
            lambda: _catch_up_regions(run, wait_for_records),
        )
    if "daily" in groups:
        run_daily(run, wait_for_regions)


def _catch_up_regions(run: Run, wait_for_records: bool) -> None:
    """Load all regions incrementally, reading only the hours that at least one region still needs."""
    start_hour = min(
        run.due_hour(joined_target(region)) for region in run.sources.regions
    )
    pending_sources = run.sources.within(HourRange(start_hour, LATEST_HOUR))
    end_hour = pending_sources.last_flow_hour() or EARLIEST_HOUR
    if wait_for_records:
        end_hour = min(
            end_hour,
            shift(
                pending_sources.last_record_hour() or EARLIEST_HOUR,
                -LABEL_TOLERANCE_HOURS,
            ),
        )
    catch_up(run, end_hour)
