"""Run context for one invocation of a set of load steps, with shared watermark tracking and audit logging."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame

from meterline.functions.hours import HourRange
from meterline.operators.marts import add_load_metadata
from meterline.parallel import parallel_map
from meterline.plans.control import control_rows, next_hour_to_load, collect_watermarks
from meterline.plans.warehouse import Warehouse
from meterline.sources.raw import Sources
from meterline.sources.tables import (
    StorageLocation,
    Table,
    WriteResult,
    create_local_df,
)

_log = logging.getLogger(__name__)

Result = TypeVar("Result")

LOAD_USER = "etl_user"

_AUDIT_COUNT_RANGE = range(2**31)


@dataclass
class StepResult:
    """The outcome of one step, as recorded in the audit table."""

    name: str
    place: StorageLocation
    resource_type: str
    status: str = "success"
    seconds: float = 0.0
    rows: int = 0


@dataclass
class Run:
    """Context manager that writes its step results to the audit table on exit, even after an error.

    Each step overwrites partitions before recording its hours in the control table. A step that fails in between
    stays pending and overwrites the same partitions again, so restarts are idempotent: no rows are lost or duplicated.
    """

    sources: Sources
    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    load_user: str = LOAD_USER
    steps: list[StepResult] = field(default_factory=list, init=False)
    _watermarks: dict[str, str | None] = field(
        default_factory=dict, init=False, repr=False
    )
    _bookkeeping: Lock = field(default_factory=Lock, init=False, repr=False)

    def __enter__(self) -> Run:
        return self

    def __exit__(self, *exc_info: object) -> None:
        spark = self.warehouse.spark
        audit = self.warehouse.audit
        large_counts = self.warehouse.large_counts
        if overflow_counts := [
            (self.job_id(step.name), step.rows)
            for step in self.steps
            if step.rows not in _AUDIT_COUNT_RANGE
        ]:
            large_counts.append(
                create_local_df(spark, overflow_counts, large_counts.schema)
            )
        if self.steps:
            audit.append(
                create_local_df(
                    spark, map(self._audit_row, self.steps), audit.schema
                ).coalesce(1)
            )
        audit.create()
        self.steps.clear()

    def job_id(self, target: str) -> str:
        return f"{self.run_id}.{target}"

    def watermark(self, target: str) -> str | None:
        """Return the target's watermark from a cache that is read once for all targets and kept current by `record`."""
        with self._bookkeeping:
            if target not in self._watermarks:
                targets = {
                    target,
                    *(
                        table.name
                        for table in self.warehouse.targets(self.sources.regions)
                    ),
                }
                self._watermarks |= collect_watermarks(
                    self.warehouse.control.read(), targets
                )
            return self._watermarks[target]

    def due_hour(self, target: str) -> str:
        return next_hour_to_load(self.watermark(target), self.warehouse.seed_hour)

    def each_region(
        self, load_func: Callable[..., Result], *args: object
    ) -> dict[str, Result]:
        """Call `load_func(run, region, *args)` for all regions in parallel."""
        regions = self.sources.regions
        results = parallel_map(
            self.warehouse.spark, lambda region: load_func(self, region, *args), regions
        )
        return dict(zip(regions, results, strict=True))

    @contextmanager
    def step(
        self, name: str, location: StorageLocation, resource_type: str = "model"
    ) -> Iterator[StepResult]:
        """Track the duration and status of a step that operates on a resource in `location`."""
        step = StepResult(name, location, resource_type)
        start_time = time.monotonic()
        try:
            yield step
        except BaseException:
            step.status = "error"
            raise
        finally:
            step.seconds = time.monotonic() - start_time
            self.steps.append(step)
            _log.info(
                "%s: %s, %d rows, %.1f s",
                self.job_id(name),
                step.status,
                step.rows,
                step.seconds,
            )

    def stamped(self, target: str, df: DataFrame) -> DataFrame:
        return add_load_metadata(df, self.load_user, self.run_id, self.job_id(target))

    def write(
        self, table: Table, df: DataFrame, rebuilt_partitions: Collection[tuple] = ()
    ) -> WriteResult:
        """Add this run's load metadata and overwrite the leaf partitions in `df`, as well as `rebuilt_partitions`."""
        return table.rebuild(self.stamped(table.name, df), rebuilt_partitions)

    def record(self, target: str, hours: HourRange) -> None:
        """Append a control row for each hour. Call this only after the data has been written."""
        control_df = control_rows(
            self.warehouse.spark, target, hours, self.job_id(target)
        )
        # Regions appending to the same Parquet table concurrently would delete each other's temporary files.
        with self._bookkeeping:
            self.warehouse.control.append(control_df)
            if target in self._watermarks:
                self._watermarks[target] = max(
                    hours.last, self._watermarks[target] or hours.last
                )

    def _audit_row(self, step: StepResult) -> tuple:
        identifiers = (
            self.job_id(step.name),
            self.run_id,
            step.name,
            *step.place.database_and_schema(self.warehouse.spark),
        )
        row_count = step.rows if step.rows in _AUDIT_COUNT_RANGE else None
        return (
            *identifiers,
            step.name,
            step.resource_type,
            step.status,
            step.seconds,
            row_count,
        )
