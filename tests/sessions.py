"""Helpers for creating Spark sessions with custom settings and inspecting their query plans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.skew import MAX_BROADCAST_SETTING, ROWS_PER_SALT_BUCKET_SETTING


def large_table_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-table code paths on small inputs and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SALT_BUCKET_SETTING, 20)
    session.conf.set(MAX_BROADCAST_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def count_sorts(plans: list[str]) -> int:
    return len(re.findall(r"^\(\d+\) Sort\b", "".join(plans), re.MULTILINE))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block, including writes and checkpoints.

    The yielded list is populated when the block exits.
    """

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            executions.toVector().reverse()
        )

    plans = []
    last_execution_id = next(
        (execution.executionId() for execution in list_executions()), -1
    )
    yield plans
    for execution in list_executions():
        if execution.executionId() <= last_execution_id:
            break
        plans.insert(0, execution.physicalPlanDescription())
    assert plans
