"""Working space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from meterline.session import with_settings


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Resolve and set the checkpoint directory. Only local sessions may fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meterline-")
    active_dir = context.getCheckpointDir()
    if (
        active_dir is None
        or urlparse(checkpoint_dir).path.rstrip("/") not in active_dir
    ):
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def cached(df: DataFrame) -> DataFrame:
    """Lazily cache `df` until the result is unpersisted, exposing its partitioning to downstream plans.

    An adaptive plan only reports its partitioning after execution, so the union moves `df` to a session with AQE off.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
    }
    empty_df = (
        with_settings(df.sparkSession, settings).range(0).filter("false").select()
    )
    return empty_df.unionByName(df, allowMissingColumns=True).persist()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `df` and compute the aggregate `metric` in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]
