from __future__ import annotations

from types import SimpleNamespace

import pytest

from meterline.scratch import materialize, new_scratch_path, get_checkpoint_dir
from tests.comparison import collect_sorted


def test_checkpoints_and_scratch_paths_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    scratch_paths = {new_scratch_path(spark, "trial") for _ in range(2)}
    assert len(scratch_paths) == 2 and all(
        path.startswith(checkpoint_dir) for path in scratch_paths
    )


def test_materialized_df_survives_loss_of_shuffle_output_and_cached_blocks(spark):
    df = materialize(
        spark.range(50)
        .repartition(3)
        .selectExpr("id", "reflect('java.lang.Math', 'random') AS luck")
    )
    expected = collect_sorted(df)
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert collect_sorted(df) == expected


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
