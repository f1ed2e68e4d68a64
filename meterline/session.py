"""SparkSession setup for the CLI and tests. Job results do not depend on these settings."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default codegen cache holds, which would force recompilation per region.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Values from `spark-submit` or the cluster defaults take precedence over these.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Lets AQE replace a sort-merge join with a shuffled hash join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The first-level hash map only helps with low-cardinality keys; deduplication yields nearly one group per row.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local file system, Hadoop spawns one process per file created and several per rename. A plain rename is
# atomic there, so streaming checkpoints can avoid most of that overhead.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session on the master set by `spark-submit`. Streaming state is stored in RocksDB, off the JVM heap."""
    return _create_session(settings or {}, {**_DEFAULTS, **_ROCKSDB_STATE_SETTINGS})


def start_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session with one shuffle partition per core."""
    cores = cores or os.cpu_count() or 1
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Skip checksum files: locally, each costs as much to write as the small data file it covers.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Listing a local directory on the driver is faster than running a Spark job with one task per partition.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return _create_session(
        {**local_settings, **(settings or {})},
        {**_DEFAULTS, **LOCAL_CHECKPOINT_SETTINGS},
    )


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same cluster, catalogs and configuration as `spark`, overridden by `settings`."""
    session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - session.conf.getAll.items()
    for name, value in {**dict(inherited_settings), **settings}.items():
        session.conf.set(name, value)
    return session


def _create_session(
    settings: Mapping[str, str], defaults: Mapping[str, str]
) -> SparkSession:
    spark = (
        SparkSession.builder.appName("meterline")
        .config(map={**_STARTUP_SETTINGS, **settings})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in defaults.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
