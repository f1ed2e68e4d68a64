"""List and read partitioned directories on any Hadoop file system.

Spark lists every file in a directory before pruning partitions. With years of hourly partitions, that takes longer
than loading one of them, so jobs prune by directory name first and pass Spark only the paths they need.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(glob_paths(spark, path))


def list_partition_paths(
    spark: SparkSession, base_path: str, partition_columns: Sequence[str]
) -> dict[tuple, str]:
    """Map partition values to their nested `column=value` paths; empty if `base_path` is unpartitioned or missing."""
    paths = glob_paths(
        spark, base_path + "".join(f"/{name}=*" for name in partition_columns)
    )
    return {
        parse_partition_values(path, len(partition_columns)): path for path in paths
    }


def parse_partition_values(path: str, depth: int) -> tuple[str | None, ...]:
    """Parse the partition values from the last `depth` `column=value` segments of `path`."""
    raw_values = (segment.partition("=")[2] for segment in path.split("/")[-depth:])
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in raw_values
    )


def read_subfolders(
    spark: SparkSession,
    base_path: str,
    paths: Collection[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the given partition paths under `base_path`, including their partition columns."""
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .load(list(paths), file_format)
    )


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read the lines of a small text file on the driver, without running a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode().splitlines()
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    # Fetch all paths as a single string, since each JVM call costs a Py4J round trip.
    joined_paths = (
        spark._jvm.org.apache.spark.deploy.SparkHadoopUtil.get()
        .globPath(*_resolve_hadoop_path(spark, pattern))
        .mkString("\0")
    )
    return joined_paths.split("\0") if joined_paths else []


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
