"""Distribute this package's code and models to the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import meterline
from meterline.llm.batches import iter_slices
from meterline.llm.corpus import sanitize_text
from meterline.scratch import new_scratch_path

Model = TypeVar("Model")

_ARCHIVE_NAME = "meterline-workers.zip"
_ship_lock = threading.Lock()

# The executor and its Python worker hold several copies of each batch in memory. Spark's default is 16 times this size.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package and limit the Arrow batch size, unless the session already configures it."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Upload this package once to shared scratch storage, so executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(meterline.__file__).parent
    with _ship_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        archive_uri = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        path = spark._jvm.org.apache.hadoop.fs.Path(archive_uri)
        stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(archive_uri)


def share(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a fixed-size model. Each worker reuses its copy, including any cached state, across tasks."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
) -> Column:
    """Apply `func` as an Arrow UDF, a few megabytes of text at a time, producing one `return_type` value per text."""
    broadcast_func = share(spark, func)

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        # Workers are reused across operators and would otherwise retain the memory that each one allocated.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return pa.concat_arrays(
            [broadcast_func.value(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return apply(sanitize_text(text))
