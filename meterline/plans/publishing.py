"""Publish the warehouse to a catalog, with a namespace, a path and a format for each layer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterline.functions.hours import EARLIEST_HOUR
from meterline.plans.daily import run_daily
from meterline.plans.hourly import backfill
from meterline.plans.run import Run
from meterline.plans.staging import expose
from meterline.plans.warehouse import Warehouse
from meterline.scratch import new_scratch_path
from meterline.session import with_settings
from meterline.sources.raw import Sources, union_all
from meterline.sources.tables import CATALOG_PREFIX, StorageLocation

# The namespace of each layer.
NAMESPACES = {
    "staging": "dev_processed_temp",
    "joined": "dev_processed_temp",
    "union": "processed_temp",
    "daily": "processed_target",
    "control": "ctlfw",
}


def catalog_layers(
    prefix: str, root: str, file_format: str = "parquet"
) -> dict[str, StorageLocation]:
    """Return each layer's default location. `prefix` is a catalog name and a dot, or a deployment's namespace prefix.

    The joined tables are always Parquet. The others use `file_format`, such as `iceberg`.
    """
    formats = {**dict.fromkeys(NAMESPACES, file_format), "joined": "parquet"}
    return {
        layer: StorageLocation(
            f"{CATALOG_PREFIX}{prefix}{namespace}",
            f"{root}/{namespace}",
            formats[layer],
        )
        for layer, namespace in NAMESPACES.items()
    }


def catalog_publish_job(spark: SparkSession, raw_location: str) -> DataFrame:
    """Load all layers into new namespaces, then query each model from another session by the name in its audit row."""
    session = with_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    prefix = f"trial_{uuid.uuid4().hex}_"
    root = new_scratch_path(spark, "catalog")
    warehouse = Warehouse(session, root, EARLIEST_HOUR, catalog_layers(prefix, root))
    with Run(Sources(session, raw_location), warehouse) as run:
        expose(run)
        backfill(run)
        run_daily(run)

    def describe_model(model: Row) -> DataFrame:
        qualified_name = f"{model.database_name}.{model.schema_name}.{model.name}"
        metadata = {
            "name": model.name,
            "database_name": model.database_name,
            "schema_name": model.schema_name.removeprefix(prefix),
            "kind": (
                "view"
                if spark.catalog.getTable(qualified_name).tableType == "VIEW"
                else "table"
            ),
        }
        columns = (F.lit(value).alias(name) for name, value in metadata.items())
        return spark.table(qualified_name).agg(
            *columns, F.count("*").alias("row_count")
        )

    # The new audit table has one row per model.
    return union_all(map(describe_model, warehouse.audit.read().collect()))
