"""A common interface for file-based tables and Spark catalog tables.

A *partition* is a value of a table's first partition column, and a *leaf* is a tuple of values of all its partition
columns. String partitions are days or hours. Any other string is routed to `FALLBACK_PARTITION`, with the original
value preserved in a separate column, so malformed data cannot fail a write or inflate the number of directories.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from meterline.session import with_settings
from meterline.sizing import bounded_tasks
from meterline.sources.folders import (
    list_partition_paths,
    parse_partition_values,
    path_exists,
    read_subfolders,
)
from meterline.sources.schemas import (
    HIGH_CARDINALITY_COLUMNS,
    TEXT,
    extend_schema,
    drop_fields,
)

CATALOG_PREFIX = "catalog:"
FALLBACK_PARTITION = "other"

_FEW_PARTITIONS_THRESHOLD = 10
_DAY_OR_HOUR_PATTERN = r"\A[0-9]{4}-[01][0-9]-[0-3][0-9](--[0-2][0-9](-[a-z]{1,8})?)?\z"
_RAW_PARTITION_COLUMN = "partition_text"


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the leaf partitions they were written to."""

    rows: int
    leaves: frozenset[tuple]

    @property
    def partitions(self) -> set:
        return {leaf[0] for leaf in self.leaves}


@dataclass(frozen=True)
class Table(ABC):
    """A table with a declared schema. Reads return an empty DataFrame until the first write.

    Set `well_formed` if partition values are known to be valid; the column for malformed values is then omitted.
    """

    spark: SparkSession
    place: StorageLocation
    name: str
    schema: StructType
    partition_by: Sequence[str] = ()
    well_formed: bool = False

    @property
    def address(self) -> str:
        return table_path(
            self.place.location, self.name, self.place.file_format or "parquet"
        )

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""

    @abstractmethod
    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the leaf partitions present in `df`. The write is idempotent."""

    @abstractmethod
    def partitions(self) -> set:
        """Return the stored partition values. Some partitions may be empty after a rebuild."""

    @abstractmethod
    def leaves(self, partitions: Collection | None = None) -> set[tuple]:
        """Return the stored leaf partitions, optionally limited to those under `partitions`."""

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def read_partitions(self, values: Collection) -> DataFrame: ...

    @abstractmethod
    def read_leaves(self, leaves: Collection[tuple]) -> DataFrame: ...

    @abstractmethod
    def _replace_with_no_rows(self, leaves: Collection[tuple]) -> None: ...

    def rebuild(self, df: DataFrame, leaves: Collection[tuple] = ()) -> WriteResult:
        """Overwrite the leaf partitions present in `df` and truncate any of `leaves` that receive no rows."""
        observation = Observation()
        metric_exprs = F.count("*").alias("rows"), F.collect_set(
            F.struct(*self.leaf_columns())
        ).alias("leaves")
        self.replace_partitions(df.observe(observation, *metric_exprs))
        metrics = observation.get
        result = WriteResult(metrics["rows"], frozenset(map(tuple, metrics["leaves"])))
        if stale_leaves := set(leaves) - result.leaves:
            self._replace_with_no_rows(stale_leaves)
        return result

    def leaf_columns(self) -> list[Column]:
        """Return the expressions that compute a row's leaf partition values."""
        columns = [F.col(name) for name in self.partition_by]
        if name := self._free_text:
            columns[0] = (
                F.when(~F.col(name).rlike(_DAY_OR_HOUR_PATTERN), FALLBACK_PARTITION)
                .otherwise(F.col(name))
                .alias(name)
            )
        return columns

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self.no_rows())

    def no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files; Spark splits oversized partitions."""
        return df.hint("rebalance", *self.partition_by)

    def clustered_if_wide(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Rebalance only for many partitions; with few, one file per partition from each well-sized task is fine."""
        return df if num_partitions <= _FEW_PARTITIONS_THRESHOLD else self.clustered(df)

    def _require_partitions(self) -> None:
        if not self.partition_by:
            raise ValueError(f"{self.address} has no partitions to replace")

    def _leaf(self, raw_values: Sequence[str | None]) -> tuple:
        """Convert partition values from strings to their column types."""
        dtypes = (self.schema[column].dataType for column in self.partition_by)
        return tuple(
            value if value is None or dtype == TEXT else int(value)
            for value, dtype in zip(raw_values, dtypes)
        )

    @property
    def _free_text(self) -> str | None:
        """The name of the first partition column if it may contain arbitrary strings, otherwise None."""
        string_columns = (
            name for name in self.partition_by[:1] if self.schema[name].dataType == TEXT
        )
        return None if self.well_formed else next(string_columns, None)

    @property
    def _stored_schema(self) -> StructType:
        return (
            extend_schema(self.schema, **{_RAW_PARTITION_COLUMN: TEXT})
            if self._free_text
            else self.schema
        )

    def _file_options(self, file_format: str) -> dict[str, str]:
        """Return the writer options. Parquet uses Zstandard compression unless the session sets a codec."""
        if file_format != "parquet":
            return {}
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name in HIGH_CARDINALITY_COLUMNS
            if name in self.schema.names
        }
        return {
            "compression": self.spark.conf.get(
                "spark.sql.parquet.compression.codec", "zstd"
            ),
            **encoding_options,
        }

    def _as_stored(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.schema)
        if not (name := self._free_text):
            return df
        partition = self.leaf_columns()[0]
        return df.withColumns(
            {
                _RAW_PARTITION_COLUMN: F.when(
                    partition == FALLBACK_PARTITION, F.col(name)
                ),
                name: partition,
            }
        )

    def _restored(self, df: DataFrame, has_fallback: bool) -> DataFrame:
        """Restore raw partition values. The fallback partition is scanned separately so the rest can be pruned."""
        if (name := self._free_text) and has_fallback:
            is_fallback = F.col(name).eqNullSafe(FALLBACK_PARTITION)
            df = df.where(~is_fallback).union(
                df.where(is_fallback).withColumn(name, F.col(_RAW_PARTITION_COLUMN))
            )
        return conform_to_schema(df, self.schema)


class FolderTable(Table):
    """A table stored as a directory of files (Parquet by default) on any Hadoop-compatible file system."""

    def exists(self) -> bool:
        return path_exists(self.spark, self.address)

    def append(self, df: DataFrame) -> None:
        # Concurrent writers would delete each other's temporary files if they shared an output directory.
        output_path = (
            self.address if self.partition_by else f"{self.address}/{uuid.uuid4().hex}"
        )
        with bounded_tasks(df.sparkSession):
            self._writer(df).mode("append").save(output_path)

    def replace_partitions(self, df: DataFrame) -> None:
        self._require_partitions()
        with bounded_tasks(df.sparkSession):
            self._writer(df).mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).save(self.address)

    def partitions(self) -> set:
        return set(self._folders())

    def leaves(self, partitions: Collection | None = None) -> set[tuple]:
        return set(self._leaf_folders(partitions))

    def read(self) -> DataFrame:
        if not self.exists():
            return self.no_rows()
        reader = self.spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", not self.partition_by
        )
        has_fallback = bool(self._free_text) and path_exists(
            self.spark, f"{self.address}/{self._free_text}={FALLBACK_PARTITION}"
        )
        return self._restored(reader.load(self.address, self._format), has_fallback)

    def read_partitions(self, values: Collection) -> DataFrame:
        return self._read_folders(
            [path for value, path in self._folders().items() if value in values],
            FALLBACK_PARTITION in values,
        )

    def read_leaves(self, leaves: Collection[tuple]) -> DataFrame:
        return self._read_folders(
            self._paths_of(leaves),
            any(leaf[0] == FALLBACK_PARTITION for leaf in leaves),
        )

    def _replace_with_no_rows(self, leaves: Collection[tuple]) -> None:
        empty_df = create_local_df(
            self.spark, [], drop_fields(self._stored_schema, *self.partition_by)
        )
        for path in self._paths_of(leaves):
            empty_df.write.save(path, self._format, mode="overwrite")

    def _read_folders(self, paths: Collection[str], has_fallback: bool) -> DataFrame:
        if not paths:
            return self.no_rows()
        stored_df = read_subfolders(
            self.spark, self.address, paths, self._stored_schema, self._format
        )
        return self._restored(stored_df, has_fallback)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = (
            self._as_stored(df)
            .write.format(self._format)
            .options(**self._file_options(self._format))
        )
        return writer.partitionBy(*self.partition_by)

    def _folders(self) -> dict:
        """Map each partition value to its directory path."""
        paths = list_partition_paths(self.spark, self.address, self.partition_by[:1])
        return {self._leaf(raw_values)[0]: path for raw_values, path in paths.items()}

    def _leaf_folders(self, partitions: Collection | None) -> dict[tuple, str]:
        selected_paths = {
            value: path
            for value, path in self._folders().items()
            if partitions is None or value in partitions
        }
        if not (subpartition_columns := self.partition_by[1:]):
            return {(value,): path for value, path in selected_paths.items()}
        return {
            self._leaf([value, *raw_values]): path
            for value, parent_path in selected_paths.items()
            for raw_values, path in list_partition_paths(
                self.spark, parent_path, subpartition_columns
            ).items()
        }

    def _paths_of(self, leaves: Collection[tuple]) -> list[str]:
        return [
            path
            for leaf, path in self._leaf_folders({leaf[0] for leaf in leaves}).items()
            if leaf in leaves
        ]

    @property
    def _format(self) -> str:
        return self.place.file_format or "parquet"


class CatalogTable(Table):
    """A Spark catalog table, created if missing with its storage location's settings or the catalog defaults."""

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.address)

    def create(self) -> None:
        if not self.exists():
            self.place.create_namespace(self.spark)
            writer = self._as_stored(self.no_rows()).writeTo(self.address)
            if self.place.file_format:
                writer = writer.using(self.place.file_format).options(
                    **self._file_options(self.place.file_format)
                )
            if self.place.root:
                writer = writer.tableProperty(
                    "location", f"{self.place.root.rstrip('/')}/{self.name}"
                )
            (
                writer.partitionedBy(*self.partition_by)
                if self.partition_by
                else writer
            ).create()

    def append(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def replace_partitions(self, df: DataFrame) -> None:
        self._require_partitions()
        setting = "spark.sql.sources.partitionOverwriteMode"
        if df.sparkSession.conf.get(setting).lower() != "dynamic":
            raise RuntimeError(
                f"Set {setting}=dynamic; otherwise this write would empty all of {self.address}."
            )
        self._insert(df, overwrite=True)

    def partitions(self) -> set:
        return {leaf[0] for leaf in self._all_leaves()}

    def leaves(self, partitions: Collection | None = None) -> set[tuple]:
        return {
            leaf
            for leaf in self._all_leaves()
            if partitions is None or leaf[0] in partitions
        }

    def read(self) -> DataFrame:
        return self._read_where(F.lit(True))

    def read_partitions(self, values: Collection) -> DataFrame:
        return self._read_where(null_safe_isin(self.partition_by[0], values))

    def read_leaves(self, leaves: Collection[tuple]) -> DataFrame:
        def to_struct_literal(leaf: tuple) -> Column:
            values = zip(self.partition_by, leaf, strict=True)
            return F.struct(
                *(
                    F.lit(value).cast(self.schema[name].dataType).alias(name)
                    for name, value in values
                )
            )

        leaf_filter = F.struct(*self.partition_by).isin(*map(to_struct_literal, leaves))
        return self._read_where(
            null_safe_isin(self.partition_by[0], {leaf[0] for leaf in leaves})
            & leaf_filter
        )

    def _replace_with_no_rows(self, leaves: Collection[tuple]) -> None:
        # In dynamic mode, some table formats treat an empty overwrite as a no-op, even with an explicit partition spec.
        session = with_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
        )
        partition_spec = ", ".join(f"`{column}` = ?" for column in self.partition_by)
        nulls = ", ".join(
            ["NULL"]
            * (len(session.table(self.address).columns) - len(self.partition_by))
        )
        for leaf in leaves:
            session.sql(
                f"INSERT OVERWRITE {self.address} PARTITION ({partition_spec}) SELECT {nulls} WHERE false",
                list(leaf),
            )
        self.spark.catalog.refreshTable(self.address)

    def _all_leaves(self) -> set[tuple]:
        """List the leaf partitions with SHOW PARTITIONS, falling back to a table scan if it is unsupported."""
        if not self.exists():
            return set()
        with suppress(AnalysisException):
            partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.address}").collect()
            return {
                self._leaf(parse_partition_values(path, len(self.partition_by)))
                for (path,) in partition_rows
            }
        return set(
            map(
                tuple,
                self.spark.table(self.address)
                .select(*self.partition_by)
                .distinct()
                .collect(),
            )
        )

    def _read_where(self, partition_filter: Column) -> DataFrame:
        if not self.exists():
            return self.no_rows()
        stored_df = self.spark.table(self.address)
        return self._restored(
            stored_df.where(partition_filter),
            _RAW_PARTITION_COLUMN in stored_df.columns,
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        self.create()
        columns = self.spark.table(self.address).columns
        with bounded_tasks(df.sparkSession):
            self._as_stored(df).select(*columns).write.insertInto(
                self.address, overwrite=overwrite
            )


@dataclass(frozen=True)
class StorageLocation:
    """A location for tables: either a directory or `catalog:<namespace>`.

    New tables use `file_format`, such as `orc` or `iceberg`. New catalog tables are stored under `root`, if set.
    """

    location: str
    root: str | None = None
    file_format: str | None = None

    @property
    def namespace(self) -> str | None:
        return (
            self.location.removeprefix(CATALOG_PREFIX)
            if self.location.startswith(CATALOG_PREFIX)
            else None
        )

    def table(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        *partition_by: str,
        well_formed: bool = False,
    ) -> Table:
        return (CatalogTable if self.namespace else FolderTable)(
            spark, self, name, schema, partition_by, well_formed
        )

    def create_namespace(self, spark: SparkSession) -> None:
        location_args = [self.root] if self.root else []
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}"
            + " LOCATION ?" * len(location_args),
            location_args,
        )

    def database_and_schema(self, spark: SparkSession) -> tuple[str, str]:
        """Return (catalog, namespace) for a catalog location, or (parent path, directory name) for a directory."""
        if self.namespace is None:
            parent, _, name = self.location.rstrip("/").rpartition("/")
            return parent, name
        catalog, dot, namespace = self.namespace.partition(".")
        return (
            (catalog, namespace)
            if dot
            else (spark.catalog.currentCatalog(), self.namespace)
        )


def open_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> Table:
    """Return the table `name` at `location`, which is a directory or `catalog:<namespace>`."""
    return StorageLocation(location).table(spark, name, schema, *partition_by)


def table_path(location: str, name: str, file_format: str = "parquet") -> str:
    if location.startswith(CATALOG_PREFIX):
        return f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
    return f"{location.rstrip('/')}/{name}.{file_format}"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Raises if a column is missing."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow avoids Python workers and gives Spark size statistics."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def partition_values(df: DataFrame, partition_column: Column | str) -> set:
    """Collect the distinct partition values in `df`. The result grows with the partition count, not the row count."""
    return {value for (value,) in df.select(partition_column).distinct().collect()}


def null_safe_isin(column: Column | str, values: Collection) -> Column:
    """Like `isin`, but also matches nulls if `values` contains None."""
    column = F.col(column) if isinstance(column, str) else column
    in_values = column.isin(sorted(value for value in values if value is not None))
    return in_values | column.isNull() if None in values else in_values
