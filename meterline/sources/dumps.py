"""Read and write CSV dumps of the cluster manager's application list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.schemas import CLUSTER_APPS

# RFC 4180 with a header: embedded quotes are doubled, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes the two only
# if `nullValue` is set to a non-empty string.
_NULL_SENTINEL = "\x00null\x00"


def write_app_dump(apps: DataFrame, output_dir: str) -> None:
    """Write applications as CSV files to a new directory."""
    apps.select(*CLUSTER_APPS.names).write.options(**_CSV_OPTIONS).csv(
        output_dir, lineSep="\n"
    )


def read_app_dumps(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read CSV dumps, mapping columns by position rather than by header name and failing on malformed rows.

    Names may span lines, so each file is read by one task. If `line_end` is None, it is detected per file.
    """
    reader = spark.read.schema(CLUSTER_APPS).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        lineSep=line_end,
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
    )
