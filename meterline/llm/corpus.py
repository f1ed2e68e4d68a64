"""Corpus table readers and document transformations shared by several operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.measures import coalesce_zero, total
from meterline.operators.skew import broadcast_if_small, rows_per_salt_bucket
from meterline.scratch import materialize_with_metric
from meterline.sources.tables import CATALOG_PREFIX, table_path

WORD = r"[^\x20\x09-\x0D]+"

_COPIES_PER_BLOCK = 1024


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from a folder or from `catalog:<namespace>`."""
    path = table_path(location, name)
    return (
        spark.read.table(path)
        if location.startswith(CATALOG_PREFIX)
        else spark.read.parquet(path)
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_words(text: Column | str = "text") -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(sanitize_text(text), F.lit(WORD), 0)


def row_key(*content_cols: Column | str) -> Column:
    """Build a join key from `doc_id` and a hash of `content_cols`, so null and duplicate ids join like any other."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(*content_cols))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: Column, max_examples: int
) -> DataFrame:
    """Sample the `text` and `label` of at most `max_examples` documents, with a pseudorandom sort key `draw`.

    Rows with a null label or id are dropped. Texts are deduplicated, keeping the maximum label on conflict.
    """
    doc_labels = (
        labels.select("doc_id", label.alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.groupBy(sanitize_text().alias("text")).agg(
        F.max("label").alias("label")
    )
    return examples.withColumn("draw", F.xxhash64("text"))


def resample_rows(docs: DataFrame, key: Column, counts: DataFrame) -> DataFrame:
    """Resample `docs` to match `counts`, which holds each `key`, its current `rows` and its target `copies`.

    Only keys whose count changes are joined. If they are small enough to broadcast, no text is shuffled. Skewed
    keys are deduplicated before the join, and their copies are generated across many tasks.
    """
    needs_dedup = (F.col("rows") > 1) & (F.col("copies") > 0)
    metrics = F.struct(
        F.bool_or(needs_dedup), total("rows"), coalesce_zero(F.max("rows"))
    )
    changed_keys, (has_duplicates, num_changed_rows, max_rows_per_key) = (
        materialize_with_metric(counts.filter("copies != rows"), metrics)
    )
    keyed_df = docs.select(key.alias("key"), F.struct("*").alias("row"))
    if max_rows_per_key > (
        skew_threshold := rows_per_salt_bucket(docs.sparkSession, num_changed_rows)
    ):
        keyed_df = _deduplicate_listed_keys(
            keyed_df, changed_keys.filter(F.col("rows") > skew_threshold)
        )
    joined_df = keyed_df.join(broadcast_if_small(changed_keys), "key", "left").fillna(
        1, ["rows", "copies"]
    )
    resampled_df = joined_df.filter(~needs_dedup).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    )
    if has_duplicates:
        resampled_df = resampled_df.drop("copies").unionByName(
            explode_copies(joined_df.filter(needs_dedup).dropDuplicates(["key"]))
        )
    return resampled_df.select("row.*")


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode each `key` into `copies` rows (at least 1), indexed from 0 as `copy`. Large counts span many tasks."""
    block_start = F.col("first")
    last_index = F.col("copies") - 1
    blocks = df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_BLOCK)))
    )
    repartitioned_df = blocks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key", "first"
    )
    copy_indices = F.sequence(
        block_start, F.least(block_start + _COPIES_PER_BLOCK - 1, last_index)
    )
    return repartitioned_df.withColumn("copy", F.explode(copy_indices)).drop(
        "first", "copies"
    )


def _deduplicate_listed_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep one row for each key in `keys_df`. Each task drops its own duplicates before the shuffle."""
    flagged_df = df.join(
        broadcast_if_small(keys_df.select("key", F.lit(True).alias("listed"))),
        "key",
        "left",
    )
    return (
        flagged_df.filter("listed IS NULL")
        .unionByName(flagged_df.filter("listed").dropDuplicates(["key"]))
        .drop("listed")
    )
