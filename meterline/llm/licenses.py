"""Detect license notices and license texts in documents, using only DataFrame functions.

Texts are split into overlapping windows of shingles. Each window's MinHash bands are joined to the templates' bands to
find candidates, then each candidate template's containment in a span of the document is computed exactly. Matching
ignores case, punctuation, comment markers and line breaks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.corpus import sanitize_text
from meterline.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from meterline.operators.skew import broadcast_if_small

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STEP = 7

# Maximum span length relative to the template, so that two different notices cannot combine to match a third.
SPAN_LENGTH_FACTOR = 1.5


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per document and template where a span of the document's `text` reaches `min_containment`.

    `templates` has `license`, `kind` and `text`, and defaults to common licenses. The result has `doc_id`, `license`
    and `kind`, plus the best span's `containment` (the fraction of the template's shingles it contains) and 1-based
    `first_word` and `last_word`. Ties go to the earliest span. The false negative probability is at most
    `max_miss_rate`, and there are no false positives.

    Null texts, and texts or templates under three words, never match. Long texts are not truncated. All matching
    templates are reported. Duplicate rows are reported once, and null ids are treated like any other id. Other columns
    are ignored, and empty input gives an empty result.
    """
    templates = (
        create_templates_df(docs.sparkSession) if templates is None else templates
    )
    keyed_templates = templates.select(
        F.xxhash64("license", "kind", "text").alias("template"),
        "license",
        "kind",
        "text",
    )
    template_shingles = (
        _explode_shingles(keyed_templates).drop("text", "start").distinct()
    )
    template_shingles = template_shingles.withColumn(
        "wanted", F.count("*").over(Window.partitionBy("template"))
    )
    num_bands = compute_num_bands(min_containment, max_miss_rate)

    keyed_docs = docs.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("digest")
    )
    collisions = _minhash_windows(keyed_docs, num_bands).join(
        broadcast_if_small(_minhash_templates(keyed_templates, num_bands)), "least"
    )
    candidates = collisions.select("digest", "template").distinct()
    candidates_by_doc = candidates.groupBy("digest").agg(
        F.collect_list("template").alias("retrieved")
    )

    doc_shingles = _explode_shingles(
        keyed_docs.join(broadcast_if_small(candidates_by_doc), "digest")
    )
    shared_shingles = doc_shingles.join(
        broadcast_if_small(template_shingles), "shingle"
    ).filter("array_contains(retrieved, template)")
    sorted_hits = F.sort_array(F.collect_set(F.struct("start", "shingle"))).alias(
        "hits"
    )
    pairs = shared_shingles.groupBy(
        "doc_id", "digest", "template", "license", "kind", "wanted"
    ).agg(sorted_hits)
    matches = pairs.select(
        "doc_id", "license", "kind", F.inline(F.array(_best_matching_span()))
    ).drop("earliness")
    return matches.filter(F.col("containment") >= min_containment)


def create_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> DataFrame:
    rows = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in template._asdict().items())
        )
        for template in templates
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def compute_num_bands(min_containment: float, max_miss_rate: float) -> int:
    """Return the number of single-hash bands needed to retrieve a contained template, wherever its shingles occur.

    Suppose the text contains c of the template's m shingles. The union of the template and the c windows of w shingles
    that cover them has at most m + c (w - 1) shingles. If the union's minimum hash belongs to one of the c, it is the
    MinHash of both the template and a window. So a band collides with probability at least 1 / (w - 1 + m / c).
    """
    collision_prob = 1 / (WINDOW_SHINGLES - 1 + 1 / min_containment)
    return math.ceil(math.log(max_miss_rate) / math.log(1 - collision_prob))


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text()), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingle_starts(step: int) -> Column:
    """Return every `step`-th shingle start index in `words`, or null if there are too few words for a shingle."""
    last_start = F.size("words") - SHINGLE_WORDS
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(step)))


def _shingle_at(start: Column) -> list[Column]:
    return [F.get("words", start + offset) for offset in range(SHINGLE_WORDS)]


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per `shingle`, with its `start` index."""
    positions = df.withColumn("words", _tokenize()).withColumn(
        "start", F.explode(_shingle_starts(1))
    )
    return positions.withColumn(
        "shingle", F.concat_ws(" ", *_shingle_at(F.col("start")))
    ).drop("words")


def _best_matching_span() -> Column:
    """Return the span with the highest containment, among those that start where a run of consecutive `hits` starts."""
    hits = F.col("hits")
    span_length = F.ceil(SPAN_LENGTH_FACTOR * F.col("wanted")).cast("int")

    def score_span(hit: Column, index: Column) -> Column:
        span_hits = F.filter(
            F.slice(hits, index + 1, span_length),
            lambda other: other["start"] < hit["start"] + span_length,
        )
        span = F.struct(
            (F.size(F.array_distinct(span_hits["shingle"])) / F.col("wanted")).alias(
                "containment"
            ),
            (-hit["start"]).alias("earliness"),
            (hit["start"] + 1).alias("first_word"),
            (F.array_max(span_hits["start"]) + SHINGLE_WORDS).alias("last_word"),
        )
        return F.when(
            ~F.get(hits, index - 1)["start"].eqNullSafe(hit["start"] - 1), span
        )

    return F.array_max(F.transform(hits, score_span))


def _with_band_seeds(df: DataFrame, num_bands: int) -> DataFrame:
    return df.withColumn(
        "seed",
        F.explode(F.array(*(F.xxhash64(F.lit(band)) for band in range(num_bands)))),
    )


def _band_hash(shingle: str) -> Column:
    """Hash a shingle with the band's `seed`. Hashes differ across bands, so the hash alone is the join key."""
    return F.xxhash64(F.col(shingle).bitwiseXOR(F.col("seed")))


def _minhash_templates(templates: DataFrame, num_bands: int) -> DataFrame:
    positions = templates.withColumn("words", _tokenize()).withColumn(
        "start", F.explode(_shingle_starts(1))
    )
    shingles = positions.select(
        "template", F.xxhash64(*_shingle_at(F.col("start"))).alias("shingle")
    )
    signatures = _with_band_seeds(shingles, num_bands).groupBy("template", "seed")
    return signatures.agg(F.min(_band_hash("shingle")).alias("least")).drop("seed")


def _minhash_windows(docs: DataFrame, num_bands: int) -> DataFrame:
    """Return one MinHash per window and band. Rows stream into the join in one codegen loop, never materialized."""
    windows = docs.select("digest", _tokenize().alias("words")).withColumn(
        "start", F.explode(_shingle_starts(WINDOW_STEP))
    )
    shingle_cols = [f"shingle_{offset}" for offset in range(WINDOW_SHINGLES)]
    # Pad the last window with the text's last shingle. The inline generator keeps hashing out of the per-band loop.
    last_start = F.size("words") - SHINGLE_WORDS
    hashes = [
        F.xxhash64(*_shingle_at(F.least(F.col("start") + offset, last_start)))
        for offset in range(WINDOW_SHINGLES)
    ]
    hashed = windows.select(
        "digest", F.inline(F.array(F.struct(*hashes))).alias(*shingle_cols)
    )
    return _with_band_seeds(hashed, num_bands).select(
        "digest", F.least(*map(_band_hash, shingle_cols)).alias("least")
    )
