"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

If two fingerprints are within Hamming distance r, some bit pattern is within ceil(r / 2) of both. Each fingerprint
therefore emits every variant in a ball of that radius (2,081 for r = 3), and equal variants yield candidate pairs.

Variants are shuffled in bundles: one row represents all variants of a fingerprint that share a bit prefix (their
cell), and the task that receives the cell expands them. The prefix is 16 bits, which takes 137 rows for the 2,081
variants, or longer if the corpus needs more cells. If near duplicates skew a cell beyond one task's capacity, it is
split on further bits until it fits. In the worst case splitting stops at single-variant cells, whose size is bounded
by the number of fingerprints in one ball.
"""

from __future__ import annotations

import math
import re
from functools import cache, partial
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterline.llm.corpus import resample_rows, row_key
from meterline.llm.workers import map_texts, prepare_workers
from meterline.operators.graphs import connected_components
from meterline.operators.skew import join_lookup, with_group_aggregate
from meterline.scratch import materialize, materialize_with_metric
from meterline.sources.raw import union_all

SEED = 42
VARIANTS_PER_TASK = 2**20

_MIN_CELL_BITS = 16
_CELLS_PER_TASK = 4
_BITS_PER_SPLIT = 8
_FINGERPRINTS_PER_TASK = 20_000
_SHINGLES_PER_STEP = 2**16
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,500000}\S*", re.DOTALL)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Texts with no words have fingerprint 0 and are matched like any other. Duplicate rows are all returned. Rows with a
    null id are matched too, but `component_id` is null only if every id in the group is null. Long texts are hashed in
    full, tied bits are set to 0, other columns are ignored, and empty input gives empty output.
    """
    fingerprints_df = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    grouped_df = _with_component_min(fingerprints_df, "doc_id", max_distance)
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest `doc_id`, nulls last.

    Groups are defined as in `find_near_duplicate_groups`. Ties on id are broken by a hash of the text.
    """
    key = row_key("text")
    identity = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", key.alias("key"))
    keyed_df = docs.select(identity.alias("identity"), "text")
    fingerprints_df = materialize(
        with_fingerprints(keyed_df, shingle_words).drop("text")
    )
    grouped_df = _with_component_min(fingerprints_df, "identity", max_distance)
    keep_flag = (F.col("identity") == F.col("least")).cast("int")
    counts_df = grouped_df.groupBy("identity.key").agg(
        F.count("*").alias("rows"), F.max(keep_flag).alias("copies")
    )
    return resample_rows(docs, key, counts_df)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, the 64-bit SimHash of `text`: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words is
    treated as a single shingle.
    """
    simhash_fn = partial(_simhash_batch, shingle_words=shingle_words)
    return docs.withColumn(
        "fingerprint", map_texts(docs.sparkSession, simhash_fn, "long", "text")
    )


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    variants_per_task: int = VARIANTS_PER_TASK,
) -> DataFrame:
    """Return (`source`, `target`) edges with the same connected components as all pairs within `max_distance`."""
    radius = math.ceil(max_distance / 2)
    distinct_df, num_distinct = materialize_with_metric(
        fingerprints_df.select("fingerprint").distinct(), F.count("*")
    )
    repartitioned_df = distinct_df.repartition(
        num_distinct // _FINGERPRINTS_PER_TASK + 1, "fingerprint"
    )
    num_tasks = num_distinct * _hamming_ball_size(64, radius) // variants_per_task + 1
    cell_bits = max((num_tasks * _CELLS_PER_TASK).bit_length(), _MIN_CELL_BITS)
    bundles_df = _build_variant_bundles(
        repartitioned_df, radius, cell_bits, variants_per_task
    )
    bucketed_df = bundles_df.withColumn(
        "task", F.pmod(F.xxhash64("cell"), F.lit(num_tasks)).cast("int")
    ).drop("cell")
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def find_task_edges(bundles: pa.Table) -> pa.Table:
        return _reduce_to_star_edges(
            *_verify_candidate_pairs(
                *_find_colliding_variants(bundles, radius), max_distance
            )
        )

    prepare_workers(fingerprints_df.sparkSession)
    return (
        bucketed_df.repartitionById(num_partitions, "task")
        .groupBy("task")
        .applyInArrow(find_task_edges, "source long, target long")
    )


def _with_component_min(
    fingerprints_df: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Add `least`, the minimum of `column` in each row's connected component. Fingerprints are deduplicated first."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(column).alias("own"), F.count("*").alias("rows")
        )
    )
    roots_df = connected_components(find_hamming_edges(distinct_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_min_df = with_group_aggregate(
        components_df, "root", "least", F.col("own"), F.min
    )
    lookup_df = with_min_df.filter(
        (F.col("rows") > 1) | ~F.col("least").eqNullSafe(F.col("own"))
    ).select("fingerprint", "least")
    return join_lookup(fingerprints_df, lookup_df, ["fingerprint"], "left").withColumn(
        "least", F.coalesce("least", column)
    )


def _build_variant_bundles(
    fingerprints_df: DataFrame, radius: int, cell_bits: int, variants_per_task: int
) -> DataFrame:
    """Return one bundle per (`fingerprint`, `cell`), splitting skewed cells on longer prefixes.

    `flips` is the XOR mask that maps the fingerprint into the cell; `open_bits` is the number of low bits left to expand.
    """
    flips, completed_dfs = F.col("flips"), []
    pending_df = fingerprints_df.withColumn("flips", F.lit(0).cast("long"))
    prev_open_bits = 64
    for open_bits in [*range(64 - cell_bits, 0, -_BITS_PER_SPLIT), 0]:
        masks = (
            _hamming_ball_masks(prev_open_bits - open_bits, radius)
            << np.uint64(open_bits)
        ).view(np.int64)
        exploded_df = pending_df.withColumn("mask", F.explode(F.lit(masks))).withColumn(
            "flips", flips + F.col("mask")
        )
        cell = F.shiftrightunsigned(
            F.col("fingerprint").bitwiseXOR(flips), open_bits
        ).alias("cell")
        bundles_df = exploded_df.filter(F.bit_count(flips) <= radius).select(
            cell,
            "fingerprint",
            "flips",
            F.lit(open_bits).cast("byte").alias("open_bits"),
        )
        num_variants = F.lit(
            [
                _hamming_ball_size(open_bits, radius - flipped)
                for flipped in range(radius + 1)
            ]
        )[F.bit_count(flips)]
        cell_sizes_df = bundles_df.groupBy("cell").agg(
            F.sum(num_variants).alias("variants")
        )
        skewed_df, num_skewed = materialize_with_metric(
            cell_sizes_df.filter(F.col("variants") > variants_per_task), F.count("*")
        )
        if not num_skewed or not open_bits:
            break
        flagged_df = join_lookup(bundles_df, skewed_df, ["cell"], "left")
        completed_dfs.append(flagged_df.filter(F.isnull("variants")).drop("variants"))
        pending_df = flagged_df.filter(F.isnotnull("variants")).drop("variants")
        prev_open_bits = open_bits
    return union_all([*completed_dfs, bundles_df])


def _find_colliding_variants(
    bundles: pa.Table, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the bundles and return every occurrence of a duplicated variant, with its source fingerprint."""
    fingerprints, flips = (
        bundles[name].to_numpy().view(np.uint64) for name in ("fingerprint", "flips")
    )
    ball_keys = bundles["open_bits"].to_numpy().astype(int) * (radius + 1) + (
        radius - np.bitwise_count(flips)
    )
    variants, sources = [], []
    for ball_key in np.unique(ball_keys).tolist():
        in_group = ball_keys == ball_key
        masks = _hamming_ball_masks(*divmod(ball_key, radius + 1))
        variants.append(
            ((fingerprints[in_group] ^ flips[in_group])[:, None] ^ masks).ravel()
        )
        sources.append(fingerprints[in_group].repeat(len(masks)))
    variants = np.concatenate(variants)
    sources = np.concatenate(sources)
    order = np.argsort(variants)
    duplicate_indices = np.flatnonzero(np.diff(variants[order]) == 0)
    collision_indices = order[np.union1d(duplicate_indices, duplicate_indices + 1)]
    return variants[collision_indices], sources[collision_indices]


def _verify_candidate_pairs(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each source fingerprint of a variant with the source nearest to that variant.

    Returns the distinct fingerprints and the index pairs that are within `max_distance`.

    One pair per source is enough to preserve connectivity. Two matching fingerprints share a variant within
    floor(max_distance / 2) of one of them, so the source nearest to that variant matches all of its other sources.
    """
    fingerprints, indices = np.unique(sources, return_inverse=True)
    order = np.lexsort((indices, np.bitwise_count(variants ^ sources), variants))
    variants = variants[order]
    indices = indices[order]
    nearest = indices[np.searchsorted(variants, variants)]
    pairs = np.stack(
        np.divmod(
            np.unique(indices * len(fingerprints) + nearest), max(len(fingerprints), 1)
        )
    )
    return (
        fingerprints,
        pairs[
            :,
            np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
            <= max_distance,
        ],
    )


def _reduce_to_star_edges(fingerprints: np.ndarray, pairs: np.ndarray) -> pa.Table:
    """Reduce a task's pairs to at most one edge per fingerprint, pointing to its component's root (lowest index)."""
    roots = np.arange(len(fingerprints))
    while (pair_roots := roots[pairs]).size and (pair_roots[0] != pair_roots[1]).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(fingerprints))
    signed = fingerprints.view(np.int64)
    return pa.table(
        {"source": signed[is_non_root], "target": signed[roots[is_non_root]]}
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flipped) for flipped in range(radius + 1))


@cache
def _hamming_ball_masks(bits: int, radius: int) -> np.ndarray:
    """Return all masks that set at most `radius` of the lowest `bits` bits."""
    bit_masks = [1 << bit for bit in range(bits)]
    return np.array(
        [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bit_masks, size)
        ],
        np.uint64,
    )


def _simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [_simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()],
        pa.int64(),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_shingle = list(islice(words, shingle_words))
    shifted = (
        islice(word_iter, offset, None)
        for offset, word_iter in enumerate(
            tee(chain(first_shingle, words), len(first_shingle))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), ">u8")):
        votes += 2 * np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(hash_batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)
