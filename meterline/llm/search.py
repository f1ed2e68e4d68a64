"""Exact top-k inner product search over a pivot-distance index (based on iDistance, Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are hash-partitioned into
cells of bounded size, sorted by distance and split into annuli. By the triangle inequality, the distance between a
query and a vector is at least the difference of their pivot distances, which gives an upper bound on their inner
product. A query scans annuli in descending order of that bound and stops once it falls below the k-th best score.

The search has two phases. Each query first probes its home cell, one cell of its nearest pivot. The k-th best score
found there is the threshold for pruning the other cells, and queries are routed to the remaining ones in blocks.
How much is pruned depends on the data; the result is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from meterline.llm.workers import share
from meterline.scratch import materialize, materialize_with_metric

_SAMPLE_PER_PIVOT = 16
_KMEANS_ITERATIONS = 5
_QUERIES_PER_BLOCK = 1024
# Loosens every upper bound by a margin well above floating-point rounding error.
_BOUND_TOLERANCE = 1e-6

_MIN_SCORE = {"long": -(2**63), "double": -math.inf}
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class PivotStats:
    """Per-pivot statistics: number of `cells`, min (`inner`) and max (`outer`) distance, and max norm (`longest`)."""

    pivots: np.ndarray
    cells: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """Vector index. `cells` has one row per (`pivot`, `cell`), with `ids`, `distances` and `vectors` sorted by distance."""

    cells: DataFrame
    directory: Broadcast[PivotStats]
    component: str

    @classmethod
    def build(
        cls, vectors: DataFrame, max_pivots: int = 1024, cell_rows: int = 8192
    ) -> PivotIndex:
        """Build an index from the `vec_id` and `embedding` columns, sampling 16 vectors per pivot to fit the pivots.

        Integer embeddings give exact scores, provided the scores fit in 64 bits. Rows with a null id, a null vector, or
        a null or non-finite component are dropped. All other rows are indexed, including duplicate rows and ids.
        Shorter vectors are zero-padded. Other columns are ignored, and searching an empty index returns no rows.
        """
        is_integral = isinstance(
            vectors.schema["embedding"].dataType.elementType, IntegralType
        )
        element_type = "long" if is_integral else "double"
        metrics = F.struct(F.count("*"), F.max(F.size("embedding")))
        valid_df, (count, width) = materialize_with_metric(
            _filter_valid_vectors(vectors, element_type), metrics
        )
        width, num_pivots = max(width or 0, 1), max(
            min(max_pivots, math.isqrt(count) // 4), 1
        )
        sample = (
            valid_df.orderBy(F.xxhash64("vec_id", "embedding"))
            .limit(num_pivots * _SAMPLE_PER_PIVOT)
            .toArrow()
        )
        pivots = _fit_pivots(
            _to_matrix(sample["embedding"].combine_chunks(), width).astype(float),
            num_pivots,
        )

        assigned_df = materialize(
            _assign_pivots(valid_df, share(vectors.sparkSession, pivots))
        )
        agg_exprs = [
            F.ceil(F.count("*") / cell_rows),
            F.min("distance"),
            F.max("distance"),
            F.max("length"),
        ]
        stats_matrix = np.zeros((len(agg_exprs), len(pivots)))
        for pivot, *agg_values in (
            assigned_df.groupBy("pivot").agg(*agg_exprs).collect()
        ):
            stats_matrix[:, pivot] = agg_values
        stats = PivotStats(pivots, stats_matrix[0].astype(np.int64), *stats_matrix[1:])

        def pack_cell(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("distance", "ascending"), ("vec_id", "ascending")])
            arrays = {
                "ids": rows["vec_id"].to_numpy(),
                "distances": rows["distance"].to_numpy(),
            }
            matrix = _to_matrix(rows["embedding"].combine_chunks(), width)
            return pa.table(
                _build_block_batch(
                    rows["pivot"][0].as_py(),
                    rows["cell"][0].as_py(),
                    **arrays,
                    vectors=matrix,
                )
            )

        bucketed_df = assigned_df.withColumn(
            "cell", F.pmod(F.xxhash64("number"), F.lit(stats.cells)[F.col("pivot")])
        )
        schema = f"pivot long, cell long, ids array<long>, distances array<double>, vectors array<{element_type}>"
        cells_df = materialize(
            bucketed_df.groupBy("pivot", "cell").applyInArrow(pack_cell, schema)
        )
        return cls(cells_df, share(vectors.sparkSession, stats), element_type)

    def search(
        self, queries: DataFrame, k: int, skip_own: bool = True, annulus_rows: int = 256
    ) -> DataFrame:
        """Return the top `k` inner products per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

        `queries` has the same schema as the indexed vectors, and invalid rows are dropped by the same rules. Each row
        gets its own results, including duplicates. Ties are broken by the smaller id. With `skip_own`, vectors with
        the query's own id are excluded. If there are fewer than `k` candidates, all are returned.
        """
        queries_df = materialize(
            _filter_valid_vectors(queries, self.component).withColumn(
                "draw", F.xxhash64("number")
            )
        )
        default_floors = {
            "floor": F.lit(_MIN_SCORE[self.component]),
            "floor_id": F.lit(_MAX_ID),
        }
        unbounded_df = queries_df.withColumns(default_floors)
        home_hits_df = materialize(
            _select_top_k(
                self._probe(
                    self._send(unbounded_df, home=True), k, skip_own, annulus_rows
                ),
                k,
            )
        )

        floors_df = home_hits_df.filter(F.col("rank") == k).selectExpr(
            "number", "score AS floor", "vec_id AS floor_id"
        )
        coalesced_floors = {
            name: F.coalesce(name, default) for name, default in default_floors.items()
        }
        bounded_df = queries_df.join(floors_df, "number", "left").withColumns(
            coalesced_floors
        )
        other_hits_df = self._probe(
            self._send(bounded_df, home=False), k, skip_own, annulus_rows
        )
        return _select_top_k(
            home_hits_df.drop("rank").unionByName(other_hits_df), k
        ).drop("number")

    def _send(self, queries: DataFrame, home: bool) -> DataFrame:
        """Route query blocks to their home cell if `home`, else to all other cells whose bound reaches their `floor`."""
        broadcast_stats = self.directory

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), _QUERIES_PER_BLOCK):
                    yield from _route_queries(
                        batch.slice(offset, _QUERIES_PER_BLOCK),
                        broadcast_stats.value,
                        home,
                    )

        id_fields = "numbers array<long>, query_ids array<long>, floor_ids array<long>"
        value_fields = (
            f"floors array<{self.component}>, queries array<{self.component}>"
        )
        return queries.mapInArrow(
            route_batches, f"pivot long, cell long, {id_fields}, {value_fields}"
        )

    def _probe(
        self, blocks_df: DataFrame, k: int, skip_own: bool, annulus_rows: int
    ) -> DataFrame:
        broadcast_stats = self.directory

        def probe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in batch.to_struct_array():
                    yield _search_cell(
                        pair,
                        broadcast_stats.value.pivots[pair["pivot"].as_py()],
                        k,
                        skip_own,
                        annulus_rows,
                    )

        pairs_df = blocks_df.join(self.cells.hint("merge"), ["pivot", "cell"])
        return pairs_df.mapInArrow(
            probe_batches,
            f"number long, query_id long, vec_id long, score {self.component}",
        )


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector is non-null and all its components are finite."""
    return F.forall(
        vector,
        lambda value: F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False)),
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Drop invalid rows and add a unique row id, `number`, which is stable only after materialization."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    valid_df = typed_df.filter(F.isnotnull("vec_id") & is_finite("embedding"))
    return valid_df.withColumn("number", F.monotonically_increasing_id())


def _select_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select(
        "number", "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _assign_pivots(vectors: DataFrame, pivots: Broadcast[np.ndarray]) -> DataFrame:
    @F.arrow_udf("struct<pivot: long, distance: double, length: double>")
    def find_nearest_pivot(embeddings: pa.Array) -> pa.Array:
        points = _to_matrix(embeddings, pivots.value.shape[1]).astype(float)
        chunks = np.array_split(points, len(points) // _QUERIES_PER_BLOCK + 1)
        nearest = np.concatenate(
            [
                _pairwise_distances(chunk, pivots.value).argmin(axis=1)
                for chunk in chunks
            ]
        )
        distances, norms = (
            np.linalg.norm(rows, axis=1)
            for rows in (points - pivots.value[nearest], points)
        )
        return pa.StructArray.from_arrays(
            [nearest, distances, norms], ["pivot", "distance", "length"]
        )

    return vectors.withColumn("key", find_nearest_pivot("embedding")).select(
        "number", "vec_id", "embedding", "key.*"
    )


def _route_queries(
    batch: pa.RecordBatch, stats: PivotStats, home: bool
) -> Iterator[pa.RecordBatch]:
    row_ids, ids, row_hashes, floors, floor_ids = (
        batch[name].to_numpy()
        for name in ("number", "vec_id", "draw", "floor", "floor_id")
    )
    queries = _to_matrix(batch["embedding"], stats.pivots.shape[1])
    payload = {
        "numbers": row_ids,
        "query_ids": ids,
        "floor_ids": floor_ids,
        "floors": floors,
        "queries": queries,
    }
    pivot_distances = _pairwise_distances(queries.astype(float), stats.pivots)
    nearest = np.where(stats.cells > 0, pivot_distances, np.inf).argmin(axis=1)
    is_candidate = (
        _score_upper_bounds(
            queries, pivot_distances, stats.inner, stats.outer, stats.longest
        )
        >= floors[:, None]
    )
    for pivot, num_cells in enumerate(stats.cells.tolist()):
        for cell in range(num_cells):
            is_home = (nearest == pivot) & (row_hashes % num_cells == cell)
            if (
                route_mask := is_home if home else is_candidate[:, pivot] & ~is_home
            ).any():
                yield _build_block_batch(
                    pivot,
                    cell,
                    **{name: values[route_mask] for name, values in payload.items()},
                )


def _search_cell(
    pair: pa.StructScalar, pivot: np.ndarray, k: int, skip_own: bool, annulus_rows: int
) -> pa.RecordBatch:
    """Search one cell for one block of queries."""
    ids, distances, vectors = (
        pair[name].values.to_numpy() for name in ("ids", "distances", "vectors")
    )
    row_ids, query_ids, floor_ids, floors, queries = (
        pair[name].values.to_numpy()
        for name in ("numbers", "query_ids", "floor_ids", "floors", "queries")
    )
    vectors, queries = vectors.reshape(len(ids), -1), queries.reshape(
        len(query_ids), -1
    )
    starts = np.arange(0, len(ids), annulus_rows)
    outer_radii, max_norms = (
        np.maximum.reduceat(values, starts)
        for values in (distances, np.linalg.norm(vectors, axis=1))
    )
    bounds = _score_upper_bounds(
        queries,
        _pairwise_distances(queries.astype(float), pivot[None]),
        distances[starts],
        outer_radii,
        max_norms,
    )

    top_k = _TopKHits(k, floors.copy(), floor_ids.copy())
    for annuli in np.argsort(-bounds, axis=1, kind="stable").T:
        is_active = bounds[np.arange(len(queries)), annuli] >= top_k.floors
        if not is_active.any():
            break
        for annulus in np.unique(annuli[is_active]):
            query_indices = np.flatnonzero(is_active & (annuli == annulus))
            annulus_slice = slice(starts[annulus], starts[annulus] + annulus_rows)
            scores = _inner_products(queries[query_indices], vectors[annulus_slice])
            rows, columns = np.nonzero(scores >= top_k.floors[query_indices, None])
            allowed = (
                query_ids[query_indices[rows]] != ids[annulus_slice][columns]
            ) | (not skip_own)
            top_k.add(
                query_indices[rows][allowed],
                ids[annulus_slice][columns][allowed],
                scores[rows, columns][allowed],
            )
    query_columns = {
        "number": row_ids[top_k.queries],
        "query_id": query_ids[top_k.queries],
    }
    return pa.record_batch(
        {**query_columns, "vec_id": top_k.ids, "score": top_k.scores}
    )


class _TopKHits:
    """Tracks the top `k` hits for each query in a block, and the score thresholds (`floors`) that new hits must meet.

    A hit that ties its threshold must also have an id of at most `floor_ids`, which avoids sorting large numbers of
    duplicate vectors.
    """

    def __init__(self, k: int, floors: np.ndarray, floor_ids: np.ndarray) -> None:
        self.k = k
        self.floors = floors
        self.floor_ids = floor_ids
        self.queries = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, floors.dtype)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        qualifies = (scores > self.floors[queries]) | (ids <= self.floor_ids[queries])
        if not qualifies.any():
            return
        hits = (queries[qualifies], ids[qualifies], scores[qualifies])
        queries, ids, scores = map(
            np.append, (self.queries, self.ids, self.scores), hits
        )
        order = np.lexsort((ids, -scores, queries))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            queries[order], queries[order]
        )
        top_indices = order[ranks <= self.k]
        kth_indices = order[ranks == self.k]
        self.floors[queries[kth_indices]], self.floor_ids[queries[kth_indices]] = (
            scores[kth_indices],
            ids[kth_indices],
        )
        self.queries, self.ids, self.scores = (
            queries[top_indices],
            ids[top_indices],
            scores[top_indices],
        )


def _score_upper_bounds(
    queries: np.ndarray,
    pivot_distances: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    longest: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus.

    Derived from 2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2 and the Cauchy-Schwarz inequality, dot(q, x) <= |q| |x|.
    """
    query_norms = np.linalg.norm(queries, axis=1)[:, None]
    min_distances = np.maximum(
        np.maximum(pivot_distances - outer_radii, inner_radii - pivot_distances), 0
    )
    bounds = np.minimum(
        (query_norms**2 + longest**2 - min_distances**2) / 2, query_norms * longest
    )
    return bounds + _BOUND_TOLERANCE * (query_norms + longest + outer_radii) ** 2


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products. Integers use the much faster floating-point multiplication whenever it is exact."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2**53:
        return (left @ right.T).astype(vectors.dtype)
    return queries @ vectors.T


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit up to `count` pivots with a few iterations of k-means."""
    pivots = (
        np.unique(sample[:count], axis=0)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [
                _pairwise_distances(chunk, pivots).argmin(axis=1)
                for chunk in np.array_split(sample, 16)
            ]
        )
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding or truncating each row to `width`."""
    values = list_array.flatten().to_numpy()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros(
        (len(list_array), max(width, lengths.max(initial=0))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _build_block_batch(pivot: int, cell: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch with each array flattened into a list column."""
    list_columns = {
        name: pa.ListArray.from_arrays([0, values.size], values.ravel())
        for name, values in arrays.items()
    }
    return pa.record_batch({"pivot": [pivot], "cell": [cell], **list_columns})
