from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterline.llm import search
from meterline.llm.queries import nearest_embeddings
from meterline.llm.search import PivotIndex
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.texts import reference_rows, write_corpus


def vectors(spark, rows, element_type=pa.int64()):
    ids, embeddings = zip(*rows)
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(embeddings, pa.list_(element_type)),
        }
    )
    colliding_columns = ["pivot", "cell", "score", "floor", "number"]
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(colliding_columns, F.lit("own"))
    )


def brute_force(matrix, queries, k):
    expected = []
    for query in queries:
        scores = (matrix @ matrix[query]).tolist()
        top_k = sorted(
            (vec_id for vec_id in range(len(matrix)) if vec_id != query),
            key=lambda vec_id: -scores[vec_id],
        )[:k]
        expected += [
            (query, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return expected


def clustered(rng, count=900):
    centroids = rng.normal(size=(6, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1)[:, None]
    return centroids[np.arange(count) % 6] + rng.normal(size=(count, 8)) * 9


SHAPES = {
    "clusters": lambda rng: clustered(rng).astype(np.int64),
    "ties": lambda rng: rng.integers(-1, 2, (900, 3)),
    "a third copies": lambda rng: rng.integers(-99, 99, (900, 16))[
        np.where(np.arange(900) % 3, np.arange(900), 0)
    ],
    "uneven lengths": lambda rng: rng.integers(-9, 9, (900, 4))
    * rng.integers(0, 500, (900, 1)),
    "beyond floating point": lambda rng: 2**30 + rng.integers(0, 3, (900, 4)),
    "fractions": lambda rng: rng.normal(size=(900, 6)),
}


@pytest.mark.parametrize("shape", SHAPES)
def test_search_matches_brute_force(large, shape):
    matrix = SHAPES[shape](np.random.default_rng(1))
    df = vectors(large, enumerate(matrix.tolist()), pa.from_numpy_dtype(matrix.dtype))
    index = PivotIndex.build(df, cell_rows=60)
    result_df = index.search(df.filter("vec_id % 20 = 0"), 7, annulus_rows=8)
    assert_same_rows(
        collect_sorted(result_df), brute_force(matrix, range(0, 900, 20), 7)
    )
    assert index.cells.agg(
        F.sum(F.size("ids")), F.max(F.size("ids")) < 120
    ).first() == (900, True)


def test_bounds_prune_most_annuli_for_clustered_vectors(spark, monkeypatch):
    matrix = clustered(np.random.default_rng(1)).astype(np.int64)
    index = PivotIndex.build(vectors(spark, enumerate(matrix.tolist())))
    kth_score = float(brute_force(matrix, [0], 5)[-1][-1])
    scored_counts = []
    monkeypatch.setattr(
        search,
        "_inner_products",
        lambda queries, annulus: scored_counts.append(len(annulus))
        or queries @ annulus.T,
    )
    query_batch = {
        "numbers": [0],
        "query_ids": [0],
        "floor_ids": [900],
        "floors": [kth_score],
        "queries": matrix[0],
    }
    query_columns = {name: F.lit(values) for name, values in query_batch.items()}
    for pair in index.cells.withColumns(query_columns).toArrow().to_struct_array():
        search._search_cell(
            pair, index.directory.value.pivots[pair["pivot"].as_py()], 5, True, 16
        )
    assert 0 < sum(scored_counts) <= 900 / 3


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [9.0, 9.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.0, -1.0, 5.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    df = vectors(spark, valid_rows + invalid_rows, pa.float64())
    index = PivotIndex.build(df)
    queries = df.filter("vec_id = 1 OR vec_id > 4")
    duplicate_row_hits = [(1, 1, 2, 3.0), (1, 2, 3, 0.0), (1, 3, 4, -2.0)]
    reused_id_hits = [(1, 1, 2, 27.0), (1, 2, 3, 0.0), (1, 3, 4, -9.0)]
    assert collect_sorted(index.search(queries, 5)) == sorted(
        2 * duplicate_row_hits + reused_id_hits
    )
    assert collect_sorted(index.search(queries, 1, skip_own=False)) == [
        (1, 1, 1, 27.0),
        (1, 1, 1, 27.0),
        (1, 1, 1, 162.0),
    ]
    assert collect_sorted(index.search(df.filter("vec_id = 2"), 3)) == [
        (2, 1, 1, 27.0),
        (2, 2, 1, 3.0),
        (2, 3, 1, 3.0),
    ]
    assert collect_sorted(PivotIndex.build(df.limit(0)).search(queries, 5)) == []


def test_heavily_duplicated_row_is_spread_across_cells(large):
    df = vectors(large, [*[(7, [50, 50])] * 600, (8, [60, 60]), (9, [1, 1])])
    index = PivotIndex.build(df, cell_rows=60)
    assert index.cells.agg(
        F.sum(F.size("ids")), F.max(F.size("ids")) < 120
    ).first() == (602, True)
    assert collect_sorted(index.search(df.filter("vec_id = 9"), 3)) == [
        (9, 1, 8, 120),
        (9, 2, 7, 100),
        (9, 3, 7, 100),
    ]


def test_query_matches_reference(spark, generated, tmp_path):
    queries = [(0, [0.5, -0.001]), (50, None), (100, [math.nan, 1]), (150, [0, 0])]
    edge_case_rows = [
        *queries,
        (1, [1, None]),
        (2, [1, 1]),
        (3, [1, 1]),
        (3, [1, 1]),
        (150, [1, 0]),
    ]
    for corpus in (generated, write_corpus(tmp_path, embeddings=edge_case_rows)):
        assert (
            collect_sorted(nearest_embeddings(spark, corpus))
            == reference_rows(nearest_embeddings, corpus)
            != []
        )
