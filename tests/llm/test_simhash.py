from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from meterline.llm.queries import simhash_components
from meterline.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_fingerprints,
)
from tests.comparison import collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, read_corpus_table

HASH_SPACE = 2**64


def reference_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + size] for start in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def near_duplicate(text, suffix):
    return f"{text} {suffix}"


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, size):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000)]
    actual = collect_sorted(
        with_fingerprints(documents(spark, enumerate(texts)), size),
        "doc_id",
        "fingerprint",
    )
    assert [fingerprint % HASH_SPACE for _, fingerprint in actual] == [
        reference_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "per_task"),
    [(0, 50), (1, 50), (2, 2**20), (3, 2**20), (3, 4000), (4, 2**20)],
)
def test_edges_preserve_connected_components_even_when_cells_are_split(
    spark, distance, per_task
):
    rng = random.Random(distance)
    fingerprints = [
        0,
        HASH_SPACE - 1,
        *(rng.getrandbits(64) for _ in range(20)),
        *(rng.getrandbits(11) for _ in range(60)),
    ]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    )
    edges = [
        (src % HASH_SPACE, dst % HASH_SPACE)
        for src, dst in collect_sorted(find_hamming_edges(df, distance, per_task))
    ]
    close_pairs = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    assert find_hamming_edges(spark.range(512).toDF("fingerprint"), 3).count() < 4 * 512


@pytest.fixture
def crowded(large):
    """Return skewed documents (a third share one text) with near duplicates, empty texts, a duplicate row, and reused and null ids."""
    long_text = prose(0, 3000)
    return documents(
        large,
        [
            *((doc_id, prose(1)) for doc_id in range(100, 160)),
            *((doc_id, prose(doc_id)) for doc_id in range(200, 300)),
            *((doc_id, near_duplicate(long_text, doc_id)) for doc_id in (7, 8, 9)),
            *[
                (3, None),
                (4, " \n"),
                (None, ""),
                (None, prose(2)),
                (5, prose(3)),
                (5, prose(3)),
                (5, prose(4)),
            ],
        ],
    )


def test_grouping_handles_duplicates_empty_texts_and_edge_case_ids(crowded):
    actual = Counter(
        collect_sorted(find_near_duplicate_groups(crowded), "doc_id", "component_id")
    )
    expected = [(doc_id, 100) for doc_id in range(100, 160)] + [
        (doc_id, doc_id) for doc_id in range(200, 300)
    ]
    assert actual == Counter(
        [
            *expected,
            (7, 7),
            (8, 7),
            (9, 7),
            (3, 3),
            (4, 3),
            (None, 3),
            (None, None),
            *[(5, 5)] * 3,
        ]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(crowded):
    deduplicated_df = drop_near_duplicates(crowded)
    assert deduplicated_df.dtypes == crowded.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "key") == [
        (doc_id, "own") for doc_id in (None, 3, 5, 5, 7, 100, *range(200, 300))
    ]


def test_generated_corpus_matches_reference(spark, generated):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_corpus_table(generated, "documents", "doc_id", "text")
    }
    close_pairs = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 3
    ]
    component_ids = reference_components(fingerprints, close_pairs)
    assert collect_sorted(simhash_components(spark, generated)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
