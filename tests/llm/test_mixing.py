from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from meterline.llm.corpus import split_words
from meterline.llm.flow import STEPS_PER_PASS, allocate_tokens
from meterline.llm.mixing import plan_mix
from meterline.llm.queries import source_mix, plan_weighted_mix
from meterline.sources.schemas import DOUBLE, TEXT, schema
from meterline.sources.tables import create_local_df
from tests.comparison import collect_sorted
from tests.llm.texts import documents, prose, read_corpus_table, write_corpus


def plan_mixture(docs, weights, **options):
    """Plan a mix by word count, treating `source` as a comma-separated list."""
    weights_df = create_local_df(
        docs.sparkSession, weights, schema(source=TEXT, weight=DOUBLE)
    )
    return plan_mix(
        docs, F.size(split_words()), F.split("source", ","), weights_df, **options
    )


def token_totals(flow, endpoint):
    return sum(
        (Counter({arc[endpoint]: tokens}) for arc, tokens in flow.items()), Counter()
    )


def merit(flow, sizes):
    """Return a key that ranks flows by most tokens, then lowest cost. A token costs the square of its step number."""
    outflow = token_totals(flow, 0)
    steps = [
        -(-token * STEPS_PER_PASS // sizes[pattern])
        for pattern in outflow
        for token in range(1, outflow[pattern] + 1)
    ]
    return len(steps), -sum(step**2 for step in steps)


@pytest.mark.parametrize("seed", range(12))
def test_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    members = {"ab": "ab", "a": "a", "bc": "bc"}
    sizes = {name: rng.randint(1, 3) for name in members}
    quotas = {name: rng.randint(0, 4) for name in "abc"}

    def is_feasible(flow):
        within_capacity = all(
            tokens <= 2 * sizes[pattern]
            for pattern, tokens in token_totals(flow, 0).items()
        )
        return within_capacity and all(
            tokens <= quotas[source] for source, tokens in token_totals(flow, 1).items()
        )

    arcs = [(pattern, source) for pattern in members for source in members[pattern]]
    flows = (
        dict(zip(arcs, amounts))
        for amounts in product(*(range(quotas[source] + 1) for _, source in arcs))
    )
    actual = allocate_tokens(sizes, members, quotas, max_passes=2)
    assert is_feasible(actual) and merit(actual, sizes) == max(
        merit(flow, sizes) for flow in flows if is_feasible(flow)
    )


def test_assigns_shared_documents_to_source_that_would_need_upsampling(large):
    sources = ["web"] * 60 + ["web,science"] * 30 + ["science"] * 10
    docs = documents(
        large,
        [
            (doc_id, prose(doc_id, 10), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mix = plan_mixture(docs, [("web", 3.0), ("science", 2.0)])
    assert collect_sorted(mix.sources, "source", "source_size", "target") == [
        ("science", 400, 400.0),
        ("web", 900, 600.0),
    ]
    assert collect_sorted(mix.documents, "doc_id", "drawn_for") == [
        (n, ("web" if n < 60 else "science",)) for n in range(100)
    ]


def test_overlapping_sources_share_pass_limit(spark):
    docs = documents(
        spark, [(doc_id, prose(doc_id, 10), "en", "a,b") for doc_id in range(5)]
    )
    mix = plan_mixture(docs, [("a", 1.0), ("b", 1.0)], budget=1000)
    assert collect_sorted(mix.documents, "copies") == [(3,)] * 5
    assert collect_sorted(mix.routes.agg(F.sum("tokens"))) == [(150,)]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark, [(doc_id, prose(doc_id, 10), "en", "a") for doc_id in range(100)]
    )
    baseline, repartitioned, reseeded = (
        collect_sorted(
            plan_mixture(df, [("a", 1.0)], budget=1500, seed=seed).documents,
            "doc_id",
            "copies",
        )
        for df, seed in ((docs, 1), (docs.repartition(7), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded
    assert Counter(copies for _, copies in baseline) == {1: 50, 2: 50}


@pytest.mark.parametrize("seed", range(3))
def test_skips_oversized_documents_and_fills_quota_with_shorter_ones(spark, seed):
    docs = documents(
        spark,
        [
            (doc_id, prose(doc_id, 10 if doc_id % 10 else 5000), "en", "a")
            for doc_id in range(50)
        ],
    )
    sampled_df = plan_mixture(
        docs, [("a", 1.0)], budget=400, seed=seed
    ).documents.filter("copies > 0")
    assert collect_sorted(sampled_df, "size", "copies") == [(10, 1)] * 40


def test_handles_edge_case_rows_and_weights(large):
    included = [
        *[(1, "a b", "en", "a")] * 2,
        (None, "c d", "en", "a,a"),
        (2, prose(1, 200_000), "en", "a"),
    ]
    excluded = [
        (3, None, "en", "a"),
        (4, " ", "en", "a"),
        (5, "e", "en", None),
        (6, "f", "en", "b"),
        (7, "g", "en", "c"),
    ]
    docs = documents(large, included + excluded)
    mixed_df = plan_mixture(
        docs,
        [("a", 1.0), ("a", None), ("b", -1.0), ("absent", 9.0)],
        budget=2 * 200_006,
    ).rows(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_sorted(mixed_df, "doc_id", "copies")) == {
        (1, "own"): 4,
        (None, "own"): 2,
        (2, "own"): 2,
    }


def test_heavily_duplicated_row_is_sampled_and_replicated_across_partitions(large):
    docs = documents(large, [*[(1, "a b", "en", "a")] * 8000, (2, "c d", "en", "a")])
    mix = plan_mixture(docs, [("a", 1.0)], budget=3 * 16_002)
    assert (
        max(
            Counter(
                mix.documents.select(F.spark_partition_id(), "copies").collect()
            ).values()
        )
        < 4000
    )
    doc_counts, partition_sizes = map(
        Counter, zip(*mix.rows(docs).select("doc_id", F.spark_partition_id()).collect())
    )
    assert doc_counts == {1: 24_000, 2: 3} and max(partition_sizes.values()) < 16_000


def test_caps_small_source_at_three_passes_and_redistributes_excess(spark, tmp_path):
    sources = ["B"] * 2 + ["a"] * 30 + ["é"] * 30 + [None] * 24
    corpus = write_corpus(
        tmp_path,
        [
            (doc_id, prose(doc_id, 10), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    totals_df = (
        source_mix(spark, corpus).groupBy("source_size", "target").agg(F.sum("taken"))
    )
    assert collect_sorted(totals_df) == [
        (20, 60.0, 60),
        (240, 500.0, 500),
        (300, 100.0, 100),
        (300, 200.0, 200),
    ]


def test_every_generated_source_is_within_half_a_document_of_its_target(
    spark, generated
):
    docs = read_corpus_table(generated, "documents", "doc_id", "text", "source")
    actual = collect_sorted(source_mix(spark, generated))
    assert [row[:2] for row in actual] == [
        (doc_id, len(text.encode().split())) for doc_id, text, _ in docs
    ]
    targets = {}
    for source in {source for _, _, source in docs}:
        source_rows = [row for row, doc in zip(actual, docs) if doc[2] == source]
        _, sizes, (source_size, *_), (targets[source], *_), sampled_words = zip(
            *source_rows
        )
        assert (
            source_size == sum(sizes)
            and abs(sum(sampled_words) - targets[source]) <= max(sizes) / 2 + 1
        )
        assert all(
            words in (0, size, 2 * size, 3 * size)
            for words, size in zip(sampled_words, sizes)
        )
    assert sum(targets.values()) == pytest.approx(sum(row[1] for row in actual))

    docs_df = spark.read.parquet(f"{generated}/documents.parquet")
    copies = Counter(
        {
            (doc_id,): sampled_words // size
            for doc_id, size, _, _, sampled_words in actual
        }
    )
    assert (
        Counter(collect_sorted(plan_weighted_mix(docs_df).rows(docs_df), "doc_id"))
        == copies
    )
