from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterline.llm import quantiles
from meterline.llm.quality_rules import (
    fences,
    apply_quality_rules,
    build_signal_sketches,
    compute_text_stats,
    with_rule_violations,
)
from meterline.llm.queries import rule_verdicts
from tests.comparison import collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    reference_rows,
    documents,
    junk,
    prose,
    random_strings,
    read_corpus_table,
    write_corpus,
)
from tests.sessions import plans_run


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_for_edge_case_long_and_repetitive_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(300, ["a ", "b ", "ab ", "\n", "#"]),
        prose(1, 100_000),
        "so " * 100_000,
    ]
    actual = collect_sorted(
        compute_text_stats(documents(spark, enumerate(texts))).drop("lang", "source")
    )
    assert actual == [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4000), np.zeros(1000))
    df = spark.createDataFrame(
        pa.table(
            {"key": [1] * 5001, "part": np.arange(5001) % 7, "value": [*values, None]}
        )
    )
    full_sketch, partial_sketches = (
        quantiles.sketch(df, keys, F.col("value"))
        for keys in (["key"], ["key", "part"])
    )
    assert collect_sorted(quantiles.merge(partial_sketches, ["key"])) == collect_sorted(
        full_sketch
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99, "top": 1.0}
    ((_, count, *estimates),) = collect_sorted(
        quantiles.estimate_quantiles(partial_sketches, ["key"], probabilities)
    )
    assert count == 5000
    assert estimates == pytest.approx(
        np.quantile(values, list(probabilities.values()), method="inverted_cdf"),
        rel=0.01,
    )


def test_outlier_thresholds_are_computed_per_group(large):
    def symbol_heavy_text(seed):
        return prose(seed).replace(". ", " ** && ")

    groups = [
        ("en", "news", prose, 300),
        ("en", None, symbol_heavy_text, 40),
        (None, "code", symbol_heavy_text, 40),
    ]
    baseline_rows = [
        (0, make_text(seed), lang, source)
        for lang, source, make_text, count in groups
        for seed in range(count)
    ]
    group_keys = [
        ("en", "news"),
        ("en", None),
        (None, "code"),
        ("en", "tiny"),
        (None, "tiny"),
        ("rare", "tiny"),
    ]
    probe_rows = [
        (doc_id, symbol_heavy_text(999), *group_key)
        for doc_id, group_key in enumerate(group_keys, 1)
    ]
    result_df = apply_quality_rules(documents(large, baseline_rows + probe_rows))
    assert Counter(collect_sorted(result_df.where("doc_id = 0"), "kept")) == {
        (True,): 380
    }
    violations = [
        rules
        for _, rules in collect_sorted(
            result_df.where("doc_id > 0"), "doc_id", "broken_rules"
        )
    ]
    assert violations == [("symbols",), (), (), ("symbols",), (), ("symbols",)]


def test_large_source_is_spread_across_partitions_when_thresholds_are_not_broadcast(
    large,
):
    stats_df = compute_text_stats(
        documents(large, [(seed, prose(seed, 60), "en", "web") for seed in range(300)])
    )
    result_df = with_rule_violations(stats_df, fences(build_signal_sketches(stats_df)))
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in result_df.select(
            F.spark_partition_id(), "broken_rules"
        ).collect()
    )
    assert partition_sizes.total() == 300 and max(partition_sizes.values()) < 200


def test_heavy_duplication_does_not_collapse_outlier_thresholds(spark):
    rows = [
        *[(0, prose(0))] * 200,
        *((seed, prose(seed)) for seed in range(1, 30)),
        (None, junk(1)),
    ]
    assert collect_sorted(
        apply_quality_rules(documents(spark, rows)).where("NOT kept"), "doc_id"
    ) == [(None,)]


def test_query_matches_reference_without_python_udfs(spark, generated, tmp_path):
    edge_case_corpus = write_corpus(
        tmp_path,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(1, 49),
                prose(1, 50),
                junk(1),
                *map(prose, range(40)),
            ]
        ),
    )
    for corpus in (generated, edge_case_corpus):
        with plans_run(spark) as plans:
            assert collect_sorted(rule_verdicts(spark, corpus)) == reference_rows(
                rule_verdicts, corpus
            )
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
        )


def test_rule_results_agree_with_quality_labels(spark, generated):
    labels = dict(read_corpus_table(generated, "labels", "doc_id", "quality"))
    results = collect_sorted(
        rule_verdicts(spark, generated).where("NOT base_failed"), "doc_id", "kept"
    )
    assert (
        np.mean(
            [passed == labels[doc_id] for doc_id, passed in results if doc_id in labels]
        )
        >= 0.99
    )
