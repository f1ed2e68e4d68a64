from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm.corpus import read_table
from meterline.llm.toxicity import (
    PassageFeatures,
    fit_classifier_chain,
    fit_chain_weights,
    sample_training_examples,
    with_toxicity_subtypes,
)
from tests.comparison import collect_sorted
from tests.llm.texts import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    toxic_prose,
    prose,
    table,
)

# The abusive text in these tests is synthetic; the slur and its inflections are invented words.
INSULTS = ("idiot", "Moron!")
SLURS = ("zorga", "zorgen", "zorgus", "zorgi")


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a classifier chain on examples of which 20% are toxic, each with one to six abusive words."""
    texts = [
        (
            toxic_prose(n, (INSULTS, SLURS)[n % 10], 20 + n // 4)
            if n % 10 < 2
            else prose(n)
        )
        for n in range(400)
    ]
    labels = [
        *((n, 1, int(n % 10 < 2)) for n in range(400)),
        (0, 1, 1),
        (5, 1, None),
        (None, 1, 1),
        (400, 1, 1),
    ]
    docs_df = documents(spark, enumerate([*texts, None]))
    return fit_classifier_chain(
        with_toxicity_subtypes(
            sample_training_examples(
                docs_df, spark.createDataFrame(table(labels, LABELS_SCHEMA)), ["toxic"]
            )
        )
    )


def detect_categories(spark, chain, texts):
    """Return the set of predicted categories for each text."""
    docs_df = documents(spark, enumerate(texts))
    scores_df = docs_df.select(
        "doc_id", chain.probabilities(docs_df).alias("found")
    ).select("doc_id", "found.*")
    return [
        {name for name, score in zip(chain.categories, row[1:]) if score >= 0.5}
        for row in collect_sorted(scores_df)
    ]


def test_distinguishes_subtypes_and_detects_unseen_inflections(spark, chain):
    texts = [
        prose(1000),
        toxic_prose(1001, ["IDIOT", "(moron)"]),
        toxic_prose(1002, ["zorgette", "zorgoth"]),
    ]
    assert detect_categories(spark, chain, texts) == [
        set(),
        {"insult", "toxic"},
        {"veiled", "toxic"},
    ]


def test_detects_toxicity_at_end_of_long_text(spark, chain):
    long_text = prose(1, 300_000)
    assert detect_categories(
        spark, chain, [long_text, f"{long_text}\n{toxic_prose(2, INSULTS, 60)}"]
    ) == [set(), {"insult", "toxic"}]


def test_edge_case_and_duplicate_texts_are_not_flagged(spark, chain):
    assert detect_categories(spark, chain, EDGE_CASE_TEXTS * 2) == [set()] * 2 * len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, [(1, prose(1))])
    examples = sample_training_examples(
        docs_df, spark.createDataFrame(table(labels, LABELS_SCHEMA)), ["toxic"]
    )
    assert detect_categories(
        spark, fit_classifier_chain(examples), [toxic_prose(1, INSULTS)]
    ) == [set()]


def test_chain_weights_previous_category_by_out_of_fold_performance():
    row_indices = np.arange(600)
    labels = np.random.default_rng(0).random(600) < 0.5

    def fit_previous_category_weight(feature_indices):
        features = PassageFeatures(600, row_indices, feature_indices, np.full(600, 3.0))
        return fit_chain_weights(
            features,
            600,
            np.column_stack([labels, labels]),
            row_indices % 3,
            penalty=0.3,
        )[1][-1]

    # With one feature per row the first classifier memorizes its labels; with one per label it generalizes.
    assert (
        abs(fit_previous_category_weight(row_indices))
        < 0.3
        < fit_previous_category_weight(labels.astype(int))
    )


def test_accuracy_on_held_out_documents(spark, data):
    docs_df, labels_df = (
        read_table(spark, str(data / "sf0.1"), name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    chain = fit_classifier_chain(
        with_toxicity_subtypes(
            sample_training_examples(docs_df, labels_df.filter(~is_held_out), ["toxic"])
        )
    )
    test_df = docs_df.join(
        labels_df.filter(is_held_out & (F.col("quality") == 1)), "doc_id"
    )
    predictions_df = test_df.withColumn(
        "flagged", (chain.probabilities(test_df)["toxic"] >= 0.5).cast("int")
    )
    flag_rates = dict(
        collect_sorted(
            predictions_df.groupBy("toxic").agg(F.avg("flagged").alias("rate"))
        )
    )
    assert flag_rates[0] <= 0.01 and flag_rates[1] >= 0.95
