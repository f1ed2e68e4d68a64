from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest

from meterline.llm import line_quality
from meterline.llm.line_quality import LineModel, fit_linear_chain_crf, fit_line_model
from meterline.llm.queries import quality_scores
from tests.comparison import collect_sorted
from tests.llm.texts import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    read_corpus_table,
    table,
    write_corpus,
)


def labeling_probabilities(model, features):
    """Return all possible labelings of one chain and their probabilities."""
    padded = np.pad(features, ((1, 1), (0, 0)), "edge")
    unary_scores = model.bias + sum(
        padded[shift:][: len(features)] @ model.weights[shift] for shift in range(3)
    )
    labelings = np.array(list(product((0, 1), repeat=len(features))))
    weights = np.exp(
        labelings @ unary_scores
        + model.agreement * (np.diff(labelings) == 0).sum(axis=1)
    )
    return labelings, weights / weights.sum()


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [
            (doc_id, prose(doc_id) if doc_id % 4 else junk(doc_id))
            for doc_id in range(200)
        ],
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    return fit_line_model(
        docs,
        spark.createDataFrame(
            table([*labels, *labels[:9], (0, None), (None, 1)], LABELS_SCHEMA)
        ),
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    model = LineModel(rng.normal(size=(3, 2)), 0.3, 1.2)
    features = rng.normal(size=(11, 2))
    offsets = [0, 6, 6, 7, 11]
    chains = [
        labeling_probabilities(model, chain)
        for chain in np.split(features, offsets)
        if len(chain)
    ]
    expected = np.concatenate(
        [probabilities @ labelings for labelings, probabilities in chains]
    )
    assert model.marginals(features, np.array(offsets)) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("agreement", "strength"), [(1.2, 1.0), (9.0, 0.001), (-3.0, 0.1)]
)
def test_long_chain_marginals_match_single_pass(monkeypatch, agreement, strength):
    rng = np.random.default_rng(0)
    model = LineModel(rng.normal(size=(3, 2)) * strength, 0.0, agreement)
    features = rng.normal(size=(3000, 2))
    offsets = np.array([0, 0, 512, 513, 2990, 3000])
    actual = model.marginals(features, offsets)
    monkeypatch.setattr(line_quality, "_LINES_PER_PASS", len(features))
    assert actual.tolist() == model.marginals(features, offsets).tolist()


def test_training_recovers_true_parameters():
    rng = np.random.default_rng(0)
    true_model = LineModel(np.array([[0.8], [-1.5], [0.0]]), 0.4, 1.0)
    features = rng.normal(1, size=(3000, 5, 1))
    chains = (labeling_probabilities(true_model, chain) for chain in features)
    sampled_labels = [
        rng.choice(labelings, p=probabilities) for labelings, probabilities in chains
    ]
    fitted = fit_linear_chain_crf(
        features.reshape(-1, 1),
        np.concatenate(sampled_labels) == 1,
        np.arange(0, 15_001, 5),
        penalty=0.1,
    )
    assert [*fitted.weights.ravel(), fitted.bias, fitted.agreement] == pytest.approx(
        [0.8, -1.5, 0, 0.4, 1], abs=0.1
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [*prose(1001, 450).split("\n"), *junk(1002, 150).split("\n")]
    docs = documents(spark, [(1, "\n \n".join(lines))])
    score, line_scores = docs.select(model.score(docs), model.line_scores(docs)).first()
    assert [line_score > 0.5 for line_score in line_scores] == [True] * 15 + [False] * 5
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(line) for line in lines])
    )


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    docs = documents(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, prose(1, 400_000), "Word.\n" * 30_000]),
            *[(None, junk(1))] * 2,
        ],
    )
    scores = [
        score
        for _, score in collect_sorted(
            docs.select("doc_id", model.score(docs).alias("score"))
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] < 0.1 and scores[2:6] == [0] * 4 and scores[-2] > 0.9


def test_lines_score_one_half_without_training_examples(spark):
    docs = documents(spark, [(1, prose(1)), (2, None)])
    untrained_model = fit_line_model(
        docs, spark.createDataFrame(table([(2, 1)], LABELS_SCHEMA))
    )
    assert collect_sorted(docs.select(untrained_model.score(docs).alias("score"))) == [
        (0.0,),
        (0.5,),
    ]


def test_classifies_held_out_documents_without_label_leakage(
    spark, generated, tmp_path
):
    labels = dict(read_corpus_table(generated, "labels", "doc_id", "quality"))
    actual = collect_sorted(quality_scores(spark, generated))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in actual
    )
    holdout_preds = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in labels
    }
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    holdout_preds[doc_id] == quality
                    for doc_id in holdout_preds
                    if labels[doc_id] == quality
                ]
            )
            >= 0.95
        )

    flipped_labels = [
        (doc_id, 1 - quality if doc_id in holdout_preds else quality)
        for doc_id, quality in labels.items()
    ]
    flipped_corpus = write_corpus(
        tmp_path,
        read_corpus_table(generated, "documents", "doc_id", "text"),
        flipped_labels,
    )
    assert collect_sorted(quality_scores(spark, flipped_corpus)) == actual
