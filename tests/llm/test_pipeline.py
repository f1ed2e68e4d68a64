from __future__ import annotations

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from meterline.llm.__main__ import QUERIES, main
from meterline.parallel import parallel_map
from tests.comparison import collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    toxic_prose,
    prose,
    write_corpus,
)

# The toxic text is synthetic test data.
INSULTS = ("idiot", "moron")

TEXTS = [
    junk(n) if n % 10 == 0 else toxic_prose(n, INSULTS) if n % 10 == 1 else prose(n)
    for n in range(200)
]
CLEAN_IDS = [n for n in range(200) if n % 10 > 1]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a corpus with 40 clean documents in source `a` and 120 in `b`, plus some duplicates with higher ids."""
    docs = [
        (n, text, "en", "a" if n < 50 else "b")
        for n, text in enumerate([*TEXTS, *TEXTS[:30], None])
    ]
    labels = [(n, int(n % 10 != 0), int(n % 10 == 1)) for n in range(150)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), docs, labels)


def test_pipeline_applies_every_stage(spark, corpus, piece_file):
    actual = collect_sorted(
        corpus_pipeline.run(spark, corpus), "doc_id", "source", "ids"
    )
    assert {doc_id for doc_id, _, _ in actual} <= set(CLEAN_IDS)
    assert Counter(source for _, source, _ in actual) == {
        "a": round(160 * 5 / 7),
        "b": round(160 * 2 / 7),
    }
    processor = SentencePieceProcessor(model_file=piece_file)
    assert all(
        list(ids) == processor.encode(TEXTS[doc_id]) for doc_id, _, ids in actual
    )


@pytest.mark.parametrize(
    ("stage", "rejected"),
    [(corpus_pipeline.keep_good_quality, 0), (corpus_pipeline.drop_toxic, 1)],
)
def test_filter_drops_only_rejected_documents(spark, corpus, stage, rejected):
    filtered_df = stage(spark, documents(spark, enumerate(TEXTS)), corpus)
    assert collect_sorted(filtered_df, "doc_id") == [
        (n,) for n in range(200) if n % 10 != rejected
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, piece_file, name, stage
):
    long_text = prose(1, 100_000)
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, prose(2)),
            (50, long_text),
            (50, long_text),
            (),
        ],
    )
    result_df, empty_df = parallel_map(
        spark, lambda df: stage(spark, df, corpus), [docs, docs.limit(0)]
    )
    assert result_df.filter("doc_id = 50").count() == (
        1 if name == "simhash_near_dedup" else 2
    )
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
    assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.encode


def test_empty_corpus_returns_empty_results(spark, piece_file, tmp_path):
    empty_corpus = write_corpus(tmp_path)
    assert not any(
        parallel_map(
            spark,
            lambda query: query(spark, empty_corpus).collect(),
            [*QUERIES, corpus_pipeline.run],
        )
    )


def test_cli_writes_query_output(spark, corpus, tmp_path):
    main(
        ["toxicity_scores", "--corpus", corpus, "--output", str(tmp_path / "out")],
        spark,
    )
    flagged = collect_sorted(
        spark.read.parquet(str(tmp_path / "out")).filter("toxic"), "doc_id"
    )
    assert flagged == [(n,) for n in range(1, 230, 10)]
