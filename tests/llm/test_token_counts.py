from __future__ import annotations

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterline.llm.corpus import resolve_tokenizer_path
from meterline.llm.memo import WordCache
from meterline.llm.queries import document_token_counts
from meterline.llm.token_counts import TokenCounter, count_merges, with_token_counts
from tests.comparison import collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    random_strings,
    read_corpus_table,
)
from tests.sessions import get_executed_plan

EDGE_CASE_FRAGMENTS = [
    *"ab sT1'.,!|<>\n\t\r\x0b\x1cé€日😀 \u0085  　 ",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def reference_counts(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


@pytest.mark.parametrize(
    ("word", "merges"),
    [("", 0), ("a", 0), ("aaa", 1), ("aaaa", 3), ("abc", 1), ("aabc", 2)],
)
def test_merges_lowest_rank_first_and_breaks_ties_leftmost(word, merges):
    assert (
        count_merges(
            word,
            {
                ("b", "c"): 0,
                ("a", "a"): 1,
                ("a", "b"): 2,
                ("ab", "c"): 3,
                ("aa", "aa"): 4,
            },
        )
        == merges
    )


def test_word_splitting_preserves_counts_with_small_cache(byte_pair_file):
    counter = TokenCounter(byte_pair_file)
    texts = random_strings(6000, EDGE_CASE_FRAGMENTS)
    counter.memo = WordCache(places=64)
    counts = [
        count
        for start in range(0, 6000, 500)
        for count in counter(pa.array(texts)[start:][:500]).to_pylist()
    ]
    assert counts == reference_counts(byte_pair_file, texts)


def test_counts_match_reference_for_edge_case_long_and_duplicate_rows(
    spark, byte_pair_file
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 400_000), "xy" * 100_000]
    rows = [*enumerate(texts), (None, "one"), (None, "one")]
    docs = documents(spark, rows)
    counts_df = with_token_counts(docs, byte_pair_file)
    assert counts_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        counts_df
    )
    expected = [
        (None, 1),
        (None, 1),
        *enumerate(reference_counts(byte_pair_file, texts)),
    ]
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == expected


def test_invalid_utf8_counts_as_replacement_character(spark, byte_pair_file):
    counts_df = with_token_counts(
        spark.sql("SELECT string(X'61FF62') AS text"), byte_pair_file
    )
    assert [counts_df.select("n_tokens").first()[0]] == reference_counts(
        byte_pair_file, ["a�b"]
    )


def test_rejects_non_byte_level_tokenizer(vocabularies):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(resolve_tokenizer_path("word_bpe_49k.json", vocabularies))


def test_generated_corpus_matches_reference(spark, generated, byte_pair_file):
    doc_ids, texts = zip(*read_corpus_table(generated, "documents", "doc_id", "text"))
    counts = reference_counts(byte_pair_file, texts)
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    assert collect_sorted(document_token_counts(spark, generated)) == expected
