from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterline.llm.queries import token_shard_digests
from meterline.llm.token_shards import write_token_shards
from meterline.llm.wavelet import WaveletMatrix
from tests.comparison import collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, read_corpus_table

EOS_ID = 2


def reference_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, EOS_ID] for encoding in encodings]


@pytest.mark.parametrize(
    ("length", "kinds"),
    [(0, 1), (1, 1), (511, 2), (512, 3), (513, 256), (300_000, 200_000)],
)
def test_wavelet_matrix_queries_match_plain_array(length, kinds):
    rng = np.random.default_rng(length)
    ids = rng.integers(kinds, size=length) * 3
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(
        length, original.alphabet, original.planes.tobytes()
    )
    positions = rng.permutation(length)[:2000]
    assert matrix.decode().tolist() == ids.tolist()
    assert matrix.access(positions).tolist() == ids[positions].tolist()
    assert matrix.count(1) == 0
    for token in ids[:5].tolist():
        occurrences = np.flatnonzero(ids == token)
        assert (
            matrix.rank(token, positions).tolist()
            == np.searchsorted(occurrences, positions).tolist()
        )
        assert (
            matrix.select(token, np.arange(matrix.count(token))).tolist()
            == occurrences.tolist()
        )


@pytest.fixture(scope="module")
def written(spark, byte_pair_file, tmp_path_factory):
    """Shard reversed edge-case, long and duplicate rows; return the small shards, doc ids, expected token ids and output directory."""
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000)]),
        (90, "twice"),
        (90, "twice"),
    ]
    output_dir = tmp_path_factory.mktemp("shards") / "new"
    shards = write_token_shards(
        documents(spark, reversed(rows)),
        byte_pair_file,
        str(output_dir),
        EOS_ID,
        shard_tokens=40,
    )
    return (
        shards,
        [doc_id for doc_id, _ in rows],
        reference_ids(byte_pair_file, [text for _, text in rows]),
        output_dir,
    )


def test_documents_round_trip_in_doc_id_order(written):
    shards, doc_ids, ids, _ = written
    start_offsets = accumulate(map(len, ids), initial=0)
    assert collect_sorted(shards.documents()) == list(
        zip(
            doc_ids,
            start_offsets,
            (np.array(doc_tokens, "<u4").tobytes() for doc_tokens in ids),
        )
    )


def test_writes_one_file_per_shard_under_ten_bits_per_token(spark, written):
    _, _, ids, output_dir = written
    files = list(output_dir.glob("*.zstd.parquet"))
    assert 3 < len(files) == spark.read.parquet(str(output_dir)).count()
    assert 8 * sum(file.stat().st_size for file in files) < 10 * sum(map(len, ids))


def test_reads_counts_and_locates_tokens_across_shards(written):
    shards, doc_ids, ids, _ = written
    token_rows = [
        (doc_id, offset, token)
        for doc_id, doc_tokens in zip(doc_ids, ids)
        for offset, token in enumerate(doc_tokens)
    ]
    tokens = [token for _, _, token in token_rows]
    assert collect_sorted(shards.tokens(5, 20_000)) == list(enumerate(tokens))[5:20_000]
    assert collect_sorted(shards.tokens(len(token_rows) - 1, len(token_rows) + 9)) == [
        (len(token_rows) - 1, EOS_ID)
    ]
    assert collect_sorted(shards.counts([EOS_ID, 13, 13, 50_000])) == [
        (token, tokens.count(token)) for token in (EOS_ID, 13, 50_000)
    ]
    assert collect_sorted(shards.occurrences(13)) == [
        (position, *row[:2]) for position, row in enumerate(token_rows) if row[2] == 13
    ]
    assert collect_sorted(shards.occurrences(50_000)) == []


def test_generated_corpus_matches_reference(spark, generated, byte_pair_file):
    doc_ids, texts = zip(*read_corpus_table(generated, "documents", "doc_id", "text"))
    ids = reference_ids(byte_pair_file, texts)
    checksums = (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids)
    expected = list(
        zip(doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums)
    )
    assert collect_sorted(token_shard_digests(spark, generated)) == expected
