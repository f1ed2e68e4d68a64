from __future__ import annotations

import random
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from meterline.llm.pieces import (
    Chunk,
    PieceModel,
    find_viterbi_states,
    decode_pieces,
    encode_pieces,
    max_plus,
)
from meterline.llm.queries import piece_ids
from tests.comparison import collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    random_strings,
    read_corpus_table,
)

EDGE_CASE_FRAGMENTS = [
    *"aabehnrst  .-=1\né▁日😀\U000e0041",
    "    ",
    "the",
    "ing",
    "----",
]


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """Write a synthetic unigram model without byte fallback and return its path."""
    rng, model = random.Random(1), ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in sorted({*"abc▁", *random_strings(150, "abc▁", longest=5)}):
        model.pieces.add(piece=piece, score=-rng.uniform(2, 9))
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def with_user_defined_symbols(model_file, output_dir, symbols):
    """Write a copy of the model with `symbols` added as user-defined pieces and return its path."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    path = output_dir / "symbols.model"
    for symbol in symbols:
        model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    path.write_bytes(model.SerializeToString())
    return str(path)


def reference_ids(path, texts):
    return [
        tuple(ids)
        for ids in SentencePieceProcessor(model_file=path).encode(
            [text or "" for text in texts]
        )
    ]


def encode_in_chunks(model, text, chunk_chars):
    chunks = [
        Chunk(**chunk)
        for chunk in model.chunks(pa.array([text]), chunk_chars)[0].as_py()
    ]
    states = find_viterbi_states([model.transfer(chunk) for chunk in chunks], 0, 0)
    resolved_chunks = [
        Chunk(*chunk[:4], *boundary_states)
        for chunk, *boundary_states in zip(chunks, states, states[1:])
    ]
    return tuple(model.trace(resolved_chunks).flatten().to_pylist())


@pytest.mark.parametrize("chunk_chars", [1, 3, 17, 1000])
def test_viterbi_path_matches_bpe_for_any_chunk_size(piece_file, chunk_chars):
    model = PieceModel(piece_file)
    texts = random_strings(300, EDGE_CASE_FRAGMENTS, longest=40)
    assert [
        encode_in_chunks(model, text, chunk_chars) for text in texts
    ] == reference_ids(piece_file, texts)


@pytest.mark.parametrize("chunk_chars", [2, 7, 1000])
def test_unigram_viterbi_path_has_optimal_score(unigram_file, chunk_chars):
    model = PieceModel(unigram_file)
    processor = SentencePieceProcessor(model_file=unigram_file)
    for text in random_strings(200, "aabbc ", longest=60):
        actual = list(encode_in_chunks(model, text, chunk_chars))
        expected = processor.encode(text)
        assert processor.decode(actual) == processor.decode(expected)
        assert sum(map(processor.get_score, actual)) == pytest.approx(
            sum(map(processor.get_score, expected))
        )


def test_overlapping_user_defined_pieces_encode_and_decode_like_sentencepiece(
    spark, piece_file, tmp_path
):
    path = with_user_defined_symbols(
        piece_file, tmp_path, ["<turn>", "<turn>>", "n><t", "▁<turn>", "e▁a", "\n"]
    )
    texts = random_strings(
        300, [*EDGE_CASE_FRAGMENTS, *["<turn>", ">"] * 6], longest=12
    )
    encoded_df = encode_pieces(
        documents(spark, enumerate(texts)), path, chunk_chars=11, with_decoded=True
    )
    ids = reference_ids(path, texts)
    decoded = SentencePieceProcessor(model_file=path).decode(list(map(list, ids)))
    assert collect_sorted(encoded_df, "doc_id", "ids", "decoded") == list(
        zip(range(300), ids, decoded)
    )


@pytest.mark.parametrize("chunk_chars", [1, 4, 1000])
def test_user_defined_piece_ends_run_of_unknown_characters(
    unigram_file, tmp_path, chunk_chars
):
    path = with_user_defined_symbols(unigram_file, tmp_path, ["<turn>"])
    texts = ["xx<turn>xx<turn><turn>a", "<turn>", "<tur"]
    assert [
        encode_in_chunks(PieceModel(path), text, chunk_chars) for text in texts
    ] == reference_ids(path, texts)


def test_max_plus_product_is_associative():
    matrices = np.random.default_rng(0).choice([-np.inf, -1.0, -2.0, -5.0], (4, 3, 3))
    pairwise_product = max_plus(max_plus(*matrices[:2]), max_plus(*matrices[2:]))
    assert pairwise_product.tolist() == reduce(max_plus, matrices).tolist()


def test_multilevel_tree_reduce_handles_edge_case_and_duplicate_rows(large, piece_file):
    rows = [
        (None, prose(2)),
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 900)]),
        (90, prose(3)),
        (90, prose(3)),
    ]
    docs = documents(large, rows)
    encoded_df = encode_pieces(docs, piece_file, chunk_chars=50, fan_in=5)
    assert encoded_df.columns == docs.drop("text").columns
    doc_ids, texts = zip(*rows)
    expected = [
        (doc_id, ids, "own")
        for doc_id, ids in zip(doc_ids, reference_ids(piece_file, texts))
    ]
    assert collect_sorted(encoded_df, "doc_id", "ids", "place") == expected


def test_round_trips_long_texts_with_and_without_whitespace(spark, piece_file):
    texts = [
        prose(1, 400_000),
        "".join(random.Random(1).choices("acgt", k=150_000)),
        " " * 70_000,
    ]
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), piece_file)
    actual = collect_sorted(
        encoded_df.select(
            "doc_id", "ids", decode_pieces(encoded_df, piece_file).alias("text")
        )
    )
    assert actual == list(zip(range(3), reference_ids(piece_file, texts), texts))


def test_with_decoded_round_trips_short_and_chunked_texts(spark, piece_file):
    encoded_df = encode_pieces(
        documents(spark, enumerate(EDGE_CASE_TEXTS)),
        piece_file,
        chunk_chars=40,
        with_decoded=True,
    )
    assert collect_sorted(encoded_df, "doc_id", "decoded") == [
        (doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_merges_consecutive_unknown_characters_across_chunks(spark, unigram_file):
    texts = ["xyz", "", "?", "c" + "x" * 40 + "b?"]
    actual = collect_sorted(
        encode_pieces(documents(spark, enumerate(texts)), unigram_file, chunk_chars=9),
        "doc_id",
        "ids",
    )
    assert actual == list(enumerate(reference_ids(unigram_file, texts)))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, piece_file):
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_file=piece_file)
    valid_ids = [
        [],
        [1, 264, 2],
        *(
            [rng.randrange(3, rng.choice((259, 32000))) for _ in range(8)]
            for _ in range(300)
        ),
    ]
    invalid_ids = [None, [264, None, 32000, -5]]
    df = spark.createDataFrame(
        pa.table({"place": range(len(valid_ids) + 2), "ids": valid_ids + invalid_ids})
    )
    actual = [
        text
        for _, text in collect_sorted(
            df.select("place", decode_pieces(df, piece_file).alias("text"))
        )
    ]
    assert actual == [
        *map(processor.decode, valid_ids),
        None,
        processor.decode([264, 0, 0, 0]),
    ]


def test_generated_corpus_matches_reference(spark, generated, piece_file):
    doc_ids, texts = zip(*read_corpus_table(generated, "documents", "doc_id", "text"))
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(doc_ids, reference_ids(piece_file, texts))
    ]
    assert collect_sorted(piece_ids(spark, generated)) == expected
