"""SentencePiece encoding using a max-plus parallel scan, and the matching decoder.

Encoding a text means finding the best path through its piece lattice. Oversized texts are split into fixed-length
chunks, regardless of word boundaries, and distributed across the cluster. Each chunk yields a transfer matrix holding
the best score from every entry state to every exit state. Max-plus matrix multiplication is associative, so a tree
reduction finds the boundary states on the best path, and each chunk then traces its own segment. A text that fits in
one chunk has a single state at each end and is encoded without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial, reduce
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from meterline.llm.batches import (
    EncodedWords,
    byte_pairs,
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    iter_slices,
)
from meterline.llm.lattice import Lattice, State
from meterline.llm.memo import INT_LIST_TYPE, WordCache
from meterline.llm.workers import map_texts, share
from meterline.scratch import materialize, materialize_with_metric

_MATRIX_TYPE = "array<array<double>>"
_CHUNKS_TYPE = (
    "array<struct<text: string, start: long, stop: long, symbols: array<int>>>"
)
_WORD_CACHE_SIZE = 2**19
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")

# Normalization replaces U+2581 with a space, which frees that character as a placeholder for user-defined pieces.
_SYMBOL, _SYMBOL_ID = "▁", -1


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = 2**15,
    fan_in: int = 64,
    with_decoded: bool = False,
) -> DataFrame:
    """Replace `text` with its token `ids` from a SentencePiece BPE or unigram model, without BOS or EOS ids.

    BPE output matches the `sentencepiece` library. Unigram output is a highest-scoring segmentation; tie-breaking may
    depend on `chunk_chars`. For both model types, user-defined pieces are matched first, leftmost-longest. No task
    multiplies more than `fan_in` matrices per text.
    `with_decoded` adds a `decoded` column, which is cheaper than calling `decode_pieces` afterwards.

    Null and empty texts produce no ids. Duplicate rows and all other columns are preserved, except that existing
    columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    model = PieceModel(model_path)
    rows = docs.withColumn("ids", F.lit(0)).select(
        "text", F.struct("*").dropFields("text").alias("row")
    )
    is_oversized = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    chunked = _encode_in_chunks(rows.filter(is_oversized), model, chunk_chars, fan_in)
    if with_decoded:
        chunked = chunked.withColumn("decoded", decode_pieces(chunked, model_path))

    encoding_schema = chunked.drop("row").schema
    encoding = map_texts(
        spark,
        partial(model.encode, with_decoded=with_decoded),
        encoding_schema.simpleString(),
        "text",
    )
    unchunked = (
        rows.filter(~is_oversized)
        .select("row", encoding.alias("encoding"))
        .select("row", "encoding.*")
    )
    output_row = reduce(
        lambda row, name: row.withField(name, F.col(name)),
        encoding_schema.names,
        F.col("row"),
    )
    return (
        unchunked.unionByName(chunked).select(output_row.alias("row")).select("row.*")
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> Column:
    """Return a column that decodes each row's `ids` to text, or null if `ids` is null.

    The result is the model-normalized text with each U+2581 replaced by a space. BOS and EOS ids are skipped, null or
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    shared_model = share(encoded.sparkSession, PieceModel(model_path))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shared_model.value.decode(ids[batch]) for batch in iter_slices(ids)]
        )

    return decode(F.col("ids").cast("array<int>"))


def _encode_in_chunks(
    rows: DataFrame, model: PieceModel, chunk_chars: int, fan_in: int
) -> DataFrame:
    """Encode texts in chunks. Materializing the chunks first also keeps each text's generated id (`number`) stable."""
    spark = rows.sparkSession
    shared_model = share(rows.sparkSession, model)

    @F.arrow_udf(_MATRIX_TYPE)
    def compute_transfer_matrices(chunks: pa.Array) -> pa.Array:
        return _matrices_to_arrow(
            map(shared_model.value.transfer, _chunks_from_arrow(chunks))
        )

    @F.arrow_udf("array<int>")
    def trace_chunks(chunks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                shared_model.value.trace(_chunks_from_arrow(chunks[batch]))
                for batch in iter_slices(chunks.field("text"))
            ]
        )

    split_texts = partial(model.chunks, chunk_chars=chunk_chars)
    chunk_lists = map_texts(spark, split_texts, _CHUNKS_TYPE, "text")
    numbered = rows.withColumn("number", F.monotonically_increasing_id())
    exploded = numbered.select(
        "number", "row", F.posexplode(chunk_lists).alias("place", "chunk")
    )
    chunks, max_chunk_index = materialize_with_metric(
        exploded.withColumn("row", F.expr("if(place = 0, row, NULL)")), F.max("place")
    )

    repartitioned = chunks.repartition("number", "place")
    matrices = materialize(
        repartitioned.select(
            "number", "place", compute_transfer_matrices("chunk").alias("matrix")
        )
    )
    with_states = repartitioned.join(
        _resolve_boundary_states(matrices, (max_chunk_index or 0) + 1, fan_in),
        ["number", "place"],
    )
    traced = with_states.select(
        "number",
        "row",
        "place",
        trace_chunks(F.struct("chunk.*", "entry", "leaving")).alias("ids"),
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"]
    encoded = traced.groupBy("number").agg(
        F.any_value("row", True).alias("row"), F.flatten(ordered_ids).alias("ids")
    )
    return encoded.drop("number")


def _resolve_boundary_states(
    nodes: DataFrame, max_matrices: int, fan_in: int
) -> DataFrame:
    """Find the best path's `entry` and `leaving` states for each `matrix`, given at most `max_matrices` per text."""

    @F.arrow_udf(_MATRIX_TYPE)
    def multiply_matrices(groups: pa.Array) -> pa.Array:
        return _matrices_to_arrow(
            reduce(max_plus, map(np.array, group.as_py())) for group in groups
        )

    @F.arrow_udf("array<long>")
    def resolve_states(
        groups: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        paths = [
            find_viterbi_states(*(arg.as_py() for arg in args))
            for args in zip(groups, entry_states, exit_states)
        ]
        return pa.array(paths, pa.list_(pa.int64()))

    ordered_matrices = F.sort_array(F.collect_list(F.struct("place", "matrix")))[
        "matrix"
    ]
    groups = (
        nodes.groupBy("number", F.expr(f"place div {fan_in}"))
        .agg(ordered_matrices)
        .toDF("number", "place", "matrices")
    )
    if max_matrices <= fan_in:
        with_states = groups.withColumns({"entry": F.lit(0), "leaving": F.lit(0)})
    else:
        groups = materialize(groups)
        parents = groups.select(
            "number", "place", multiply_matrices("matrices").alias("matrix")
        )
        with_states = groups.join(
            _resolve_boundary_states(parents, math.ceil(max_matrices / fan_in), fan_in),
            ["number", "place"],
        )
    resolved = with_states.select(
        "number",
        "place",
        resolve_states("matrices", "entry", "leaving").alias("states"),
    )
    children = resolved.select(
        "*", F.posexplode(F.slice("states", 2, fan_in)).alias("child", "leaving")
    )
    return children.selectExpr(
        "number",
        f"int(place * {fan_in} + child) AS place",
        "states[child] AS entry",
        "leaving",
    )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right).max(axis=1)


def find_viterbi_states(matrices: list, entry_state: int, exit_state: int) -> list[int]:
    """Return the best path's states before, between and after consecutive transfer matrices, given its endpoints."""
    scores = np.array(matrices[0][entry_state])
    backpointers = []
    for matrix in matrices[1:]:
        candidate_scores = scores[:, None] + matrix
        scores = candidate_scores.max(axis=0)
        backpointers.append(candidate_scores.argmax(axis=0))
    states = [exit_state]
    for backpointer in reversed(backpointers):
        states.append(int(backpointer[states[-1]]))
    return [entry_state, *reversed(states)]


class Chunk(NamedTuple):
    """The span from `start` to `stop` of `text`, which includes context on both sides, and its boundary states.

    `symbols` holds the ids of the span's user-defined pieces, each represented by a single placeholder character.
    """

    text: str
    start: int
    stop: int
    symbols: Sequence[int]
    entry: int = 0
    leaving: int = 0


class PieceModel:
    """Executor-side model operations. Only the model bytes are serialized; each worker builds its own lookup tables."""

    def __init__(self, model_path: str) -> None:
        self._content = Path(model_path).read_bytes()
        model = ModelProto.FromString(self._content)
        if model.trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
            raise ValueError(f"{model_path} is neither a BPE nor a unigram model")
        if any(entry.type == entry.UNUSED for entry in model.pieces):
            raise ValueError(
                f"{model_path} has unused pieces, which have no place in the lattice"
            )

    def encode(self, texts: pa.Array, with_decoded: bool) -> pa.Array:
        """Encode each text as a single chunk, returning its `ids` and optionally the `decoded` text."""
        ids = self.trace(
            [
                Chunk(text, 0, len(text), symbols)
                for text, symbols in self._normalized(texts)
            ]
        )
        return pa.record_batch(
            {"ids": ids} | ({"decoded": self.decode(ids)} if with_decoded else {})
        ).to_struct_array()

    def chunks(self, texts: pa.Array, chunk_chars: int) -> pa.Array:
        margin = self._lattice.longest

        def split_text(
            text: str, symbols: Iterator[int]
        ) -> Iterator[tuple[str, int, int, list[int]]]:
            for start in range(0, max(len(text), 1), chunk_chars):
                context_start = max(start - margin, 0)
                stop = min(start + chunk_chars, len(text))
                chunk_symbols = list(islice(symbols, text.count(_SYMBOL, start, stop)))
                yield text[
                    context_start : stop + margin
                ], start - context_start, stop - context_start, chunk_symbols

        chunk_type = pa.struct(
            {
                "text": pa.string(),
                "start": pa.int64(),
                "stop": pa.int64(),
                "symbols": INT_LIST_TYPE,
            }
        )
        return pa.array(
            [
                list(split_text(text, iter(ids)))
                for text, ids in self._normalized(texts)
            ],
            pa.list_(chunk_type),
        )

    def transfer(self, chunk: Chunk) -> np.ndarray:
        """Compute a chunk's transfer matrix, omitting the score between its outermost barriers (equal on all paths)."""
        text, start, stop, *_ = chunk
        if not (barriers := self._outer_barriers(chunk)):
            return self._lattice.transfer(text, start, stop)
        first, last = barriers
        return max_plus(
            self._lattice.transfer(text, start, first),
            self._lattice.transfer(text, last, stop),
        )

    def trace(self, chunks: Sequence[Chunk]) -> pa.Array:
        """Return the ids of the pieces starting in each chunk. Each distinct word between barriers is traced once."""
        heads, middles, tails = zip(*map(self._trace_edges, chunks))
        words = EncodedWords.cut(
            pa.array(middles, pa.large_string()),
            partial(byte_pairs, table=self._barrier_bytes),
        )
        word_ids = self._memo.results(
            words.distinct,
            lambda uncached: pa.array(map(self._trace_word, uncached), INT_LIST_TYPE),
        )
        parts = pa.concat_arrays(
            [
                pa.array(heads, INT_LIST_TYPE),
                words.joined(word_ids),
                pa.array(tails, INT_LIST_TYPE),
            ]
        )
        interleaved = parts.take(np.arange(len(parts)).reshape(3, -1).T.ravel())
        id_lists = pa.ListArray.from_arrays(
            interleaved.offsets[::3], _restore_symbol_ids(interleaved.values, chunks)
        )
        return (
            id_lists
            if self._model.trainer_spec.byte_fallback
            else self._one_per_unknown_run(id_lists, chunks)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._model.pieces)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = np.where((ids < 0) | (ids >= vocab_size), self._processor.unk_id(), ids)
        # Look up each text's first non-empty piece in the second half of the table, which omits the dummy prefix.
        non_empty_indices = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_indices = non_empty_indices[
            np.searchsorted(non_empty_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += vocab_size
        data, byte_offsets = to_byte_buffer(self._spellings.take(ids))
        texts = [
            _decode_utf8(text)
            for text in from_byte_buffer(data, byte_offsets[offsets]).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _normalized(self, texts: pa.Array) -> Iterator[tuple[str, list[int]]]:
        """Yield each normalized text, with placeholders for user-defined pieces, and the ids of those pieces."""
        for text in texts.to_pylist():
            text = self._processor.normalize(text).replace("▁", " ")
            parts = self._symbol_pattern.split(text) if self._symbol_ids else [text]
            yield _SYMBOL.join(parts[::2]), [
                self._symbol_ids[symbol] for symbol in parts[1::2]
            ]

    def _outer_barriers(self, chunk: Chunk) -> tuple[int, int] | None:
        positions = range(chunk.start, chunk.stop + 1)
        is_barrier = partial(self._lattice.is_barrier, chunk.text)
        first = next(filter(is_barrier, positions), None)
        return (
            None
            if first is None
            else (first, next(filter(is_barrier, reversed(positions))))
        )

    def _trace_edges(self, chunk: Chunk) -> tuple[list[int], str, list[int]]:
        """Return the ids before the first barrier, the text between the outer barriers, and the ids after the last."""
        text, start, stop, *_ = chunk
        entry_state = self._lattice.states(text, start)[chunk.entry]
        exit_state = self._lattice.states(text, stop)[chunk.leaving]
        if not (barriers := self._outer_barriers(chunk)):
            return self._ids(text, entry_state, stop, exit_state), "", []
        first, last = barriers
        head = self._ids(text[:first], entry_state, first, ("", first))
        return head, text[first:last], self._ids(text, ("", last), stop, exit_state)

    def _trace_word(self, word: str) -> list[int]:
        return self._ids(word, ("", 0), len(word), ("", len(word)))

    def _ids(
        self, text: str, entry_state: State, stop: int, exit_state: State
    ) -> list[int]:
        path = self._lattice.best_path(text, entry_state, stop, exit_state)
        return [
            piece_id
            for piece in path
            for piece_id in self._piece_ids.get(piece) or self._unknown_ids(piece)
        ]

    def _one_per_unknown_run(
        self, id_lists: pa.Array, chunks: Sequence[Chunk]
    ) -> pa.Array:
        """Collapse each run of unknown characters into one piece, assigned to the chunk where the run starts."""
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        is_unknown = ids == self._processor.unk_id()
        follows_unknown = np.append(False, is_unknown)
        for offset, (text, start, *_) in zip(offsets, chunks):
            follows_unknown[offset] = (
                start > 0 and text[start - 1] not in self._piece_ids
            )
        keep_mask = ~(is_unknown & follows_unknown[:-1])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask]
        )

    def _unknown_ids(self, character: str) -> list[int]:
        byte_ids = [
            self._processor.piece_to_id(f"<0x{byte:02X}>")
            for byte in character.encode()
        ]
        return (
            byte_ids
            if self._model.trainer_spec.byte_fallback
            else [self._processor.unk_id()]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(_WORD_CACHE_SIZE)

    @cached_property
    def _model(self) -> ModelProto:
        return ModelProto.FromString(self._content)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _lattice(self) -> Lattice:
        return Lattice(self._model)

    @cached_property
    def _piece_ids(self) -> dict[str, list[int]]:
        normal_pieces = (
            (piece_id, entry)
            for piece_id, entry in enumerate(self._model.pieces)
            if entry.type == entry.NORMAL
        )
        return {
            entry.piece.replace("▁", " "): [piece_id]
            for piece_id, entry in normal_pieces
        } | {_SYMBOL: [_SYMBOL_ID]}

    @cached_property
    def _symbol_ids(self) -> dict[str, int]:
        user_defined = (
            (piece_id, entry)
            for piece_id, entry in enumerate(self._model.pieces)
            if entry.type == entry.USER_DEFINED
        )
        return {
            entry.piece.replace("▁", " "): piece_id for piece_id, entry in user_defined
        }

    @cached_property
    def _symbol_pattern(self) -> re.Pattern:
        return re.compile(
            f"({'|'.join(map(re.escape, sorted(self._symbol_ids, key=len, reverse=True)))})"
        )

    @cached_property
    def _barrier_bytes(self) -> np.ndarray:
        """Lookup table of the byte pairs that are guaranteed to have a barrier between them."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        for before, after in self._lattice.neighbours:
            table[before.encode()[-1], after.encode()[0]] = False
        return table

    @cached_property
    def _spellings(self) -> pa.Array:
        """The decoded bytes of every id, followed by a second copy with the dummy prefix space removed."""
        surfaces, initial_surfaces = [], []
        for entry in self._model.pieces:
            is_literal = entry.type in (entry.NORMAL, entry.USER_DEFINED)
            if is_literal:
                surfaces.append(entry.piece.replace("▁", " ").encode())
            elif entry.type == entry.BYTE:
                surfaces.append(bytes.fromhex(entry.piece[3:5]))
            else:
                surfaces.append(
                    self._model.trainer_spec.unk_surface.encode()
                    if entry.type == entry.UNKNOWN
                    else b""
                )
            strip_prefix = is_literal and self._model.normalizer_spec.add_dummy_prefix
            initial_surfaces.append(
                surfaces[-1].removeprefix(b" ") if strip_prefix else surfaces[-1]
            )
        return pa.array(surfaces + initial_surfaces, pa.large_binary())

    @cached_property
    def _visible(self) -> np.ndarray:
        return pc.binary_length(self._spellings).to_numpy() > 0


def _restore_symbol_ids(ids: pa.Array, chunks: Sequence[Chunk]) -> pa.Array:
    """Replace placeholder ids with the ids of the chunks' user-defined pieces."""
    symbols = pa.array(
        [symbol for chunk in chunks for symbol in chunk.symbols], ids.type
    )
    return (
        pc.replace_with_mask(ids, pc.equal(ids, _SYMBOL_ID), symbols)
        if len(symbols)
        else ids
    )


def _chunks_from_arrow(structs: pa.Array) -> list[Chunk]:
    return [Chunk(**struct) for struct in structs.to_pylist()]


def _matrices_to_arrow(matrices: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(
        [matrix.tolist() for matrix in matrices], pa.list_(pa.list_(pa.float64()))
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_SURROGATE_REPLACEMENTS)
