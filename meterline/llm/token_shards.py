"""Store token ids in compressed shards that can be read, counted and searched without a separate index.

Each shard is a Zstandard-compressed Parquet file with a single record. Using Parquet lets Spark write it to any
storage backend and commit it exactly once, even if its task is retried. The record has these columns:

    shard     sort key of the shard
    n_tokens  number of tokens in the shard
    doc_ids   document ids, in order
    doc_ends  end offset of each document
    alphabet  distinct token ids, most frequent first
    planes    wavelet matrix: little-endian bit planes, most significant first, each padded to the next multiple of
              512 bits
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm.batches import from_byte_buffer, iter_slices, stretches
from meterline.llm.byte_level import ByteLevelModel
from meterline.llm.corpus import sanitize_text
from meterline.llm.memo import INT_LIST_TYPE
from meterline.llm.wavelet import WaveletMatrix
from meterline.llm.workers import prepare_workers, share
from meterline.operators.sequences import with_running_total
from meterline.operators.skew import broadcast_if_small

SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, doc_ends array<long>, alphabet array<long>, planes binary"

_SHARDS_PER_TASK = 2**32
_TASKS_PER_CHUNK = 1024
_BYTES_PER_STEP = 2**22
_WORDS_PER_CALL = 512
_LOOKUPS_PER_STEP = 2**14


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    shard_tokens: int = 2**24,
) -> TokenShards:
    """Tokenize each row's `text`, append `end_id`, and write the token ids to a new `folder`, sorted by `doc_id`.

    A shard is closed once it holds at least `shard_tokens` tokens, and documents are never split across shards. A null
    or empty text encodes to just `end_id`. Null ids sort first; rows with duplicate ids are all written, ordered by a
    hash of their text. Other columns are ignored. Empty input produces a folder that reads back as empty.
    """
    encoder = share(docs.sparkSession, _DocumentEncoder(tokenizer_path, end_id))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        for shard_id, documents in enumerate(
            _group_into_shards(encoder.value.documents(batches), shard_tokens),
            first_shard_id,
        ):
            yield _serialize_shard(shard_id, documents)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards_df = sorted_df.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        build_shards, SHARD_SCHEMA
    )
    write_options = {
        "maxRecordsPerFile": 1,
        "parquet.enable.dictionary": False,
        "parquet.column.statistics.enabled": False,
    }
    shards_df.write.options(**write_options).parquet(folder, compression="zstd")
    return TokenShards(docs.sparkSession, folder)


@dataclass(frozen=True)
class TokenShards:
    """Reads a folder of shards, each within a single task. Positions are 0-based token offsets across all shards."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position and token `ids`, packed as little-endian uint32."""

        def decode_documents(shard: _ShardReader) -> Iterator[dict]:
            token_ids = shard.matrix.decode()
            for rows in stretches(np.diff(shard.offsets)):
                offsets = shard.offsets[rows.start : rows.stop + 1]
                packed = from_byte_buffer(
                    token_ids[offsets[0] : offsets[-1]].astype("<u4"),
                    offsets - offsets[0],
                ).cast(pa.binary())
                yield {
                    "doc_id": shard.doc_ids[rows],
                    "start": shard.start + offsets[:-1],
                    "ids": packed,
                }

        return self._ask(
            self._records, decode_documents, "doc_id long, start long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the `token` at each `position` in [`start`, `stop`). Only shards overlapping the range are decoded."""

        def read_tokens(shard: _ShardReader) -> Iterator[dict]:
            for positions in _iter_index_batches(
                max(start - shard.start, 0),
                min(stop - shard.start, shard.matrix.length),
            ):
                yield {
                    "position": shard.start + positions,
                    "token": shard.matrix.access(positions),
                }

        overlapping_df = self._records.filter(
            (F.col("start") < stop) & (F.col("end") > start)
        )
        return self._ask(overlapping_df, read_tokens, "position long, token long")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return each requested `token` with its total `count` across all shards."""
        distinct_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _ShardReader) -> Iterator[dict]:
            yield {
                "token": distinct_tokens,
                "count": np.array(
                    [shard.matrix.count(token) for token in distinct_tokens], np.int64
                ),
            }

        shard_counts_df = self._ask(
            self._records, count_tokens, "token long, count long"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of `token`, with the `doc_id` and the `offset` within that document."""

        def find_occurrences(shard: _ShardReader) -> Iterator[dict]:
            for occurrence_indices in _iter_index_batches(0, shard.matrix.count(token)):
                positions = shard.matrix.select(token, occurrence_indices)
                doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
                offsets = positions - shard.offsets[doc_indices]
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": offsets,
                }

        return self._ask(
            self._records, find_occurrences, "position long, doc_id long, offset long"
        )

    @cached_property
    def _records(self) -> DataFrame:
        """Shard records with their global `start` and `end` positions, computed by scanning only the shard sizes."""
        shards_df = self.spark.read.schema(SHARD_SCHEMA).parquet(self.folder)
        chunk = F.expr(f"shard div {_SHARDS_PER_TASK * _TASKS_PER_CHUNK}")
        ends_df = with_running_total(
            shards_df.select("shard", "n_tokens"),
            [],
            ["shard"],
            chunk,
            F.col("n_tokens"),
            "end",
        )
        ranges_df = ends_df.select(
            "shard", (F.col("end") - F.col("n_tokens")).alias("start"), "end"
        )
        return shards_df.join(broadcast_if_small(ranges_df), "shard")

    def _ask(
        self,
        shards_df: DataFrame,
        shard_fn: Callable[[_ShardReader], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for record in batch.to_struct_array():
                    yield from map(pa.record_batch, shard_fn(_ShardReader(record)))

        prepare_workers(self.spark)
        return shards_df.mapInArrow(map_shards, schema)


class _ShardReader:
    def __init__(self, record: pa.StructScalar) -> None:
        self.start = record["start"].as_py()
        self.doc_ids = record["doc_ids"].values
        self.offsets = np.append(0, record["doc_ends"].values.to_numpy())
        alphabet = record["alphabet"].values.to_numpy()
        self.matrix = WaveletMatrix.from_bytes(
            record["n_tokens"].as_py(), alphabet, record["planes"].as_buffer()
        )


Document = tuple[int | None, np.ndarray]


class _DocumentEncoder(ByteLevelModel):
    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        super().__init__(tokenizer_path)
        self._end_id = end_id

    def documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
        """Yield each row's `doc_id` and token ids, downcast to the smallest dtype that fits."""
        for batch in batches:
            for rows in iter_slices(batch["text"], _BYTES_PER_STEP):
                words = self.words(batch["text"][rows])
                token_lists = words.joined(
                    self.memo.results(words.distinct, self._encode)
                )
                ends = token_lists.offsets.to_numpy()[1:]
                token_ids = np.insert(token_lists.values.to_numpy(), ends, self._end_id)
                token_ids = token_ids.astype(np.min_scalar_type(token_ids.max()))
                yield from zip(
                    batch["doc_id"][rows].to_pylist(),
                    np.split(token_ids, ends + np.arange(1, len(ends) + 1)),
                )

    def _encode(self, words: list[str]) -> pa.ListArray:
        token_lists = [pa.array([], INT_LIST_TYPE)]
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(word_batch) + 1))
            token_lists.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))
            )
        return pa.concat_arrays(token_lists)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _group_into_shards(
    documents: Iterable[Document], shard_tokens: int
) -> Iterator[list[Document]]:
    shard, num_tokens = [], 0
    for doc_id, token_ids in documents:
        shard.append((doc_id, token_ids))
        num_tokens += len(token_ids)
        if num_tokens >= shard_tokens:
            yield shard
            shard, num_tokens = [], 0
    if shard:
        yield shard


def _serialize_shard(shard_id: int, documents: list[Document]) -> pa.RecordBatch:
    doc_ids, token_arrays = zip(*documents)
    matrix = WaveletMatrix.build(np.concatenate(token_arrays))
    list_columns = {
        "doc_ids": doc_ids,
        "doc_ends": np.cumsum([len(tokens) for tokens in token_arrays]),
        "alphabet": matrix.alphabet,
    }
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.length],
            **{
                name: pa.array([values], pa.list_(pa.int64()))
                for name, values in list_columns.items()
            },
            "planes": from_byte_buffer(
                matrix.planes, np.array([0, matrix.planes.size])
            ).cast(pa.binary()),
        }
    )


def _iter_index_batches(start: int, stop: int) -> Iterator[np.ndarray]:
    return (
        np.arange(offset, min(offset + _LOOKUPS_PER_STEP, stop))
        for offset in range(start, stop, _LOOKUPS_PER_STEP)
    )
