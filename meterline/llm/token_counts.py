"""Count BPE tokens without materializing them: the token count is the byte count minus the number of merges."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from meterline.llm.byte_level import ByteLevelModel
from meterline.llm.memo import INT_LIST_TYPE
from meterline.llm.workers import map_texts


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the number of byte-level BPE tokens in each row's `text`.

    The count matches the `tokenizers` library without BOS or EOS tokens; a special token in the text counts as one.
    Null and empty texts count as 0, and long texts are not truncated. Rows, including duplicates, are counted
    independently without a shuffle. An existing `n_tokens` column is overwritten, and all other columns pass through
    unchanged. Empty input gives empty output.
    """
    return docs.withColumn(
        "n_tokens",
        map_texts(docs.sparkSession, TokenCounter(tokenizer_path), "long", "text"),
    )


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in `word`, always merging the lowest-ranked adjacent pair first (leftmost on ties).

    The symbols form a doubly linked list terminated by an empty sentinel. The heap uses lazy deletion: stale entries
    are detected by a rank mismatch and skipped. Runs in O(n log n) for a word of n symbols.
    """
    symbols = [*word, ""]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(word)))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = ""
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
        if (rank := ranks.get((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
    return num_merges


class TokenCounter(ByteLevelModel):
    """Counts the tokens in each text of a batch."""

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self.words(texts)
        counts = self.memo.results(
            words.distinct,
            lambda uncached: pa.array(zip(map(self._count, uncached)), INT_LIST_TYPE),
        )
        return pa.array(words.sums(counts.flatten().to_numpy()))

    def _count(self, word: str) -> int:
        segments = self._added.split(word)
        count = len(segments) - 1
        for segment in segments:
            for symbols, _ in self._splitter.pre_tokenize_str(segment):
                count += len(symbols) - count_merges(symbols, self._ranks)
        return count

    @cached_property
    def _ranks(self) -> dict[tuple[str, str], int]:
        merges = json.loads(self.definition)["model"]["merges"]
        return {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(merges)
        }

    @cached_property
    def _added(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, sorted(self.added_tokens, key=len, reverse=True)))
            or "(?!)"
        )

    @cached_property
    def _splitter(self) -> ByteLevel:
        return ByteLevel(add_prefix_space=False)
