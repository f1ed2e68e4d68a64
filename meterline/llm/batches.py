"""Process Arrow batches of texts and lists as flat NumPy arrays, so tasks avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_SIZE = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive span, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def stretches(lengths: np.ndarray, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of consecutive rows whose lengths sum to about `target_size`. Rows are never split."""
    split_indices = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // target_size)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(lengths)])
    )


def iter_slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a batch of texts or lists into slices to keep intermediate arrays small."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return stretches(lengths.fill_null(0).to_numpy(), target_size)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the spans of `data` between `offsets` as a binary array, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_pairs(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up each (previous byte, current byte) pair in a 256 x 256 boolean table."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return table.ravel().take(pairs)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch: the `distinct` words, per-occurrence `codes` and per-text `offsets`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, texts: pa.Array, find_word_starts: Callable[[np.ndarray], np.ndarray]
    ) -> EncodedWords:
        """Split texts into binary words before each byte that `find_word_starts` marks, preserving every byte."""
        data, offsets = to_byte_buffer(texts)
        is_word_start = np.append(find_word_starts(data), True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return cls._encoded(
            from_byte_buffer(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace. A text with no words yields one empty word."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        return cls._encoded(
            word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)
        )

    @classmethod
    def _encoded(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def respelled(self, replacements: pa.Array) -> EncodedWords:
        """Replace each distinct word and re-encode, so that words that become equal share a code."""
        encoded = replacements.dictionary_encode()
        return EncodedWords(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each text's words, given one integer per distinct word."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.offsets])

    def joined(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate `lists` over each text's words, given one list of 32-bit integers per distinct word."""
        data, offsets = to_byte_buffer(
            from_byte_buffer(lists.values.to_numpy(), lists.offsets.to_numpy()).take(
                self.codes
            )
        )
        return pa.ListArray.from_arrays(offsets[self.offsets] // 4, data.view(np.int32))
