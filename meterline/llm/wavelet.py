"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) that stores the token ids of one shard."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_CHUNK_SIZE = 2**17


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of `length` token ids stored as bit `planes`, one per bit of an id's index in the `alphabet`.

    The first plane holds every token's most significant bit. Each later plane holds the next bit, with the tokens
    stably partitioned so that those with a 0 in the previous plane come first. Rank queries on the planes track a
    position through that reordering, so `access`, `rank` and `select` take one step per plane. The alphabet is sorted
    by descending frequency, which produces long runs in the planes so that they compress well.
    """

    length: int
    alphabet: np.ndarray
    planes: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        vocab_size = int(ids.max(initial=0)) + 1
        counts = sum(
            (
                np.bincount(ids[chunk], minlength=vocab_size)
                for chunk in _chunk_slices(len(ids))
            ),
            np.zeros(vocab_size, np.int64),
        )
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(vocab_size, np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))

        codes = id_to_code[ids]
        planes = np.zeros(
            (_bit_depth(alphabet), (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8),
            np.uint8,
        )
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            zeros, ones = [codes[:0]], []
            for chunk in _chunk_slices(len(ids)):
                bits = codes[chunk] & (1 << shift) != 0
                plane[chunk.start // 8 :][: (len(bits) + 7) // 8] = np.packbits(
                    bits, bitorder="little"
                )
                zeros.append(codes[chunk].compress(~bits))
                ones.append(codes[chunk].compress(bits))
            np.concatenate(zeros + ones, out=codes)
        return cls(len(ids), alphabet, planes.view("<u8"))

    @classmethod
    def from_bytes(
        cls, length: int, alphabet: np.ndarray, planes: bytes
    ) -> WaveletMatrix:
        return cls(
            length,
            alphabet,
            np.frombuffer(planes, "<u8").reshape(_bit_depth(alphabet), -1),
        )

    def decode(self) -> np.ndarray:
        """Return all ids in order. Inverting the reordering plane by plane is much faster than accessing each id."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            zeros, ones = np.split(codes, [self._zeros[level]])
            ones |= 1 << shift
            codes = np.empty_like(codes)
            for chunk in _chunk_slices(self.length):
                chunk_codes = codes[chunk]
                packed = self.planes[level, chunk.start // 64 : chunk.stop // 64]
                bits = np.unpackbits(
                    packed.view(np.uint8), count=len(chunk_codes), bitorder="little"
                ).view(bool)
                zero_indices = np.flatnonzero(~bits)
                one_indices = np.flatnonzero(bits)
                chunk_codes[zero_indices], zeros = (
                    zeros[: len(zero_indices)],
                    zeros[len(zero_indices) :],
                )
                chunk_codes[one_indices], ones = (
                    ones[: len(one_indices)],
                    ones[len(one_indices) :],
                )
        return self.alphabet.astype(np.min_scalar_type(self.alphabet.max(initial=0)))[
            codes
        ]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at `positions`."""
        positions = np.asarray(positions, np.int64)
        codes = np.zeros_like(positions)
        for level, plane in enumerate(self.planes):
            bits = plane.view(np.uint8)[positions // 8] >> positions % 8 & 1
            codes = 2 * codes + bits
            positions = self._below(level, positions, bits)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token` before each of the `positions`."""
        if token not in self._codes:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._bottom(token, np.append(positions, 0).astype(np.int64))
        return leaf_positions[:-1] - leaf_positions[-1]

    def count(self, token: int) -> int:
        return int(self.rank(token, np.array([self.length]))[0])

    def select(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based `occurrences` of `token`, which must be below its `count`."""
        positions = self._bottom(token, np.zeros(1, np.int64)) + occurrences
        for level, bit in reversed(list(enumerate(self._bits(token)))):
            positions = self._select_bit(
                level, bit, positions - bit * self._zeros[level]
            )
        return positions

    def _bits(self, token: int) -> list[int]:
        return [
            self._codes[token] >> shift & 1
            for shift in reversed(range(len(self.planes)))
        ]

    def _bottom(self, token: int, positions: np.ndarray) -> np.ndarray:
        for level, bit in enumerate(self._bits(token)):
            positions = self._below(level, positions, bit)
        return positions

    def _below(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        """Map `positions` at `level` to their positions in the next plane, given the tokens' `bits`."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = np.where(
            prefix_lengths > 0,
            self._blocks[level, blocks] << (64 - prefix_lengths) % 64,
            0,
        )
        ones = self._ones_before[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bits, self._zeros[level] + ones, positions - ones)

    def _select_bit(self, level: int, bit: int, occurrences: np.ndarray) -> np.ndarray:
        ones = self._ones_before[level]
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        blocks = np.searchsorted(block_ranks, occurrences, "right") - 1
        bits = np.unpackbits(
            self._blocks[level, blocks].view(np.uint8), axis=1, bitorder="little"
        )
        running_counts = np.cumsum(bits == bit, axis=1, dtype=np.int16)
        return blocks * _BLOCK_BITS + np.argmax(
            running_counts > (occurrences - block_ranks[blocks])[:, None], axis=1
        )

    @cached_property
    def _codes(self) -> dict[int, int]:
        return {token: code for code, token in enumerate(self.alphabet.tolist())}

    @property
    def _blocks(self) -> np.ndarray:
        return self.planes.reshape(len(self.planes), -1, _BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """Rank directory: for each plane, the number of set bits before each block, followed by the total."""
        ones = np.bitwise_count(self._blocks).sum(axis=2, dtype=np.int64)
        return np.pad(ones.cumsum(axis=1), ((0, 0), (1, 0)))

    @cached_property
    def _zeros(self) -> np.ndarray:
        return self.length - self._ones_before[:, -1]


def _bit_depth(alphabet: np.ndarray) -> int:
    return max(len(alphabet) - 1, 1).bit_length()


def _chunk_slices(length: int) -> list[slice]:
    """Split a range into slices small enough to fit in the CPU cache."""
    return [
        slice(start, start + _CHUNK_SIZE) for start in range(0, length, _CHUNK_SIZE)
    ]
