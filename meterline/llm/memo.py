"""A fixed-size cache for memoizing per-word results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from meterline.llm.batches import to_byte_buffer, lengths_to_offsets

INT_LIST_TYPE = pa.list_(pa.int32())

_KEY_BYTES = 32
_MAX_VALUES_PER_ENTRY = 11
# Odd multipliers that mix the four 64-bit parts of a key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63],
    np.uint64,
)


class WordCache:
    """A hash table from short words to short integer lists. It is only an optimization: misses are recomputed.

    Each word hashes to two slots. The primary slot permanently keeps the first word stored in it, since the frequent
    words of a corpus appear early. The secondary slot is overwritten by the most recent word.
    """

    def __init__(self, places: int = 2**20) -> None:
        self._keys = np.zeros((places, len(_HASH_MULTIPLIERS)), np.uint64)
        # Entry layout: the value count plus one (so that 0 marks an empty slot), followed by the values.
        self._entries = np.zeros((places, 1 + _MAX_VALUES_PER_ENTRY), np.int32)

    def results(
        self, distinct_words: pa.Array, compute: Callable[[list[str]], pa.ListArray]
    ) -> pa.ListArray:
        """Return each word's values as an `INT_LIST_TYPE` array, calling `compute` on the cache misses."""
        keys, key_fits = _encode_keys(distinct_words)
        primary, secondary = self._places(keys)
        in_primary = self._holds(primary, keys)
        found = in_primary.copy()
        found[~in_primary] = self._holds(secondary[~in_primary], keys[~in_primary])
        hits = np.flatnonzero(found & key_fits)
        misses = np.flatnonzero(~(found & key_fits))

        entries = self._entries.take(
            np.where(in_primary, primary, secondary)[hits], axis=0
        )
        counts = entries[:, 0] - 1
        cached = pa.ListArray.from_arrays(
            lengths_to_offsets(counts),
            entries[:, 1:][_prefix_mask(counts, _MAX_VALUES_PER_ENTRY)],
        )
        computed = compute(
            distinct_words.take(misses)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

        cacheable = key_fits[misses] & (
            computed.value_lengths().to_numpy() <= _MAX_VALUES_PER_ENTRY
        )
        to_insert = misses[cacheable]
        slots = np.where(
            self._entries[primary[to_insert], 0],
            secondary[to_insert],
            primary[to_insert],
        )
        self._store(slots, keys[to_insert], computed.filter(cacheable))
        return pa.concat_arrays([cached, computed]).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = (
            (keys ^ keys >> np.uint64(29)) @ _HASH_MULTIPLIERS >> np.uint64(24)
        ).view(np.int64)
        num_primary = len(self._keys) * 3 // 4
        return hashes % num_primary, num_primary + hashes // num_primary % (
            len(self._keys) - num_primary
        )

    def _holds(self, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (self._keys.take(places, axis=0) == keys).all(axis=1)

    def _store(
        self, places: np.ndarray, keys: np.ndarray, values: pa.ListArray
    ) -> None:
        counts = values.value_lengths().to_numpy()
        entries = np.zeros((len(places), 1 + _MAX_VALUES_PER_ENTRY), np.int32)
        entries[:, 0] = counts + 1
        entries[:, 1:][
            _prefix_mask(counts, _MAX_VALUES_PER_ENTRY)
        ] = values.flatten().to_numpy()
        places, first_indices = np.unique(places, return_index=True)
        self._keys[places], self._entries[places] = (
            keys[first_indices],
            entries[first_indices],
        )


def _encode_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width keys (zero-padded bytes ending in a length marker) and a mask of the words that fit in one."""
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(_KEY_BYTES, np.uint8)), _KEY_BYTES
    )
    keys = windows[offsets[:-1]] * _prefix_mask(lengths, _KEY_BYTES)
    keys[:, -1] = np.minimum(lengths, _KEY_BYTES) + 1
    return keys.view(np.uint64), lengths < _KEY_BYTES


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask with `width` columns, in which the first `counts[i]` values of row i are true."""
    return np.tri(width + 1, width, -1, bool).take(np.minimum(counts, width), axis=0)
