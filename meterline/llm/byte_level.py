"""Apply byte-level BPE tokenizers from the `tokenizers` library once per distinct word instead of per occurrence."""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from meterline.llm.batches import EncodedWords, byte_pairs
from meterline.llm.memo import WordCache

# Second-to-last UTF-8 byte of each non-ASCII whitespace character, from U+0085 to U+3000.
_WIDE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)


class ByteLevelModel:
    """A tokenizer definition and the boundaries at which text can be split without changing its tokens.

    Only the tokenizer file's contents are sent to the executors. Each worker builds its lookup tables lazily.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_path} is not byte-level BPE with the standard split and no normalizer"
            )
        self.added_tokens = [token["content"] for token in config["added_tokens"]]

    @cached_property
    def memo(self) -> WordCache:
        return WordCache()

    def words(self, texts: pa.Array) -> EncodedWords:
        """Split texts where ASCII whitespace follows non-whitespace, and where punctuation follows a letter."""
        return EncodedWords.cut(texts, self._word_starts)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = byte_pairs(data, self._cuts)
        for byte in _WIDE_SPACE_BYTES:
            is_word_start[2:] &= data[:-2] != byte
        return is_word_start

    @cached_property
    def _cuts(self) -> np.ndarray:
        split_table = np.zeros((256, 256), bool)
        split_table[ord(" ") + 1 :, list(string.whitespace.encode())] = True
        split_table[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token in self.added_tokens:
            for pair in pairwise(token.encode()):
                split_table[pair] = False
        return split_table


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(name) for name in unsupported_options)
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        )
    )
