"""Vectorized word tokenization and hashing over UTF-8 bytes, without creating a Python object per word.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count words with a native Spark expression, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class Words:
    """A tokenized batch of texts, with words indexed across the whole batch. Null texts are treated as empty.

    `data` holds the concatenated bytes and `text_offsets` the text boundaries. Word `i` is `data[starts[i]:ends[i]]`
    and belongs to text `rows[i]`. Text `r` has `counts[r]` words, starting at word index `offsets[r]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        byte_offsets = np.frombuffer(
            binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
        )
        self.data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ]
        self.text_offsets = byte_offsets - byte_offsets[0]

        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        return parent_indices(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The index of each word within its text."""
        return local_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each whole word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_block(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
            return mix64(
                mix64(uint64_view[start] << excess_bits)
                + remaining_bytes.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        block_offsets = 8 * (local_indices(tail_block_counts) + 1)
        tail_hashes = hash_block(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
        )
        return hashes

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full window of `width` words within one text."""
        mask = np.zeros(len(self.starts), bool)
        count = max(len(mask) - width + 1, 0)
        mask[:count] = self.rows[:count] == self.rows[width - 1 :]
        return mask

    def window_hashes(
        self, window_starts: np.ndarray, width: int, base: np.uint64 = GOLDEN_GAMMA
    ) -> np.ndarray:
        """Hash the `width`-word window at each of `window_starts`. A different odd `base` gives an unrelated hash."""
        hashes = np.zeros(len(window_starts), np.uint64)
        for offset in range(width):
            hashes *= base
            hashes += self.hashes[offset:][window_starts]
        return mix64(hashes + base)

    def covered(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by a `width`-word window at any of `window_starts`."""
        window_ends = np.zeros(len(self.starts), np.int64)
        window_ends[window_starts] = window_starts + width
        return np.maximum.accumulate(window_ends) > np.arange(len(window_ends))
