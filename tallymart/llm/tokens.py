"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    local_indices,
    find_runs,
)
from tallymart.llm.tasks import map_texts
from tallymart.llm.words import Words

# Number of token ids a worker's word cache can hold before it is reset; about 90 MB in total.
REMEMBERED_IDS = 10_000_000

# Words are joined into texts of this size for encoding, which is over twice as fast as encoding them individually.
_WORDS_PER_TEXT = 64
_PROBE_TEXT = "One  word,\ttwo\n\nWORDS\r\nit's\x0b3\x0c4 . é"
_ENCODERS: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split the result into pieces of at most `length` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. `tokenizer_file` is a `tokenizers` JSON file and is read only on the
    driver. Null or empty text yields only `eos_token_id`. Each row is treated as a separate document, even if its
    id is duplicated or null.
    """
    if length < 1:
        raise ValueError("the length must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        token_counts, token_ids = _get_encoder(tokenizer_broadcast).encode(
            batch["text"]
        )
        token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_token_id).astype(
            "<u4", copy=False
        )
        piece_counts = token_counts // length + 1
        row_indices = parent_indices(piece_counts)
        piece_indices = local_indices(piece_counts)
        piece_lengths = np.minimum(
            token_counts[row_indices] + 1 - piece_indices * length, length
        )
        buffers = [
            None,
            pa.py_buffer((4 * lengths_to_offsets(piece_lengths)).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * length,
                "length": piece_lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
            }
        )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_texts(
        texts_df,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word, provided the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._encode_each([_PROBE_TEXT])[1],
            self._encode_each(_PROBE_TEXT.split())[1],
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and a flat array of all token ids."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        if self._used > REMEMBERED_IDS:
            self._forget()
        words = Words(texts)
        order = np.argsort(words.hashes)
        run_starts, run_lengths = find_runs(words.hashes[order])
        self._learn(words, order[run_starts])

        spans = np.empty(len(order), np.int64)
        spans[order] = np.repeat(
            self._spans[np.searchsorted(self._hashes, words.hashes[order[run_starts]])],
            run_lengths,
        )
        token_counts = spans & 0xFFFFFFFF
        offsets = lengths_to_offsets(token_counts)
        token_ids = self._ids[
            np.arange(offsets[-1])
            + np.repeat((spans >> 32) - offsets[:-1], token_counts)
        ]
        return np.diff(offsets[words.offsets]), token_ids

    def _forget(self) -> None:
        # `_hashes` holds the sorted hashes of cached words. Each span packs a word's offset into `_ids` in its
        # high 32 bits and its token count in its low 32 bits.
        self._hashes, self._spans = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._used = np.empty(REMEMBERED_IDS, np.uint32), 0

    def _learn(self, words: Words, distinct: np.ndarray) -> None:
        """Encode and cache any uncached words. `distinct` holds the indices of the distinct words, sorted by hash."""
        hashes = words.hashes[distinct]
        insert_positions = np.searchsorted(self._hashes, hashes)
        is_uncached = (
            self._hashes.take(insert_positions, mode="clip") != hashes
            if len(self._hashes)
            else np.ones(len(hashes), bool)
        )
        text_bytes = words.data.tobytes()
        uncached_indices = distinct[is_uncached]
        byte_ranges = zip(
            words.starts[uncached_indices].tolist(),
            words.ends[uncached_indices].tolist(),
            strict=True,
        )
        token_counts, token_ids = self._encode_words(
            [text_bytes[start:end].decode() for start, end in byte_ranges]
        )
        self._hashes = np.insert(
            self._hashes, insert_positions[is_uncached], hashes[is_uncached]
        )
        self._spans = np.insert(
            self._spans,
            insert_positions[is_uncached],
            (self._used + lengths_to_offsets(token_counts)[:-1]) << 32 | token_counts,
        )
        if self._used + len(token_ids) > len(self._ids):
            self._ids = np.append(self._ids[: self._used], token_ids)
        self._ids[self._used : self._used + len(token_ids)] = token_ids
        self._used += len(token_ids)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_each`, but encode words as joined texts and map tokens back to words by character offset."""
        chunk_starts = range(0, len(words), _WORDS_PER_TEXT)
        texts = [
            " ".join(words[chunk_start : chunk_start + _WORDS_PER_TEXT])
            for chunk_start in chunk_starts
        ]
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        text_starts = np.repeat(
            word_starts[:-1:_WORDS_PER_TEXT], np.fromiter(map(len, encodings), np.int64)
        )
        token_starts = text_starts + np.fromiter(
            (start for encoding in encodings for start, _ in encoding.offsets), np.int64
        )
        token_counts = np.bincount(
            np.searchsorted(word_starts, token_starts, "right") - 1,
            minlength=len(words),
        )
        return token_counts, np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            np.uint32,
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(map(len, ids_per_text), np.int64), np.fromiter(
            itertools.chain.from_iterable(ids_per_text), np.uint32
        )


def _get_encoder(tokenizer_broadcast: Broadcast) -> Encoder:
    """Return this worker's encoder, cached across tasks until the worker drops the broadcast variable."""
    if tokenizer_broadcast not in _ENCODERS:
        # Spark allocates one core per task, so disable the tokenizer's multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[tokenizer_broadcast] = Encoder(tokenizer_broadcast.value)
    return _ENCODERS[tokenizer_broadcast]
