"""Deduplicate passages across documents using difference-cover anchors, keeping the earliest document's copy.

A difference cover modulo a period is a set of residues such that any two positions can be shifted into it by the
same offset, smaller than the period (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix
Array Construction and Checking", 2003). Short anchors are hashed only at those positions. Two identical windows
therefore always contain a matching anchor at the same offset, and only anchors shared by multiple documents are
extended to their enclosing windows.
"""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymart.llm.arrays import (
    MIX_MULTIPLIER_1,
    to_list_array,
    count_per_segment,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    salt_hashes_by_row,
)
from tallymart.llm.exchange import HashedKeys, estimate_bucket_count, find_shared_keys
from tallymart.llm.tasks import (
    join_lookup,
    select_texts_with_id,
    materialize_and_cleanup,
    unique_column_name,
    with_text_columns,
)
from tallymart.llm.words import Words
from tallymart.operators.lineage import release

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove from `text` every `window`-word n-gram that also occurs in a document with a smaller id.

    Adds `n_words`, `n_removed` and `removed_spans` (start word index and word count), all relative to the input
    text. Words are removed with their trailing whitespace; everything else is preserved. A larger `period` hashes
    fewer but shorter anchors, of `window - period + 1` words, and never changes the result.

    Texts that are null, empty or shorter than `window` are unchanged. Repeats within a document are kept, and rows
    with the same id are not deduplicated against each other. Rows with a null id are unchanged and are excluded
    from matching.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must be between 1 and the window")
    texts_df = select_texts_with_id(docs)
    num_buckets = estimate_bucket_count(texts_df)
    shared_anchors_df = materialize_and_cleanup(
        find_shared_keys(texts_df, partial(_anchor_keys, window, period), num_buckets)
    )
    candidates_df = texts_df.join(shared_anchors_df, "doc_id")
    duplicates_df = materialize_and_cleanup(
        find_shared_keys(
            candidates_df,
            partial(_extended_keys, window, period),
            num_buckets,
            later_only=True,
        )
    )
    release(shared_anchors_df)

    keys_col = unique_column_name(docs, "keys")
    joined_df = join_lookup(
        docs, duplicates_df.withColumnRenamed("keys", keys_col), "doc_id"
    )
    return with_text_columns(
        joined_df, partial(_remove_spans, window), _RESULT_SCHEMA, "text", keys_col
    ).drop(keys_col)


def difference_cover(period: int) -> list[int]:
    """Greedily build a difference cover modulo `period`. A period of 7 yields the optimal cover [0, 1, 3]."""

    def count_distinct_differences(residues: list[int]) -> int:
        return len({(a - b) % period for a, b in itertools.product(residues, repeat=2)})

    cover = [0]
    while count_distinct_differences(cover) < period:
        cover.append(
            max(
                range(period),
                key=lambda residue: count_distinct_differences([*cover, residue]),
            )
        )
    return sorted(cover)


def _anchors(words: Words, window: int, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and hash of each anchor."""
    anchor_width = window - period + 1
    in_cover = np.isin(np.arange(period), difference_cover(period))
    anchor_starts = np.flatnonzero(
        in_cover[words.positions % period] & words.starts_window(anchor_width)
    )
    return anchor_starts, words.window_hashes(anchor_starts, anchor_width)


def _anchor_keys(window: int, period: int, batch: pa.RecordBatch) -> HashedKeys:
    words = Words(batch["text"])
    anchor_starts, hashes = _anchors(words, window, period)
    return HashedKeys(words.rows[anchor_starts], hashes, hashes)


def _extended_keys(window: int, period: int, batch: pa.RecordBatch) -> HashedKeys:
    """Return the hashed keys of all windows that contain a shared anchor."""
    words = Words(batch["text"])
    start_indices, hashes = _anchors(words, window, period)
    shared_anchor_starts = start_indices[
        _is_listed(words.rows[start_indices], hashes, batch["keys"])
    ]
    is_candidate_start = words.covered(
        np.maximum(shared_anchor_starts - period + 1, 0), period
    )
    start_indices = np.flatnonzero(is_candidate_start & words.starts_window(window))
    routing_hashes = words.window_hashes(start_indices, window, MIX_MULTIPLIER_1)
    return HashedKeys(
        words.rows[start_indices],
        words.window_hashes(start_indices, window),
        routing_hashes,
    )


def _is_listed(
    row_indices: np.ndarray, hashes: np.ndarray, hash_lists: pa.Array
) -> np.ndarray:
    """Return a boolean mask of the hashes that appear in their row's list."""
    lengths, flat_hashes = flatten_lists(hash_lists)
    is_member = pc.is_in(
        pa.array(salt_hashes_by_row(row_indices, hashes)),
        pa.array(salt_hashes_by_row(parent_indices(lengths), flat_hashes)),
    )
    return is_member.to_numpy(zero_copy_only=False)


def _remove_spans(window: int, texts: pa.Array, repeats: pa.Array) -> dict[str, object]:
    words = Words(texts)
    has_duplicates = repeats.is_valid().to_numpy(zero_copy_only=False)
    window_starts = np.flatnonzero(
        has_duplicates[words.rows] & words.starts_window(window)
    )
    is_duplicate = _is_listed(
        words.rows[window_starts], words.window_hashes(window_starts, window), repeats
    )
    is_removed = words.covered(window_starts[is_duplicate], window)

    continues_span = np.append(
        is_removed & np.roll(is_removed, 1) & (words.positions > 0), False
    )
    first_word_indices = np.flatnonzero(is_removed & ~continues_span[:-1])
    last_word_indices = np.flatnonzero(is_removed & ~continues_span[1:])
    row_indices = words.rows[first_word_indices]
    spans = pa.StructArray.from_arrays(
        [
            words.positions[first_word_indices],
            last_word_indices - first_word_indices + 1,
        ],
        ["start", "length"],
    )

    byte_starts = words.starts[first_word_indices]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[last_word_indices + 1],
        words.text_offsets[row_indices + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    remaining_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    text_lengths = np.diff(words.text_offsets)
    np.subtract.at(text_lengths, row_indices, byte_ends - byte_starts)
    deduplicated_texts = pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(lengths_to_offsets(text_lengths).astype(np.int32)),
        pa.py_buffer(remaining_bytes),
    )
    return {
        "text": pc.if_else(texts.is_valid(), deduplicated_texts, None),
        "n_words": words.counts,
        "n_removed": count_per_segment(is_removed, words.offsets),
        "removed_spans": to_list_array(
            np.bincount(row_indices, minlength=len(texts)), spans
        ),
    }
