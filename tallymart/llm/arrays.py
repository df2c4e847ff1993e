"""NumPy helpers for hashing and for ragged arrays (variable-length lists stored contiguously in a flat array)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd multipliers with well-mixed bits: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def distinct_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects one occurrence of each distinct value."""
    order = np.argsort(values)
    mask = np.zeros(len(values), bool)
    mask[order[find_runs(values[order])[0]]] = True
    return mask


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def salt_hashes_by_row(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt each hash with its row index, so that equal hashes from different rows no longer match."""
    return hashes.view(np.uint64) + row_indices.view(np.uint64) * MIX_MULTIPLIER_2


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths and flattened values of an Arrow list array, treating null lists as empty."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        combined.value_lengths().fill_null(0).to_numpy(),
        combined.flatten().to_numpy(),
    )
