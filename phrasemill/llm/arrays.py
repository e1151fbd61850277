"""NumPy helpers for ragged arrays, stored as one flat array of values plus the start offset of each list."""

import numpy as np
import pandas as pd
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each value, assigned in order of appearance, and the first index of each code."""
    codes, _ = pd.factorize(values, size_hint=len(values) // 4 + 1)
    return codes, np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of hashes that duplicate an earlier one and, for each, the index of its first occurrence.

    This is faster than a hash table when most hashes are distinct: a single sort on the low hash bits, with the indices
    packed below them, eliminates every hash whose low bits are unique.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(hashes << index_bits | np.arange(len(hashes), dtype=np.uint64))
    matches_prev = np.zeros(len(hashes) + 1, bool)
    matches_prev[1:-1] = packed[1:] ^ packed[:-1] < 1 << index_bits
    candidates = (
        packed[matches_prev[1:] | matches_prev[:-1]] & (1 << index_bits) - 1
    ).view(np.int64)
    is_run_start = run_start_mask(hashes[candidates])
    if is_run_start.sum() > (matches_prev[1:] & ~matches_prev[:-1]).sum():
        candidates = candidates[np.argsort(hashes[candidates], kind="stable")]
        is_run_start = run_start_mask(hashes[candidates])
    return candidates[~is_run_start], np.repeat(
        candidates[is_run_start], run_lengths(is_run_start) - 1
    )


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_parts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list. Null lists have length 0."""
    lists = ensure_contiguous(column)
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a ``data`` buffer and byte ``offsets``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def binary_parts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty values."""
    values = ensure_contiguous(column.cast(pa.large_binary()).fill_null(b""))
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ensure_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
