"""NumPy helpers for ragged arrays: many short sequences stored as a flat array with start offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence, returning 0 for empty sequences."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_non_empty = np.diff(offsets) > 0
    totals[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=totals.dtype
    )
    return totals


def split_sequences(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split sequences into chunks of at most `max_length`.

    Return each chunk's parent sequence index, start offset within that sequence, and length.
    """
    chunk_counts = -(-lengths // max_length)
    sequence_indices = parent_indices(chunk_counts)
    starts = concat_ranges(0, chunk_counts) * max_length
    return (
        sequence_indices,
        starts,
        np.minimum(lengths[sequence_indices] - starts, max_length),
    )


def iter_batch_slices(sizes: np.ndarray, max_total_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_total_size`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_total_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from the previous one in any key."""
    run_start_mask = np.ones(len(keys[0]), bool)
    run_start_mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return run_start_mask


def run_start_indices(run_start_mask: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run."""
    return np.maximum.accumulate(
        np.where(run_start_mask, np.arange(len(run_start_mask)), 0)
    )


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance, returning the integer codes and the distinct values."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code from `factorize`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return values.to_numpy(zero_copy_only=False)


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array. The array must have no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary_array = values.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow array with one list of structs per sequence."""
    return pa.LargeListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
