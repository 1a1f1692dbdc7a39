"""NumPy helpers for ragged arrays: many short runs of values concatenated into one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def reuse_freed_memory() -> None:
    """Make the C allocator retain memory freed by temporary arrays to avoid repeated page faults.

    The allocator retains up to twice the largest block freed so far, if that block is under 32 MB.
    """
    np.empty(30 << 20, np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective, full-avalanche SplitMix64 mixer."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def split_runs(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Split the values into one array per run."""
    return np.split(values, np.cumsum(lengths))[:-1]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Much faster than `np.unique` when duplicates are rare."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize each run to one binary value, which Spark transfers as opaque bytes."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `to_blobs` into flat values and run lengths."""
    runs = blobs.to_numpy(zero_copy_only=False)
    lengths = (
        np.fromiter(map(len, runs), np.int64, len(runs)) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(runs), dtype), lengths
