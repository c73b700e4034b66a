"""NumPy views of Arrow columns and indexing helpers for ragged arrays."""

import numpy as np
import pyarrow as pa


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and its row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's non-null elements and row offsets. Null lists are treated as empty."""
    values = column.flatten()
    offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    if values.null_count:
        offsets = lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return values.drop_null().to_numpy(), offsets


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a byte buffer and row offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length) into one array."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(boundary_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths from a mask of boundaries between adjacent elements."""
    offsets = np.concatenate(([True], boundary_mask, [True])).nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of equal values in a non-empty array."""
    return find_runs(values[1:] != values[:-1])


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split rows into contiguous slices, each exceeding `target_weight` by at most its last row."""
    if not len(weights):
        return []
    starts, lengths = find_equal_runs(lengths_to_offsets(weights)[:-1] // target_weight)
    return [
        slice(start, end)
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
