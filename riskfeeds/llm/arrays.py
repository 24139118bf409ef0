"""NumPy helpers for vectorized processing of Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_leading_bytes(windows: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Mask each :func:`sliding_uint64` window to its first ``byte_counts`` bytes."""
    return windows & _BYTE_MASKS.take(byte_counts, mode="clip")


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and segment offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array with one value per row."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array) -> np.ndarray:
    """Convert a non-empty binary array of equal-length values to a byte matrix."""
    return get_byte_buffers(values)[0].reshape(len(values), -1)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from a flat array and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` to limit per-task memory use."""
    for batch in batches:
        slice_offsets = find_run_offsets(
            lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
            // target_bytes
        )
        for start, end in zip(slice_offsets[:-1], slice_offsets[1:]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric keys so that no group spans batches, yielding ``(batch, group_offsets)``."""
    pending_group = None
    for batch in batches:
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_offsets = find_run_offsets(*(combined[key].to_numpy() for key in keys))
        if len(group_offsets) > 2:
            yield combined.slice(0, group_offsets[-2]), group_offsets[:-1]
        if combined.num_rows:
            pending_group = combined.slice(group_offsets[-2])
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])
