"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, preserving the dtype of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_non_empty = offsets[:-1] < offsets[1:]
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty])
    return sums


def batch_segments(
    offsets: np.ndarray, max_values: int, max_segments: int
) -> list[slice]:
    """Group consecutive segments into batches within both limits. An oversized segment gets its own batch."""
    batches, start = [], 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        batches.append(
            slice(start, min(max(max_stop, start + 1), start + max_segments))
        )
        start = batches[-1].stop
    return batches


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary column. The column must not contain nulls."""
    _, offsets_buffer, data_buffer = column.buffers()
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    offsets = offsets[column.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
