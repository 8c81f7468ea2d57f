"""Stream VByte (Lemire, Kurz and Rupp, 2018): byte-aligned integer compression with separate control and data streams.

Each value takes one to four little-endian data bytes. Its byte length minus one is stored in two bits of a control
byte, with the first of four values in the lowest bits. Each sequence starts a new control byte, and unused bits are 0.
"""

import numpy as np
import pyarrow as pa

from tickerframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    sum_segments,
)

PACKED_SCHEMA = "struct<count long, control binary, data binary>"

# Lookup tables by control byte: the byte lengths of its four values, their sum, and which of the 16 bytes are stored.
_BYTE_LENGTHS = 1 + (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)
_TOTAL_BYTE_LENGTHS = _BYTE_LENGTHS.sum(axis=1)
_STORED_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def encode(
    values: np.ndarray, counts: np.ndarray
) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """Encode each sequence as control bytes and data bytes. ``counts`` gives the number of values per sequence."""
    padding = -counts % 4
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(np.cumsum(counts), padding), 0
    )
    length_codes = sum(
        (padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = padded.view(np.uint8).compress(
        _get_stored_byte_mask(control, _get_padding_slots(counts))
    )
    control_offsets = lengths_to_offsets((counts + padding) // 4)
    data_offsets = lengths_to_offsets(
        sum_segments(_TOTAL_BYTE_LENGTHS[control], control_offsets) - padding
    )
    return to_binary_array(control, control_offsets), to_binary_array(
        data, data_offsets
    )


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all sequences into one flat array, using a control byte lookup table to position the data bytes."""
    padding_slots = _get_padding_slots(counts)
    is_stored = _get_stored_byte_mask(get_bytes_and_offsets(control)[0], padding_slots)
    padded = np.zeros(len(is_stored), np.uint8)
    padded[np.flatnonzero(is_stored)] = get_bytes_and_offsets(data)[0]
    return np.delete(padded.view("<u4"), padding_slots)


def pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Encode the sequences as a struct column matching ``PACKED_SCHEMA``."""
    return pa.StructArray.from_arrays(
        [counts, *encode(values, counts)], ["count", "control", "data"]
    )


def unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``pack`` back into its values and counts."""
    counts, control, data = column.combine_chunks().flatten()
    return decode(control, data, counts.to_numpy()).astype(np.int64), counts.to_numpy()


def _get_padding_slots(counts: np.ndarray) -> np.ndarray:
    """Return the indices of the unused slots in each sequence's last control byte."""
    padding = -counts % 4
    return concat_ranges(np.cumsum(counts + padding) - padding, padding)


def _get_stored_byte_mask(control: np.ndarray, padding_slots: np.ndarray) -> np.ndarray:
    is_stored = _STORED_BYTE_MASKS.take(control, axis=0).reshape(-1, 4)
    is_stored[padding_slots] = False
    return is_stored.ravel()
