"""Utilities for processing texts in size-bounded blocks and splitting them into words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tickerframe.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    sum_segments,
    mix_hash64,
    batch_segments,
)

# Body of a regex character class matching ASCII whitespace: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

BLOCK_BYTES = 1 << 20
_BLOCK_ROWS = 2048

Kernel = Callable[[pa.Array], pa.Array]


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def split_text_batch(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split a batch into blocks of whole texts to bound a task's memory usage."""
    return batch_segments(get_bytes_and_offsets(texts)[1], block_bytes, _BLOCK_ROWS)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    load_kernel: Callable[[], Kernel],
    result_type: str,
    col_name: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Map each text to one result. Each task calls ``load_kernel`` once and applies the kernel to every block."""

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = load_kernel()
        for texts in batches:
            for block in split_text_batch(texts, block_bytes):
                yield kernel(texts[block])
        release_memory()

    return apply_kernel(text_or_empty(col_name))


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to a space."""
    return b"".join(
        b" " if is_separator(byte) else byte.lower()
        for byte in map(int.to_bytes, range(256))
    )


# Split words on whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_SPLIT_TABLE = _build_translation_table(bytes.isspace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


class Words(NamedTuple):
    """The words in a block of texts, with A-Z lowercased.

    Attributes:
        data: UTF-8 bytes of the texts, with separators replaced by spaces and eight spaces of trailing padding.
        starts: Byte offset of each word in ``data``.
        lengths: Length of each word in bytes.
        bounds: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        raw, offsets = get_bytes_and_offsets(texts)
        parts = map(
            raw.data.__getitem__,
            map(slice, offsets[:-1].tolist(), offsets[1:].tolist()),
        )
        data = np.frombuffer(
            b" ".join([b"", *parts, b" " * 7]).translate(translation_table), np.uint8
        )
        is_space = data == ord(" ")
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelled(self) -> pa.BinaryArray:
        """Return the words as a binary array."""
        return to_binary_array(
            self.data[self.data != ord(" ")], lengths_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of the position-dependent hashes of its 8-byte chunks."""
        hashes = mix_hash64(
            self._pieces(self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self._pieces(
            self.starts[word_idx] + chunk_offsets,
            self.lengths[word_idx] - chunk_offsets,
        )
        hashes[long_word_idx] += sum_segments(
            mix_hash64(
                mix_hash64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA
            ),
            lengths_to_offsets(extra_chunk_counts),
        )
        return hashes

    def _pieces(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a uint64."""
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] << (8 * np.maximum(8 - lengths, 0)).astype(
            np.uint64
        )
