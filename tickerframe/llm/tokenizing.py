"""Text tokenization with the ``tokenizers`` library."""

from array import array
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tickerframe.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    batch_segments,
)
from tickerframe.llm.texts import release_memory, split_text_batch, text_or_empty

# Bytes of text encoded at a time, and the maximum bytes of distinct words in a worker's token id cache.
_PART_BYTES = 20 << 20
_MAX_CACHE_BYTES = 12 << 20

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Latin and Cyrillic letters with an optional leading space. The byte-level pre-tokenizer never splits such a piece.
_SINGLE_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+\z"

EncodedBlocks = Iterator[tuple[np.ndarray, np.ndarray]]


def tokenize_to_bytes(
    spark: SparkSession, tokenizer: Tokenizer, eos_id: int, id_dtype: np.dtype
) -> Column:
    """Tokenize the full ``text``, append ``eos_id`` and return the ids as the bytes of an ``id_dtype`` array."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": tokenizer.to_str()}
    )
    can_split = _is_plain_byte_level(tokenizer)

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse a broadcast value across a job's tasks, so the encoder and its word cache are stored in it.
        worker_cache = tokenizer_broadcast.value
        if "encode" not in worker_cache:
            worker_tokenizer = Tokenizer.from_str(worker_cache["definition"])
            worker_tokenizer.no_truncation()
            worker_tokenizer.no_padding()
            worker_cache["encode"] = (
                _PieceEncoder(worker_tokenizer)
                if can_split
                else partial(_encode_full_texts, worker_tokenizer)
            )
        for batch in batches:
            for part in batch_segments(
                get_bytes_and_offsets(batch)[1], _PART_BYTES, len(batch)
            ):
                for ids, offsets in worker_cache["encode"](batch[part]):
                    yield to_binary_array(
                        np.insert(ids.astype(id_dtype), offsets[1:], eos_id),
                        offsets + np.arange(len(offsets)),
                    )
                release_memory()

    return tokenize(text_or_empty())


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> EncodedBlocks:
    """Yield the token ids and per-text offsets for each block of texts."""
    for block in split_text_batch(texts):
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[block].to_pylist()
        ]
        id_lists = pa.array(ids, pa.large_list(pa.int32()))
        yield id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


class _PieceEncoder:
    """A much faster equivalent of ``_encode_full_texts`` that splits texts into words and caches each word's ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._remembered = (
            pa.array([], pa.binary()),
            np.empty(0, np.int32),
            np.zeros(1, np.int64),
        )

    def __call__(self, texts: pa.Array) -> EncodedBlocks:
        blocks = [
            _pieces(texts[block], self._added) for block in split_text_batch(texts)
        ]
        cached_words, ids, id_offsets = self._remembered
        word_lists = [cached_words, *(pieces.dictionary for pieces, _ in blocks)]
        all_words = pa.concat_arrays(word_lists).dictionary_encode()
        new_ids, new_offsets = _encode_pieces(
            self._tokenizer, all_words.dictionary[len(cached_words) :].cast(pa.string())
        )
        ids, id_offsets = np.concatenate([ids, new_ids]), np.concatenate(
            [id_offsets, len(ids) + new_offsets[1:]]
        )
        if all_words.dictionary.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = all_words.dictionary, ids, id_offsets

        _, *indices_by_block, _ = np.split(
            all_words.indices.to_numpy(), np.cumsum(list(map(len, word_lists)))
        )
        ids_by_word = to_binary_array(ids, id_offsets)
        for (pieces, text_offsets), word_indices in zip(
            blocks, indices_by_block, strict=True
        ):
            data, byte_offsets = get_bytes_and_offsets(
                ids_by_word.take(word_indices).take(pieces.indices)
            )
            yield data.view(ids.dtype), byte_offsets[text_offsets] // ids.itemsize


def _pieces(
    texts: pa.Array, added_tokens: list[bytes]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts where the byte-level pre-tokenizer always splits. Return the pieces and their per-text offsets.

    Splits occur before a space not followed by whitespace, and between an ASCII letter and an ASCII non-letter.
    Positions inside or adjacent to a possible added token are skipped.
    """
    data, offsets = get_bytes_and_offsets(texts)
    byte_values = np.arange(256)
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    starts_word = ~np.isin(
        byte_values, [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
    )
    ends_word = (
        (byte_values < 0x80)
        & ~is_letter
        & ~np.isin(byte_values, list(b"".join(added_tokens)))
    )
    content = data.tobytes()
    letter_mask, start_mask, end_mask = (
        np.frombuffer(content.translate(t), bool)
        for t in (is_letter, starts_word, ends_word)
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = letter_mask[:-1] & end_mask[1:]
    is_split_point[:-2] |= (data[:-1] == ord(" ")) & start_mask[1:]
    is_split_point[offsets] = True
    split_points = np.flatnonzero(is_split_point)
    return to_binary_array(data, split_points).dictionary_encode(), np.searchsorted(
        split_points, offsets
    )


def _encode_pieces(
    tokenizer: Tokenizer, pieces: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and per-piece offsets. Single words bypass the pre-tokenizer, the most expensive step."""
    tokenize_word = tokenizer.model.tokenize
    byte_to_unicode = _build_byte_to_unicode_map()
    ids, id_offsets = array("i"), array("q", [0])
    for part in batch_segments(get_bytes_and_offsets(pieces)[1], 1 << 18, len(pieces)):
        data, offsets = get_bytes_and_offsets(pieces[part])
        byte_level_text = byte_to_unicode.take(data).tobytes().decode("utf-32-le")
        word_mask = pc.match_substring_regex(
            pieces[part], _SINGLE_WORD_PATTERN
        ).to_pylist()
        for (start, end), is_word in zip(
            pairwise(offsets.tolist()), word_mask, strict=True
        ):
            if is_word:
                ids.fromlist(
                    [token.id for token in tokenize_word(byte_level_text[start:end])]
                )
            else:
                ids.fromlist(
                    tokenizer.encode(
                        str(data.data[start:end], "utf-8"), add_special_tokens=False
                    ).ids
                )
            id_offsets.append(len(ids))
    return np.asarray(ids), np.asarray(id_offsets)


def _build_byte_to_unicode_map() -> np.ndarray:
    """Map bytes to code points: printable bytes map to themselves, the rest to consecutive values from 256."""
    alphabet = np.sort([ord(symbol) for symbol in ByteLevel.alphabet()])
    code_points = np.arange(256, dtype="<u4")
    code_points[~np.isin(code_points, alphabet)] = alphabet[alphabet > 255]
    return code_points


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether splitting texts with ``_pieces`` first leaves this tokenizer's output unchanged."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, BPE)
        and not tokenizer.model.dropout
        and all(
            token.content.isascii()
            and " " not in token.content
            and not token.content.isalpha()
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
