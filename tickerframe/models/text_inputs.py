"""Tokenize texts into padded batches of token ids for a sequence classifier."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class InputEncoder:
    """Splits texts into chunks of at most ``max_tokens``, each wrapped in the tokenizer's special tokens."""

    def __init__(self, tokenizer_bytes: bytes, max_tokens: int, pad_id: int):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_padding()
        self._max_tokens = max_tokens
        self._pad_id = pad_id
        self._by_word = self._words_stand_alone()
        if self._by_word:
            self._tokenizer.no_truncation()
        else:
            self._tokenizer.enable_truncation(max_tokens)

    def batches(
        self, texts: pa.Array, batch_size: int
    ) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """Yield the source text indices and model inputs for up to ``batch_size`` chunks at a time."""
        text_indices, lengths, ids = (
            self._pieces_by_word(texts) if self._by_word else self._pieces(texts)
        )
        starts = lengths.cumsum() - lengths
        # Batch chunks of similar length together to minimise padding.
        order = lengths.argsort(kind="stable")
        for batch_start in range(0, len(order), batch_size):
            batch_indices = order[batch_start : batch_start + batch_size]
            positions = np.arange(max(lengths[batch_indices[-1]], 1))
            mask = positions < lengths[batch_indices, None]
            padded = np.full(mask.shape, self._pad_id, np.int64)
            padded[mask] = ids[(starts[batch_indices, None] + positions)[mask]]
            inputs = {"input_ids": padded, "attention_mask": mask.astype(np.int64)}
            yield text_indices[batch_indices], inputs | {
                "token_type_ids": np.zeros_like(padded)
            }

    def _words_stand_alone(self) -> bool:
        """Return whether space-separated words can be tokenized independently, as with BERT tokenizers."""
        tokenizer = self._tokenizer
        steps = [
            type(step).__name__
            for step in (tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model)
        ]
        if steps != ["BertNormalizer", "BertPreTokenizer", "WordPiece"]:
            return False
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        return not any(
            " " in text + tokenizer.normalizer.normalize_str(text)
            for text in added_tokens
        )

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's text index and length, and the concatenated token ids of all chunks."""
        encodings = [
            (encoding, *encoding.overflowing)
            for encoding in self._tokenizer.encode_batch(texts.to_pylist())
        ]
        ids = pa.array(
            [chunk.ids for chunks in encodings for chunk in chunks],
            pa.large_list(pa.int32()),
        )
        text_indices = np.arange(len(texts)).repeat(list(map(len, encodings)))
        return text_indices, ids.value_lengths().to_numpy(), ids.flatten().to_numpy()

    def _pieces_by_word(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the same chunks as ``_pieces``, tokenizing each distinct word only once."""
        words = pc.split_pattern(texts, " ")
        word_dict = words.flatten().dictionary_encode()
        encodings = self._tokenizer.encode_batch(
            word_dict.dictionary.to_pylist(), add_special_tokens=False
        )
        tokens = pa.array(
            [word.ids for word in encodings], pa.large_list(pa.int32())
        ).take(word_dict.indices)
        token_counts = np.diff(tokens.offsets.to_numpy()[words.offsets.to_numpy()])

        prefix_ids, suffix_ids = self._frame()
        max_content_tokens = self._max_tokens - len(prefix_ids) - len(suffix_ids)
        chunk_counts = np.maximum(-(-token_counts // max_content_tokens), 1)
        lengths = np.full(chunk_counts.sum(), self._max_tokens)
        lengths[chunk_counts.cumsum() - 1] -= (
            chunk_counts * max_content_tokens - token_counts
        )

        ends = lengths.cumsum()[:, None]
        ids = np.full(lengths.sum(), -1, np.int32)
        ids[ends - lengths[:, None] + np.arange(len(prefix_ids))] = prefix_ids
        ids[ends + np.arange(-len(suffix_ids), 0)] = suffix_ids
        ids[ids < 0] = tokens.flatten().to_numpy()
        return np.arange(len(texts)).repeat(chunk_counts), lengths, ids

    def _frame(self) -> tuple[list[int], list[int]]:
        """Return the special token ids that the tokenizer adds before and after a text."""
        encoding = self._tokenizer.encode("a")
        content_positions = [
            position
            for position, sequence_id in enumerate(encoding.sequence_ids)
            if sequence_id is not None
        ]
        return (
            encoding.ids[: content_positions[0]],
            encoding.ids[content_positions[-1] + 1 :],
        )
