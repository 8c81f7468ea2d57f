"""Document scoring by cross-entropy difference (Moore and Lewis, 2010) between two word-bigram models."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tickerframe.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    mix_hash64,
)
from tickerframe.llm.joins import get_shuffle_partitions
from tickerframe.llm.stream_vbyte import PACKED_SCHEMA, pack, unpack
from tickerframe.llm.texts import Words, map_texts, split_text_batch, text_or_empty
from tickerframe.operators.frames import create_local_dataframe, union_by_name
from tickerframe.session import materialize_as_parquet

# Word IDs: the document boundary token, the out-of-vocabulary (OOV) token, and the first vocabulary word.
BOUNDARY, UNKNOWN, _FIRST_WORD = range(3)

BLOCK_TOKENS = 1 << 19
_COUNT_BLOCK_BYTES = 4 << 20

_CORPUS_NAMES = ("target", "background")
_ENCODED_TEXTS_SCHEMA = f"words {PACKED_SCHEMA}, hashes array<long>"
_LOOKUP_REQUESTS_SCHEMA = "block long, shard long, hashes array<long>"
_LOOKUP_RESPONSES_SCHEMA = (
    "block long, hashes array<long>, target array<long>, background array<long>"
)
_COUNTS_SCHEMA = f"block long, shard long, contexts {PACKED_SCHEMA}, words {PACKED_SCHEMA}, counts {PACKED_SCHEMA}, hashes array<long>"
_TOTALS_SCHEMA = "block long, shard long, target array<long>, background array<long>"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_entropy double, background_entropy double"
)


class Vocabulary(NamedTuple):
    """A task's view of the shared vocabulary: common words by descending frequency, then its block's rare words.

    Attributes:
        hashes: The hash of each of these words.
        target: Counts in the target corpus, indexed by word ID.
        background: Counts in the background corpus, indexed by word ID.
        first_rare: The ID of the first rare word. IDs from here on are local to one block.
        size: The size of the full vocabulary, including the boundary and OOV tokens.
        tokens: The total token count of the target corpus and of the background corpus.
    """

    hashes: np.ndarray
    target: np.ndarray
    background: np.ndarray
    first_rare: int
    size: int
    tokens: dict[str, int]


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    min_count: int = 2,
    broadcast_words: int = 1 << 20,
    prior_weight: float = 200.0,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Score each document by its similarity to the ``target`` corpus relative to ``docs`` as a whole.

    Text is tokenised on whitespace, and A-Z is lower-cased. Both models share one vocabulary: all words that occur at
    least ``min_count`` times in the target, with no size cap and regardless of corpus size. Every other word is counted
    and scored as the OOV token. Both models use the same smoothing: ``p(w | v) = (c(v w) + m p(w)) / (c(v) + m)`` with
    ``m = prior_weight`` and add-one unigrams. Background counts are scaled to the size of the target, which makes the
    models comparable as an equal-sized sample would, while still counting every document. Scoring is leave-one-out: a
    document's own counts are subtracted from the background, or its rare bigrams would all favour the background model.

    The bigram tables grow with the corpus and are never collected to the driver. Documents are hash-partitioned into
    blocks of about ``block_tokens`` tokens. Each block sends each of its distinct bigrams once to the shard that
    aggregates it, and receives the totals. This bounds skew: no bigram has more entries than there are blocks.

    The vocabulary also stays distributed. At most ``broadcast_words`` of the most frequent words are broadcast, and
    each block looks up its remaining words in the shards by hash. This setting affects performance but not scores.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words plus the boundary token), ``target_entropy``
    and ``background_entropy`` in bits per token, and their difference ``score``. Lower is closer to the target.

    Null or empty text consists of the boundary token only. Null and duplicate IDs are passed through, and every row is
    counted. If the target is empty, both models are uniform and all scores are 0. Other columns are ignored. Empty
    input produces empty output.
    """
    spark = docs.sparkSession
    corpora = {
        corpus: df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        for corpus, df in zip(_CORPUS_NAMES, (target, docs), strict=True)
    }
    common_vocab, rare_words_df = _build_vocabulary(corpora, min_count, broadcast_words)
    broadcast_vocab = spark.sparkContext.broadcast(tuple(common_vocab))
    first_rare = common_vocab.first_rare
    has_rare = common_vocab.size > first_rare
    num_blocks = {
        corpus: max(
            get_shuffle_partitions(spark),
            math.ceil(common_vocab.tokens[corpus] / block_tokens),
        )
        for corpus in _CORPUS_NAMES
    }
    num_shards = sum(num_blocks.values())

    def group_into_blocks(corpus: str) -> GroupedData:
        encoded = map_texts(
            lambda: partial(
                _encode_texts,
                known=pd.Index(broadcast_vocab.value[0]),
                has_rare=has_rare,
            ),
            _ENCODED_TEXTS_SCHEMA,
        )
        block_id = pmod(
            xxhash64("doc_id", octet_length("text")), lit(num_blocks[corpus])
        )
        encoded_df = corpora[corpus].select(
            block_id.alias("block"), "doc_id", encoded.alias("numbers")
        )
        return encoded_df.select("block", "doc_id", "numbers.*").groupBy("block")

    def resolve_rare_words(corpus: str) -> DataFrame:
        if not has_rare:
            return create_local_dataframe(spark, [], _LOOKUP_RESPONSES_SCHEMA)
        requests = (
            blocks[corpus]
            .applyInArrow(build_requests, _LOOKUP_REQUESTS_SCHEMA)
            .groupBy("shard")
        )
        entries = rare_words_df.withColumn(
            "shard", pmod("word", lit(num_shards))
        ).groupBy("shard")
        return requests.cogroup(entries).applyInArrow(
            _lookup_rare_words, _LOOKUP_RESPONSES_SCHEMA
        )

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_lookup_requests(block, num_shards)

    def count_bigrams(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _count_block_bigrams(
            block,
            _extend_vocabulary(Vocabulary(*broadcast_vocab.value), responses),
            num_shards,
        )

    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        return _sum_shard_counts(partial_counts, first_rare)

    def score_documents(block: pa.Table, responses: pa.Table) -> pa.Table:
        vocabulary = _extend_vocabulary(
            Vocabulary(*broadcast_vocab.value),
            responses.filter(responses["hashes"].is_valid()),
        )
        return _score_block(
            block,
            responses.filter(responses["hashes"].is_null()),
            vocabulary,
            num_shards,
            prior_weight,
        )

    blocks = {corpus: group_into_blocks(corpus) for corpus in _CORPUS_NAMES}
    lookup_dfs = {corpus: resolve_rare_words(corpus) for corpus in _CORPUS_NAMES}
    cogrouped = {
        corpus: blocks[corpus].cogroup(lookup_dfs[corpus].groupBy("block"))
        for corpus in _CORPUS_NAMES
    }
    counts_df = union_by_name(
        cogrouped[corpus]
        .applyInArrow(count_bigrams, _COUNTS_SCHEMA)
        .withColumn("side", lit(corpus))
        for corpus in _CORPUS_NAMES
    )
    responses_df = union_by_name(
        [
            counts_df.groupBy("shard").applyInArrow(sum_counts, _TOTALS_SCHEMA),
            lookup_dfs["background"],
        ]
    )
    scores_df = (
        blocks["background"]
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(score_documents, _SCORES_SCHEMA)
    )
    return scores_df.withColumn(
        "score", col("target_entropy") - col("background_entropy")
    )


def _build_vocabulary(
    corpora: dict[str, DataFrame], min_count: int, max_common_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Count all words, collect the common vocabulary words to the driver, and return the rare ones as a DataFrame."""
    block_counts_df = union_by_name(
        df.select("text")
        .mapInArrow(_count_words, "word long, count long")
        .toDF("word", corpus)
        for corpus, df in corpora.items()
    )
    sum_exprs = [
        coalesce(F.sum(corpus), lit(0)).alias(corpus) for corpus in _CORPUS_NAMES
    ]
    counts_df = materialize_as_parquet(block_counts_df.groupBy("word").agg(*sum_exprs))
    is_in_vocab = col("word").isNotNull() & (col("target") >= min_count)
    vocab_df = counts_df.where(is_in_vocab)

    histogram = (
        vocab_df.groupBy("target")
        .count()
        .orderBy(desc("target"))
        .limit(max_common_words + 1)
        .toArrow()
    )
    rare_frequencies = histogram["target"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_common_words
    ]
    is_common = col("target") > int(rare_frequencies.max(initial=-1))
    common_words = (
        vocab_df.where(is_common)
        .toArrow()
        .sort_by([("target", "descending"), ("word", "ascending")])
    )

    category = (
        when(is_in_vocab, _FIRST_WORD)
        .when(col("word").isNull(), BOUNDARY)
        .otherwise(UNKNOWN)
    )
    totals = {
        row[0]: row
        for row in counts_df.groupBy(category)
        .agg(*sum_exprs, count("*").alias("words"))
        .collect()
    }

    def get_category_totals(column: str) -> list[int]:
        return [
            totals[category_id][column] if category_id in totals else 0
            for category_id in (BOUNDARY, UNKNOWN, _FIRST_WORD)
        ]

    common_vocab = Vocabulary(
        common_words["word"].to_numpy(),
        *(
            np.concatenate(
                [
                    get_category_totals(corpus)[:_FIRST_WORD],
                    common_words[corpus].to_numpy(),
                ]
            )
            for corpus in _CORPUS_NAMES
        ),
        first_rare=_FIRST_WORD + len(common_words),
        size=_FIRST_WORD + get_category_totals("words")[_FIRST_WORD],
        tokens={corpus: sum(get_category_totals(corpus)) for corpus in _CORPUS_NAMES},
    )
    return common_vocab, vocab_df.where(~is_common)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word hashes and their counts for each block of texts. A null word holds the boundary token count."""
    for batch in batches:
        for block in split_text_batch(batch["text"], _COUNT_BLOCK_BYTES):
            texts = batch["text"][block]
            hashes, counts = np.unique(
                Words.of(texts).hashes().view(np.int64), return_counts=True
            )
            words = pa.concat_arrays([pa.array(hashes), pa.nulls(1, pa.int64())])
            yield pa.record_batch(
                {"word": words, "count": np.append(counts, len(texts))}
            )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _encode_texts(texts: pa.Array, known: pd.Index, has_rare: bool) -> pa.Array:
    """Encode each text as common word IDs plus a boundary token, with the hashes of unknown words for rare-word lookup."""
    words = Words.of(texts)
    hashes = words.hashes().view(np.int64)
    indices = known.get_indexer(hashes)
    word_ids = np.where(indices < 0, UNKNOWN, _FIRST_WORD + indices)
    packed = pack(np.insert(word_ids, words.bounds[1:], BOUNDARY), words.counts + 1)
    unresolved = np.flatnonzero((indices < 0) & has_rare)
    hash_lists = to_list_array(
        hashes[unresolved], np.searchsorted(unresolved, words.bounds)
    )
    return pa.StructArray.from_arrays([packed, hash_lists], ["words", "hashes"])


def _build_lookup_requests(block: pa.Table, num_shards: int) -> pa.Table:
    """Partition the block's distinct unknown word hashes by shard, returning one row per shard."""
    hashes = np.unique(_flatten_to_numpy(block["hashes"]))
    unique_shards, lengths = np.unique(hashes % num_shards, return_counts=True)
    hash_lists = to_list_array(
        hashes[np.argsort(hashes % num_shards)], lengths_to_offsets(lengths)
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(unique_shards)),
            "shard": unique_shards,
            "hashes": hash_lists,
        }
    )


def _lookup_rare_words(questions: pa.Table, entries: pa.Table) -> pa.Table:
    """Return each block's requested words that are in the vocabulary, with their target and background counts."""
    indices = pd.Index(entries["word"].to_numpy()).get_indexer(
        _flatten_to_numpy(questions["hashes"])
    )
    matched = np.flatnonzero(indices >= 0)
    offsets = np.searchsorted(
        matched,
        lengths_to_offsets(pc.list_value_length(questions["hashes"]).to_numpy()),
    )
    columns = (
        to_list_array(entries[name].to_numpy()[indices[matched]], offsets)
        for name in ("word", *_CORPUS_NAMES)
    )
    return pa.table(
        [questions["block"], *columns], ["block", "hashes", *_CORPUS_NAMES]
    ).filter(np.diff(offsets) > 0)


def _extend_vocabulary(common_vocab: Vocabulary, responses: pa.Table) -> Vocabulary:
    """Append a block's rare words to the common vocabulary, sorted by hash so that their IDs are stable across passes."""
    order = np.argsort(_flatten_to_numpy(responses["hashes"]))
    fields = ("hashes", *_CORPUS_NAMES)
    return common_vocab._replace(
        **{
            name: np.append(
                getattr(common_vocab, name), _flatten_to_numpy(responses[name])[order]
            )
            for name in fields
        }
    )


def _get_block_word_ids(
    block: pa.Table, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's word IDs, with rare words resolved, and the token count of each text."""
    word_ids, lengths = unpack(block["words"])
    if len(rare_hashes := vocabulary.hashes[vocabulary.first_rare - _FIRST_WORD :]):
        indices = pd.Index(rare_hashes).get_indexer(_flatten_to_numpy(block["hashes"]))
        word_ids[word_ids == UNKNOWN] = np.where(
            indices < 0, UNKNOWN, vocabulary.first_rare + indices
        )
    return word_ids, lengths


def _extract_bigrams(
    word_ids: np.ndarray, vocabulary: Vocabulary, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct bigrams sorted by shard, their shard IDs, and each token's bigram index."""
    hashes = np.append([BOUNDARY, UNKNOWN], vocabulary.hashes).view(np.uint64)
    bigram_keys, inverse = np.unique(
        np.roll(word_ids, 1) * len(hashes) + word_ids, return_inverse=True
    )
    bigrams = np.column_stack(np.divmod(bigram_keys, len(hashes)))
    bigram_hashes = mix_hash64(
        mix_hash64(hashes[bigrams[:, 0]]) + hashes[bigrams[:, 1]]
    )
    shard_ids = (bigram_hashes % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return bigrams[order], shard_ids[order], ranks[inverse]


def _count_block_bigrams(
    block: pa.Table, vocabulary: Vocabulary, num_shards: int
) -> pa.Table:
    """Count the block's bigrams and partition them by shard, returning one row per shard.

    All rare words share one placeholder ID and are distinguished by the ``hashes`` column.
    """
    bigrams, shard_ids, bigram_indices = _extract_bigrams(
        _get_block_word_ids(block, vocabulary)[0], vocabulary, num_shards
    )
    unique_shards, lengths = np.unique(shard_ids, return_counts=True)
    key_columns = {
        "block": pa.repeat(block["block"][0], len(unique_shards)),
        "shard": unique_shards.astype(np.int64),
    }
    context_ids, word_ids = np.minimum(bigrams, vocabulary.first_rare).T
    value_columns = {
        "contexts": context_ids,
        "words": word_ids,
        "counts": np.bincount(bigram_indices),
    }
    is_rare = bigrams >= vocabulary.first_rare
    offsets = lengths_to_offsets(
        sum_segments(is_rare.sum(axis=1), lengths_to_offsets(lengths))
    )
    hashes = to_list_array(vocabulary.hashes[bigrams[is_rare] - _FIRST_WORD], offsets)
    return pa.table(
        key_columns
        | {name: pack(values, lengths) for name, values in value_columns.items()}
        | {"hashes": hashes}
    )


def _sum_shard_counts(partial_counts: pa.Table, first_rare: int) -> pa.Table:
    """Return the target and background totals for each background block's bigrams, preserving their input order."""
    counts, lengths = unpack(partial_counts["counts"])
    bigrams = np.column_stack(
        [unpack(partial_counts[name])[0] for name in ("contexts", "words")]
    )
    rare_hashes, rare_indices = np.unique(
        _flatten_to_numpy(partial_counts["hashes"]), return_inverse=True
    )
    bigrams[bigrams == first_rare] += rare_indices
    _, bigram_indices = np.unique(
        bigrams[:, 0] * (first_rare + len(rare_hashes)) + bigrams[:, 1],
        return_inverse=True,
    )
    responses = partial_counts.select(["block", "shard"])
    for corpus in _CORPUS_NAMES:
        is_in_corpus = np.repeat(
            pc.equal(partial_counts["side"], corpus).to_numpy(), lengths
        )
        totals = np.bincount(bigram_indices, counts * is_in_corpus).astype(np.int64)
        responses = responses.append_column(
            corpus, to_list_array(totals[bigram_indices], lengths_to_offsets(lengths))
        )
    return responses.filter(pc.equal(partial_counts["side"], "background"))


def _score_block(
    block: pa.Table,
    totals: pa.Table,
    vocabulary: Vocabulary,
    num_shards: int,
    prior_weight: float,
) -> pa.Table:
    word_ids, lengths = _get_block_word_ids(block, vocabulary)
    vocab_size, totals, doc_indices = (
        vocabulary.size,
        totals.sort_by("shard"),
        lengths_to_segment_ids(lengths),
    )
    bigram_indices = _extract_bigrams(word_ids, vocabulary, num_shards)[2]
    target_counts, background_counts = (
        _flatten_to_numpy(totals[corpus]) for corpus in _CORPUS_NAMES
    )

    def compute_entropy(
        bigram_counts: np.ndarray, word_counts: np.ndarray, num_tokens: np.ndarray | int
    ) -> np.ndarray:
        """Return each document's cross-entropy in bits per token, with counts scaled to the size of the target."""
        scale = vocabulary.tokens["target"] / np.maximum(num_tokens, 1)
        unigram_probs = (scale * word_counts + 1) / (scale * num_tokens + vocab_size)
        bigram_probs = (scale * bigram_counts + prior_weight * unigram_probs) / (
            scale * np.roll(word_counts, 1) + prior_weight
        )
        return np.bincount(doc_indices, -np.log2(bigram_probs)) / lengths

    def leave_one_out(counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        _, inverse, in_doc_counts = np.unique(
            doc_indices * len(counts) + keys, return_inverse=True, return_counts=True
        )
        return counts[keys] - in_doc_counts[inverse]

    target_entropy = compute_entropy(
        target_counts[bigram_indices],
        vocabulary.target[word_ids],
        vocabulary.tokens["target"],
    )
    other_tokens = vocabulary.tokens["background"] - lengths[doc_indices]
    background_entropy = compute_entropy(
        leave_one_out(background_counts, bigram_indices),
        leave_one_out(vocabulary.background, word_ids),
        other_tokens,
    )
    columns = {
        "n_tokens": lengths,
        "target_entropy": target_entropy,
        "background_entropy": background_entropy,
    }
    return pa.table({"doc_id": block["doc_id"], **columns})
