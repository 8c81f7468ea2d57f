"""Text quality scoring with a k-nearest-neighbours (kNN) classifier in a latent semantic analysis (LSA) space."""

from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tickerframe.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_segment_ids,
    get_bytes_and_offsets,
    mix_hash64,
)
from tickerframe.llm.tables import sample_labelled_docs
from tickerframe.llm.texts import Words, map_texts

QUALITY_THRESHOLD = 0.5

_WORD_HASH_BUCKETS = 384
_MAX_WORD_LENGTH = 24
_MATMUL_BATCH_ROWS = 256

# Lowercase letters and non-ASCII bytes are class 0. Any other character not listed here falls in the last class.
_CHAR_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if byte in chars
            ),
            0 if byte > 127 or 97 <= byte <= 122 else 7,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_TERM_COUNT = _WORD_HASH_BUCKETS + _CHAR_CLASS_COUNT**2 + _MAX_WORD_LENGTH + 8

# Unit vectors are scaled by this factor and rounded. Their dot products are then exact in float32, so a
# document's score does not depend on which batch it is in.
_QUANTISATION_SCALE = 2048


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection and the embedded training examples. Model size is bounded by the sample size.

    Attributes:
        centre: Mean term vector of the training examples.
        axes: Leading right singular vectors of the centred examples, with shape (terms, dimensions).
        vectors: Embeddings of the examples, with shape (examples, dimensions).
        labels: Label of each example, 0 or 1.
    """

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, per_class: int = 4096, dimensions: int = 48
) -> QualityModel:
    """Fit the model on at most ``per_class`` documents per ``label`` (see ``sample_labelled_docs``)."""
    terms = map_texts(lambda: _compute_term_lists, "array<float>").alias("terms")
    examples = sample_labelled_docs(docs, labels, per_class).select(
        "label", xxhash64("text").alias("order"), terms
    )
    table = examples.toArrow().sort_by([("order", "ascending"), ("label", "ascending")])
    term_matrix = (
        table["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _TERM_COUNT)
    )
    centre = term_matrix.sum(axis=0, dtype=np.float64) / max(len(term_matrix), 1)
    centred = term_matrix - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -dimensions:].copy()
    return QualityModel(
        centre,
        axes,
        _normalise_and_quantise(centred @ axes),
        table["label"].to_numpy().astype(np.float64),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add ``score``, the similarity-weighted fraction of neighbours labelled 1, and ``predicted`` to every row.

    Each document is compared with every training example by exact cosine similarity, without a shuffle. Examples
    tied with the last of the nearest ``neighbours`` also vote, and a score of exactly 0.5 predicts 1.

    A text with no words (null, empty or blank) scores 0. Any other text scores 0.5 if no example is similar to it,
    such as when the model was fitted on empty data. Only ``text`` is read, so null ids and duplicate rows pass
    through. Existing ``score`` and ``predicted`` columns are overwritten. Empty input gives empty output.
    """
    scored = docs.withColumn(
        "score", _build_score_column(docs.sparkSession, model, neighbours)
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def remove_low_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, with the schema unchanged."""
    return docs.filter(
        _build_score_column(docs.sparkSession, model, neighbours) >= QUALITY_THRESHOLD
    )


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the document-term matrix. Each feature group is a weighted unit vector of square-root frequencies.

    The feature groups are hashed words, character class bigrams, word lengths and word repetition patterns.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    word_text_ids = lengths_to_segment_ids(words.counts)
    data, offsets = get_bytes_and_offsets(texts)
    char_classes = _BYTE_TO_CHAR_CLASS.take(data)
    prev_classes = np.roll(char_classes, 1)
    prev_classes[offsets[:-1][offsets[:-1] < len(data)]] = _BYTE_TO_CHAR_CLASS[ord(" ")]

    def compute_features(
        text_ids: np.ndarray, term_ids: np.ndarray, num_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_ids * num_terms + term_ids, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    feature_groups = [
        compute_features(
            word_text_ids,
            (hashes % np.uint64(_WORD_HASH_BUCKETS)).view(np.int64),
            _WORD_HASH_BUCKETS,
        ),
        compute_features(
            lengths_to_segment_ids(np.diff(offsets)),
            prev_classes * _CHAR_CLASS_COUNT + char_classes,
            _CHAR_CLASS_COUNT**2,
        ),
        compute_features(
            word_text_ids,
            np.minimum(words.lengths, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        compute_features(
            word_text_ids,
            _compute_repetition_flags(
                hashes + word_text_ids.view(np.uint64) * GOLDEN_GAMMA
            ),
            8,
        ),
    ]
    # Vocabulary is a noisy signal in short texts, so the word and word length features are down-weighted.
    return np.hstack(
        [
            weight * values
            for weight, values in zip((0.3, 1, 0.3, 1), feature_groups, strict=True)
        ]
    )


def embed_texts(texts: pa.Array, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return the normalised, quantised LSA embedding of each text, or a zero vector for a text with no words."""
    terms = compute_term_vectors(texts).astype(np.float32)
    return _normalise_and_quantise((terms - centre) @ axes) * terms[
        :, :_WORD_HASH_BUCKETS
    ].any(axis=1, keepdims=True)


def _compute_repetition_flags(word_hashes: np.ndarray) -> np.ndarray:
    """Return three bit flags per word: equals the previous word, equals the one before it, ends a repeated trigram."""
    padded = np.concatenate([np.zeros(2, np.uint64), word_hashes])
    lag_1, lag_2 = padded[1:-1], padded[:-2]
    trigrams = word_hashes + mix_hash64(lag_1 + mix_hash64(lag_2))
    _, trigram_ids, counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    return (
        (word_hashes == lag_1)
        + 2 * (word_hashes == lag_2)
        + 4 * (counts[trigram_ids] > 2)
    )


def _compute_term_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        compute_term_vectors(texts).astype(np.float32).ravel(),
        np.arange(len(texts) + 1) * _TERM_COUNT,
    )


def _normalise_and_quantise(vectors: np.ndarray) -> np.ndarray:
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return np.rint(vectors / norms * _QUANTISATION_SCALE).astype(np.float32)


def _build_score_column(
    spark: SparkSession, model: QualityModel, neighbours: int
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(asdict(model))
    return map_texts(
        lambda: partial(
            _compute_knn_scores,
            model=QualityModel(**broadcast_model.value),
            neighbours=neighbours,
        ),
        "double",
    )


def _compute_knn_scores(
    texts: pa.Array, model: QualityModel, neighbours: int
) -> pa.Array:
    embeddings = embed_texts(texts, model.centre, model.axes)
    positive_weight, total_weight = np.zeros((2, len(texts)))
    kth_index = -min(neighbours, len(model.labels))
    for batch_start in range(0, len(texts) if kth_index else 0, _MATMUL_BATCH_ROWS):
        similarities = (
            embeddings[batch_start : batch_start + _MATMUL_BATCH_ROWS] @ model.vectors.T
        )
        cutoffs = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index], 1
        )
        row_ids, example_ids = np.divmod(
            np.flatnonzero(similarities >= cutoffs[:, None]), len(model.labels)
        )
        # Raise similarities to the fourth power so a few close examples of a rare type outweigh many distant ones.
        weights = (
            similarities[row_ids, example_ids].astype(np.float64)
            / _QUANTISATION_SCALE**2
        ) ** 4
        positive_weight += np.bincount(
            batch_start + row_ids, weights * model.labels[example_ids], len(texts)
        )
        total_weight += np.bincount(batch_start + row_ids, weights, len(texts))
    default_scores = np.where(Words.of(texts).counts > 0, QUALITY_THRESHOLD, 0.0)
    return pa.array(
        np.divide(
            positive_weight, total_weight, out=default_scores, where=total_weight > 0
        )
    )
