"""Text classifiers for the sentiment job.

A classifier is a lightweight, picklable model spec. Each task calls ``load`` once and then applies
the returned function to each Arrow batch of texts.
"""

import hashlib
import json
import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tickerframe.models.text_inputs import InputEncoder

PredictFn = Callable[[pa.Array], tuple[Sequence[str], Sequence[float]]]

# The word list is serialized with each task, so its size is capped. The limit exceeds any language's vocabulary.
MAX_WORDS = 2_000_000

LABELS = ("negative", "neutral", "positive")

# Files and limits for an exported model. A single ONNX file cannot exceed 2 GiB, and longer inputs are too expensive.
MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
MAX_MODEL_BYTES = 2**31
_MAX_TOKENS = 512


class Classifier(Protocol):
    """Interface for models that predict a label and a confidence for each text.

    Slow classifiers should also define ``articles_per_task``, so that articles are repartitioned to that size.
    """

    def load(self) -> PredictFn:
        """Load the model inside a task. An error here fails the job."""


@dataclass(frozen=True)
class WordListClassifier:
    """Labels a text by comparing its positive and negative word counts.

    Words are case-insensitive runs of ASCII letters. With ``p`` positive and ``n`` negative matches, the confidence
    is ``(max(p, n) + 1) / (p + n + 2)``. This is the fallback when no pretrained model is available.
    """

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @classmethod
    def from_table(cls, words: DataFrame) -> "WordListClassifier":
        """Build the classifier from a DataFrame with ``word`` and ``polarity`` columns."""
        rows = words.take(MAX_WORDS + 1)
        if len(rows) > MAX_WORDS:
            raise ValueError(f"a word list may have at most {MAX_WORDS} words")
        return cls(
            positive=tuple(
                row.word for row in rows if row.word and row.polarity == "positive"
            ),
            negative=tuple(
                row.word for row in rows if row.word and row.polarity == "negative"
            ),
        )

    def load(self) -> PredictFn:
        """Build the lookup tables and return the prediction function."""
        vocabulary = pa.array(self.positive + self.negative, pa.string())
        labels = pa.array(LABELS)
        # Map each byte to a lowercase letter or a space, which preserves the text offsets.
        translation_table = bytes(
            ord(c.lower() if c in string.ascii_letters else " ")
            for c in map(chr, range(256))
        )

        def predict(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
            validity, offsets, data = texts.buffers()
            buffers = [
                validity,
                offsets,
                pa.py_buffer(data.to_pybytes().translate(translation_table)),
            ]
            normalised = pa.Array.from_buffers(
                texts.type, len(texts), buffers, offset=texts.offset
            )
            words = pc.ascii_split_whitespace(normalised)
            vocab_idx = (
                pc.index_in(words.flatten(), vocabulary).fill_null(-1).to_numpy()
            )
            text_idx = pc.list_parent_indices(words).to_numpy()
            match_counts = np.bincount(text_idx[vocab_idx >= 0], minlength=len(texts))
            neg_counts = np.bincount(
                text_idx[vocab_idx >= len(self.positive)], minlength=len(texts)
            )
            pos_counts = match_counts - neg_counts
            return labels.take(np.sign(pos_counts - neg_counts) + 1), (
                np.maximum(pos_counts, neg_counts) + 1
            ) / (match_counts + 2)

        return predict


@dataclass(frozen=True)
class OnnxClassifier:
    """A pretrained sequence classifier exported to ONNX. Create one with ``from_folder`` or ``from_table``.

    Texts longer than the model's maximum input length are split into chunks, whose class probabilities are
    averaged, weighted by chunk length.

    Attributes:
        files: Contents of ``MODEL_FILES``, broadcast once to each executor. Each Python worker caches the loaded
            model in the broadcast value and reuses it across tasks.
        digest: Content hash that uniquely identifies the model.
        labels: Label for each model output.
        batch_size: Chunks per inference call.
        threads: Threads per task; should match ``spark.task.cpus``.
        articles_per_task: Target partition size. Keeps a task to minutes, where a full file split would take hours.
    """

    files: Broadcast = field(repr=False)
    digest: str
    labels: tuple[str, ...]
    batch_size: int = 32
    threads: int = 1
    articles_per_task: int = 10_000

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        label_map: Mapping[str, str] | None = None,
    ) -> Self:
        """Build the classifier from a folder on any file system that Spark can read."""
        files = spark.read.format("binaryFile").load(
            [f"{folder}/{name}" for name in MODEL_FILES]
        )
        return cls.from_table(files.select("_metadata.file_name", "content"), label_map)

    @classmethod
    def from_table(
        cls, files: DataFrame, label_map: Mapping[str, str] | None = None
    ) -> Self:
        """Build the classifier from a DataFrame with ``file_name`` and ``content`` columns.

        Model labels must be positive, negative or neutral (case-insensitive), or be mapped to these by ``label_map``.
        """
        files = files.filter(col("file_name").isin(*MODEL_FILES))
        sizes = dict(files.select("file_name", length("content")).collect())
        if missing := set(MODEL_FILES) - sizes.keys():
            raise ValueError(f"the model lacks {sorted(missing)}")
        if sum(sizes.values()) > MAX_MODEL_BYTES:
            raise ValueError(f"a model may have at most {MAX_MODEL_BYTES} bytes")
        contents = {
            name: bytes(content)
            for name, content in files.select("file_name", "content").collect()
        }
        id2label = json.loads(contents["config.json"])["id2label"]
        raw_labels = [id2label[str(label_id)] for label_id in range(len(id2label))]
        labels = tuple((label_map or {}).get(name, name).lower() for name in raw_labels)
        if unknown := set(labels) - set(LABELS):
            raise ValueError(
                f"the labels {sorted(unknown)} must be mapped to {', '.join(LABELS)}"
            )
        digest = hashlib.sha256(
            b"".join(hashlib.sha256(contents[name]).digest() for name in MODEL_FILES)
        ).hexdigest()
        return cls(files.sparkSession.sparkContext.broadcast(contents), digest, labels)

    def load(self) -> PredictFn:
        """Return the prediction function, lazily loading the model and tokenizer once per worker."""
        worker_cache, key = self.files.value, repr(self)
        if key not in worker_cache:
            worker_cache[key] = self._predictor(worker_cache)
        return worker_cache[key]

    def _predictor(self, files: Mapping[str, bytes]) -> PredictFn:
        import onnxruntime

        config = json.loads(files["config.json"])
        labels = pa.array(self.labels)
        max_tokens = min(
            config.get("max_position_embeddings", _MAX_TOKENS), _MAX_TOKENS
        )
        encoder = InputEncoder(
            files["tokenizer.json"], max_tokens, config.get("pad_token_id") or 0
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        session = onnxruntime.InferenceSession(files["model.onnx"], options)
        input_names = [tensor.name for tensor in session.get_inputs()]

        def predict(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
            class_scores = np.zeros((len(texts), len(labels)))
            for text_idx, inputs in encoder.batches(texts, self.batch_size):
                logits = session.run(
                    None, {name: inputs[name] for name in input_names}
                )[0]
                lengths = (
                    inputs["attention_mask"].sum(axis=1, keepdims=True).clip(min=1)
                )
                np.add.at(class_scores, text_idx, _softmax(logits) * lengths)
            return labels.take(class_scores.argmax(axis=1)), class_scores.max(
                axis=1
            ) / class_scores.sum(axis=1)

        return predict


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
