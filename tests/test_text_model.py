"""Tests for scoring with the small ONNX classifier in the sample data, using unbatched inference as the reference."""

import json
import random
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import onnxruntime
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparison import run_reference_query
from tickerframe.models.classifiers import OnnxClassifier
from tickerframe.models.text_inputs import InputEncoder
from tickerframe.queries import news
from tickerframe.schemas import TEXT_MODEL


@pytest.fixture(scope="module")
def small_dir(sample_dir):
    return sample_dir.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def files(small_dir):
    return dict(
        pd.read_parquet(f"{small_dir}/text_model.parquet").itertuples(index=False)
    )


@pytest.fixture(scope="module")
def score(files):
    onnx_session = onnxruntime.InferenceSession(files["model.onnx"])
    config = json.loads(files["config.json"])
    tokenizer = Tokenizer.from_buffer(files["tokenizer.json"])
    chunk_size = config["max_position_embeddings"] - 2

    def compute_signed_confidence(text):
        start_id, *token_ids, end_id = tokenizer.encode(text).ids
        weighted_probs = 0
        for offset in range(0, len(token_ids), chunk_size):
            chunk = np.array(
                [[start_id, *token_ids[offset : offset + chunk_size], end_id]]
            )
            exp_logits = np.exp(
                onnx_session.run(
                    None, {"input_ids": chunk, "attention_mask": np.ones_like(chunk)}
                )[0][0]
            )
            weighted_probs += exp_logits / exp_logits.sum() * chunk.size
        sign = {"positive": 1, "negative": -1, "neutral": 0}[
            config["id2label"][str(weighted_probs.argmax())]
        ]
        return float(sign * weighted_probs.max() / weighted_probs.sum())

    return compute_signed_confidence


def make_scored_news(data_dir, score_fn):
    articles = run_reference_query("ingest_news", data_dir).to_pandas()
    articles["scored_text"] = articles.headline + ". " + articles.summary
    return articles[["symbol", "date", "scored_text"]].assign(
        sentiment_score=articles.scored_text.map(score_fn)
    )


@pytest.mark.parametrize("added", [[], ["gainloss"], ["gain loss"]])
def test_encoder_input_ids_match_full_text_tokenization(files, added):
    tokenizer = Tokenizer.from_buffer(files["tokenizer.json"])
    tokenizer.add_tokens(added)
    encoder = InputEncoder(tokenizer.to_str().encode(), max_tokens=8, pad_id=0)
    tokenizer.enable_truncation(8)
    # Fuzz the encoder with deliberately garbled synthetic texts.
    fragments = [
        "gain",
        "LOSS",
        "[SEP]",
        "x" * 60,
        *"    .,\t\n\0éΣ中😀\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(2000)
    ]
    actual = [
        (text_index, ids[mask == 1].tolist())
        for text_indices, inputs in encoder.batches(
            pa.array(["left out", *texts])[1:], 32
        )
        for text_index, ids, mask in zip(
            text_indices, inputs["input_ids"], inputs["attention_mask"], strict=True
        )
    ]
    encodings = enumerate(tokenizer.encode_batch(texts))
    assert sorted(actual) == sorted(
        (i, chunk.ids)
        for i, encoding in encodings
        for chunk in (encoding, *encoding.overflowing)
    )


def test_repeated_word_is_tokenized_once(files):
    encoder = InputEncoder(files["tokenizer.json"], max_tokens=8, pad_id=0)
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    list(encoder.batches(pa.array(["a gain", "a loss", "gain a loss"]), 32))
    tokenizer_spy.encode_batch.assert_called_once_with(
        ["a", "gain", "loss"], add_special_tokens=False
    )


def test_model_from_folder_is_loaded_once(spark, tmp_path, files, score):
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    classifier = OnnxClassifier.from_folder(spark, tmp_path.as_uri())
    assert classifier.load() is classifier.load()
    assert len(classifier.load()(pa.array(["a gain", ". "]))[0]) == 2


def test_unknown_labels_and_missing_files_are_rejected(spark, files):
    config = json.dumps(
        {"id2label": {"0": "bullish", "1": "LABEL_1", "2": "Neutral"}}
    ).encode()
    relabeled_df = spark.createDataFrame(
        (files | {"config.json": config}).items(), TEXT_MODEL
    )
    with pytest.raises(ValueError, match="bullish"):
        OnnxClassifier.from_table(relabeled_df)
    classifier = OnnxClassifier.from_table(
        relabeled_df, {"bullish": "positive", "LABEL_1": "negative"}
    )
    assert classifier.labels == ("positive", "negative", "neutral")
    with pytest.raises(ValueError, match="lacks"):
        OnnxClassifier.from_table(relabeled_df.limit(2))
