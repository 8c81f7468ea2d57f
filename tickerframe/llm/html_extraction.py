"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks."""

from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickerframe.llm.block_features import extract_block_features
from tickerframe.llm.crf import Crf, fit_crf
from tickerframe.llm.html_blocks import extract_leaf_blocks
from tickerframe.llm.texts import map_texts


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 2000) -> Crf:
    """Train an extractor on at most ``max_pages`` labelled pages, sampled by a hash of their ``html``.

    Labelled pages mark main-text elements with the ``data-main`` attribute, and any boilerplate nested inside them
    with ``data-main="false"``. Only block features and labels are collected to the driver. An extractor trained on
    empty input keeps every block.
    """
    sequence = map_texts(
        lambda: _build_training_sequences,
        "features array<long>, labels array<boolean>",
        "html",
    )
    sequences = labelled_pages.select(
        xxhash64("html").alias("draw"), sequence.alias("chain")
    )
    return fit_crf(
        [row.chain for row in sequences.orderBy("draw").limit(max_pages).collect()]
    )


def extract_main_text(pages: DataFrame, extractor: Crf) -> DataFrame:
    """Add a ``text`` column containing the blocks of ``html`` that Viterbi decoding labels as main text.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space in document
    order. Scripts, styles and other non-rendered content are excluded. No shuffle is required.

    Null pages, empty pages and pages without main text yield an empty string. Malformed markup is parsed as a
    browser would parse it. Only ``html`` is read, so nulls in other columns and duplicate rows pass through. An
    existing ``text`` column is replaced. Empty input gives empty output.
    """
    return pages.withColumn(
        "text",
        map_texts(
            lambda: partial(_extract_main_text_batch, extractor=extractor),
            "string",
            "html",
        ),
    )


def _build_training_sequences(pages: pa.Array) -> pa.Array:
    parsed_pages = map(extract_leaf_blocks, pages.to_pylist())
    sequences = [
        (extract_block_features(blocks), [block.element.is_main for block in blocks])
        for blocks in parsed_pages
    ]
    return pa.array(
        sequences,
        pa.struct({"features": pa.list_(pa.int64()), "labels": pa.list_(pa.bool_())}),
    )


def _extract_main_text_batch(pages: pa.Array, extractor: Crf) -> pa.Array:
    parsed_pages = map(extract_leaf_blocks, pages.to_pylist())
    main_blocks = (
        compress(blocks, extractor.decode(extract_block_features(blocks)))
        for blocks in parsed_pages
    )
    return pa.array(
        [" ".join(block.text for block in blocks) for blocks in main_blocks],
        pa.string(),
    )
