import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tickerframe.llm import stream_vbyte
from tickerframe.llm.mixing import mix_sources, apply_mixture
from tickerframe.llm.token_files import read_token_files, write_token_files
from tickerframe.operators.frames import create_local_dataframe

EOS_TOKEN_ID = 2
FRAGMENTS = [
    "a",
    "Zo",
    "é",
    "Жß",
    "×",
    "日",
    "😀",
    "1",
    "'s",
    "'",
    "ll",
    ".",
    "!",
    "<",
    "|",
]
FRAGMENTS += ["<|endoftext|>", "\x00", "\x1c"]
SPACES = [" ", " ", " ", "\n", "\t", "\r", "\u00a0", "\u0085", "\u2003", "\u3000"]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def make_random_texts(count):
    rng = random.Random(3)
    return [
        "".join(rng.choices(FRAGMENTS + SPACES, k=rng.randrange(40)))
        for _ in range(count)
    ]


def test_stream_vbyte_encodes_known_sequence():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes(range(1, 12))]


@given(
    st.lists(
        st.lists(
            st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
        ),
        min_size=1,
    )
)
@settings(database=None, deadline=None)
def test_stream_vbyte_round_trips_batches_and_single_sequences(sequences):
    values = np.array(sum(sequences, []), np.uint32)
    counts = np.array(list(map(len, sequences)))
    control, data = stream_vbyte.encode(values, counts)
    assert stream_vbyte.decode(control, data, counts).tolist() == values.tolist()
    assert (
        stream_vbyte.decode(control[-1:], data[-1:], counts[-1:]).tolist()
        == sequences[-1]
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_match_tokenizer_output_in_order(spark, tmp_path, name):
    rows = [
        *enumerate(make_random_texts(3000), 10_000),
        *((doc_id, make_prose(doc_id)) for doc_id in range(50)),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs, str(tmp_path), get_tokenizer_path(name), EOS_TOKEN_ID, shard_tokens=50_000
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (
            doc_id,
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID],
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    files = sorted((tmp_path / "shards").glob("part-*"))
    assert len(files) > 8
    assert [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ] == [r.start for r in actual]

    counts = Counter(token for _, ids in expected for token in ids)
    ranked_ids = (
        pq.read_table(tmp_path / "ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_ids[: len(counts)] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )


def test_long_documents_with_adjacent_ids_do_not_skew_shard_sizes(spark, tmp_path):
    rows = [(doc_id, " a" * (999 if doc_id < 100 else 1)) for doc_id in range(3000)]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        get_tokenizer_path(),
        EOS_TOKEN_ID,
        shard_tokens=10_000,
    )
    shard_sizes = [
        sum(pq.read_table(file)["n_tokens"].to_pylist())
        for file in (tmp_path / "shards").glob("part-*")
    ]
    assert sum(shard_sizes) == 100 * 1000 + 2900 * 2 and max(shard_sizes) <= 12_000


def test_mixture_can_be_written_in_shuffled_order(spark, tmp_path):
    rows = [
        (doc_id, make_prose(doc_id, 9), "web" if doc_id % 10 else "books")
        for doc_id in range(200)
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string, source string")
    )
    mixture = mix_sources(docs, {"web": 1, "books": 1}, shards=3)
    mixed_df = apply_mixture(docs, mixture, order_column="position")
    write_token_files(
        mixed_df, str(tmp_path), get_tokenizer_path(), EOS_TOKEN_ID, order_by="position"
    )
    written_ids = [
        row.doc_id
        for row in read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    ]
    assert written_ids == [
        row.doc_id for row in mixture.placements.orderBy("shard", "position").collect()
    ]
    assert written_ids != sorted(written_ids) and written_ids.count(0) == 3


def test_empty_input_reads_back_empty(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(), EOS_TOKEN_ID
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
