import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerframe.llm.texts import PUNCTUATION_SPLIT_TABLE, Words, split_text_batch

TEXTS_STRATEGY = st.lists(
    st.text("aAbZé日\x00_ \t\n\x0b\x1c\u00a0.", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_word_splitting_matches_regex_reference(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    for words, pattern in (
        (Words.of(column), rb"[^\x20\x09-\x0D]+"),
        (
            Words.of(column, PUNCTUATION_SPLIT_TABLE),
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        ),
    ):
        expected = [re.findall(pattern, text.encode().lower()) for text in texts]
        assert words.counts.tolist() == list(map(len, expected))
        assert words.spelled().to_pylist() == sum(expected, [])


def test_hashes_match_only_for_equal_words_ignoring_case():
    words = [
        "a",
        "A",
        "a\x00",
        "\x00a",
        "abcdefgh",
        "abcdefghi",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    words += ["x" * size for size in range(1, 40)] + [
        "--------abcdefgh12345678",
        "--------12345678abcdefgh",
    ]
    hashes = (
        Words.of(pa.array([" ".join(words), "\n".join(words)])).hashes().reshape(2, -1)
    )
    assert np.array_equal(*hashes)
    assert hashes[0, 0] == hashes[0, 1] and len(set(hashes[0])) == len(words) - 1


def test_split_text_batch_keeps_every_text_intact():
    texts = pa.array(["ab", "", "a text beyond the size", "cd", "ef", "gh"])
    assert [texts[block].to_pylist() for block in split_text_batch(texts, 4)] == [
        ["ab", ""],
        ["a text beyond the size"],
        ["cd", "ef"],
        ["gh"],
    ]
