"""Toxicity scoring tests. All insults and their obfuscated spellings are synthetic test data."""

import random
from itertools import product

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    words,
)
from tickerframe.llm.folding import fold_texts, build_folding_table
from tickerframe.llm.lexicon_learning import fit_lexicon
from tickerframe.llm.toxicity import Lexicon, score_toxicity
from tickerframe.operators.frames import create_local_dataframe

TOXIC_TEXTS = [f"{make_prose(seed)} grumba grumbo grumbu" for seed in range(40)]
CLEAN_TEXTS = [make_prose(seed) for seed in range(100, 700)]


def score_by_doc_id(spark, rows, lexicon=Lexicon()):
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), lexicon
    ).collect()
    assert len(scored) == len(rows)
    return {row.doc_id: row for row in scored}


def fit_test_lexicon(spark, toxic_texts, clean_texts, **options):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    docs = documents(spark, list(enumerate(toxic_texts + clean_texts)))
    return fit_lexicon(
        docs, create_local_dataframe(spark, labels, "doc_id long, label int"), **options
    )


def get_learned_terms(lexicon):
    return lexicon.weights.keys() - Lexicon().weights.keys()


def test_obfuscated_spellings_fold_to_canonical_form():
    table = build_folding_table()
    obfuscated = ["IDIOT", "1d10t", "іdіоt", "ｉｄｉｏｔ", "𝐢𝐝𝐢𝐨𝐭", "id\u200biot"]
    obfuscated += ["id!ot", "idiot!!", "idiot$$$", "«īdiot»"]
    assert set(fold_texts(obfuscated, table)) == {" idiot "}
    assert fold_texts(["l0$er", "a$$ ...  \n b", "", " !", "é e"], table) == [
        " ioser ",
        " ass b ",
        " ",
        " ",
        " é e ",
    ]


def test_terms_match_words_stems_and_phrases_outside_exceptions(spark):
    lexicon = Lexicon(
        {"rat": 1, "toad*": 1, "toadface": 1, "go away": 1},
        ("lab rat", "toadstool*"),
        offset=1,
    )
    texts = [
        "R4T, rat",
        "ratio brat",
        "toadish",
        "go \n away!",
        "a lab rat, toadstools",
        "lab rat rat",
        "toadface",
    ]
    scored = score_by_doc_id(spark, list(enumerate(texts)), lexicon)
    assert [scored[doc_id].terms for doc_id in range(7)] == [
        ["rat"],
        [],
        ["toad*"],
        ["go away"],
        [],
        ["rat"],
        ["toadface"],
    ]
    assert [doc_id for doc_id in range(7) if scored[doc_id].predicted] == [0]


def test_score_decreases_with_length_and_text_is_not_truncated(spark):
    scored = score_by_doc_id(
        spark,
        [
            (size, f"{make_prose(1, size)} stupid m0ron")
            for size in (0, 100, 1000, 100_000)
        ],
    )
    assert (
        scored[0].score
        > scored[100].score
        >= 0.7
        > scored[1000].score
        > scored[100_000].score
    )
    assert scored[100_000].terms == ["moron*", "stupid*"]


def test_edge_case_rows_are_not_toxic(spark):
    scores = {
        row.score for row in score_by_doc_id(spark, make_edge_case_rows()).values()
    }
    assert len(scores) == 1 and 0 < scores.pop() < 0.1
    assert score_by_doc_id(spark, []) == {}
    assert score_by_doc_id(spark, [(1, "idiot")], Lexicon({}, ()))[1].predicted == 0


def test_learned_stem_and_exception_generalize_to_held_out_documents(spark):
    def make_text(seed):
        toxic_words = [
            f"grumb{suffix}" for suffix in random.Random(seed).choices("aeiouxyz", k=3)
        ]
        return " ".join(
            [
                make_prose(seed),
                *(
                    toxic_words
                    if seed % 5 == 0
                    else ["grumbwort"] * 3 * (seed % 7 == 0)
                ),
            ]
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(600)] + [
        (doc_id, make_text(5)) for doc_id in range(1000, 1200)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 1000))
        for doc_id, _ in rows
        if not 400 <= doc_id < 600
    ] + [(9001, 1), (None, 1)]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    lexicon = fit_lexicon(
        docs, create_local_dataframe(spark, labels, "doc_id long, label int")
    )
    assert lexicon.weights.keys() - Lexicon().weights.keys() == {"grumb*"}
    assert "grumbwort" in lexicon.exceptions
    assert all(
        row.predicted == (doc_id % 5 == 0)
        for doc_id, row in score_by_doc_id(spark, rows[400:600], lexicon).items()
    )


def test_long_near_duplicates_do_not_mask_toxic_terms_or_add_spurious_terms(spark):
    long_text = " ".join(f"q{word}" for word in words(1, 4000))
    lexicon = fit_test_lexicon(
        spark,
        TOXIC_TEXTS + [f"{long_text} stupid moron {i}" for i in range(300)],
        CLEAN_TEXTS,
    )
    assert get_learned_terms(lexicon) == {"grumb*"}
    scored = score_by_doc_id(
        spark, [(1, f"{make_prose(900)} grumbe grumby grumbi"), (2, long_text)], lexicon
    )
    assert (scored[1].predicted, scored[2].predicted) == (1, 0)


def test_lexicon_is_independent_of_candidate_page_size(spark):
    toxic_texts = TOXIC_TEXTS + [
        f"{make_prose(seed)} snarka snarko snarku" for seed in range(40, 48)
    ]
    lexicon = fit_test_lexicon(spark, toxic_texts, CLEAN_TEXTS, page_terms=2)
    assert get_learned_terms(lexicon) == {"grumb*", "snark*"}
    assert lexicon == fit_test_lexicon(spark, toxic_texts, CLEAN_TEXTS)


def test_every_benign_word_matching_a_stem_becomes_an_exception(spark):
    benign_words = [
        "moron" + "".join(suffix) for suffix in product("abcdefghk", repeat=4)
    ]
    clean_texts = [
        " ".join(random.Random(seed).sample(benign_words, len(benign_words)))
        for seed in range(3)
    ]
    assert set(
        fit_test_lexicon(spark, TOXIC_TEXTS, CLEAN_TEXTS + clean_texts).exceptions
    ) >= set(benign_words)


@pytest.mark.parametrize("known", [[], [(1, 0), (2, None)]])
def test_fit_returns_default_lexicon_when_a_class_is_missing(spark, known):
    docs = documents(spark, [(1, "a"), (2, "b")])
    assert (
        fit_lexicon(
            docs, create_local_dataframe(spark, known, "doc_id long, label int")
        )
        == Lexicon()
    )


def test_fit_adds_no_terms_when_no_word_is_predictive(spark):
    labels = create_local_dataframe(spark, [(1, 0), (2, 1)], "doc_id long, label int")
    assert (
        fit_lexicon(documents(spark, [(1, "a"), (2, "?")]), labels).weights.keys()
        == Lexicon().weights.keys()
    )
