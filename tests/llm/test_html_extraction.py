import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import to_sorted_tuples, make_prose, with_conflicting_columns
from tickerframe.llm.crf import Crf, forward_backward
from tickerframe.llm.html_blocks import extract_leaf_blocks
from tickerframe.llm.html_extraction import extract_main_text, fit_extractor
from tickerframe.operators.frames import create_local_dataframe


def make_labelled_page(seed, paragraphs=None):
    """Return a labelled HTML page and its expected main text."""
    rng = random.Random(seed)
    texts = [
        make_prose(1000 * seed + i, rng.randint(1, 60))
        for i in range(paragraphs or rng.randint(2, 8))
    ]
    boilerplate = [
        '<nav><a href="/">Home</a></nav>',
        '<ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul>',
        f'<div class="top-ad" data-main=false>{make_prose(seed, 12)}</div>',
        f"<aside data-main=false><p>{make_prose(seed, 40)}</p></aside>",
        f'<section id="readerComments" data-main=false><p>{make_prose(seed, 30)}<p>{make_prose(seed, 9)}</section>',
        f"<footer>&copy; {make_prose(seed, 5)}</footer>",
    ]
    body = "".join(
        f"<p>{text}</p>" + rng.choice([""] * 9 + boilerplate[2:5]) for text in texts[1:]
    )
    tag = rng.choice(["article", 'div class="post"'])
    article = f"<{tag} data-main><h1>{texts[0]}</h1>{body}</{tag.split()[0]}>"
    return "".join(
        [*rng.sample(boilerplate, 2), article, *rng.sample(boilerplate, 2)]
    ), " ".join(texts)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, html string, text string")
    ).repartition(3)


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(
        make_pages_df(
            spark,
            [(i, *make_labelled_page(i)) for i in range(150)] + [(None, None, None)],
        )
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>un<b>believ</b>able<br>news &amp;\n more&#33;</p>tail",
            ["unbelievable news & more!", "tail"],
        ),
        (
            '<title>t</title><script>a = "</p><p>"</script><STYLE>p{}</STYLE><!-- <p>x --><p>y',
            ["y"],
        ),
        ('<p title="a > b">1 < 2 &lt;b&gt; &amp;amp;', ["1 < 2 <b> &amp;"]),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        ("<b><p>a</b>b</p></div></span>c", ["ab", "c"]),
        (
            "<svg><text>x</text></svg><svg/>a<select><option>x</select><p>cut off <a href=",
            ["a", "cut off"],
        ),
        ("<script>never closed", []),
    ],
)
def test_extracts_leaf_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_unclosed_elements_follow_browser_closing_rules():
    blocks = extract_leaf_blocks(
        '<div><p class="ad"><b>a<p>b</div><ul><li class="ad">c<li>d</ul><a href=x>e</a>f'
    )
    assert [".advert" in block.element.marks for block in blocks] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert blocks[-1].link_share == 0.5


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>", "<a b='", "<!--", "</i><b><p>", "<", "<x =", "&#" + "9" * 99],
)
def test_parser_terminates_on_pathological_markup(piece):
    assert len(extract_leaf_blocks(piece * 30_000)) <= 30_000


def test_decodes_very_long_character_references():
    assert (
        extract_leaf_blocks(f"&#{'0' * 5000}65; &#{'9' * 5000};")[0].text
        == "A \N{REPLACEMENT CHARACTER}"
    )


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(20):
        model, features = (
            Crf(rng.normal(size=64), rng.normal(size=(2, 2, 2))),
            rng.integers(0, 64, 6).tolist(),
        )
        emission_scores = np.array(
            [
                sum(model.weights[bit] for bit in range(6) if bits >> bit & 1)
                for bits in features
            ]
        )
        label_sequences = np.array(list(product((0, 1), repeat=6)))
        transition_counts = np.zeros((64, 2, 2, 2))
        for counts, labels in zip(transition_counts, label_sequences, strict=True):
            for bits, (prev_label, label) in zip(
                features[1:], pairwise(labels), strict=True
            ):
                counts[bits & 1, prev_label, label] += 1
        probs = np.exp(
            label_sequences @ emission_scores
            + (transition_counts * model.transitions).sum(axis=(1, 2, 3))
        )
        probs /= probs.sum()
        assert model.decode(features) == label_sequences[probs.argmax()].tolist()

        padded = [
            np.append(values, [0, 0])[:, None]
            for values in (emission_scores, np.array(features) & 1)
        ]
        marginals, transitions = forward_backward(
            padded[0], model.transitions, padded[1], np.arange(8)[:, None] < 6
        )
        np.testing.assert_allclose(marginals[:, 0], [*probs @ label_sequences, 0, 0])
        np.testing.assert_allclose(
            transitions, np.tensordot(probs, transition_counts, 1)
        )


def test_extracts_main_text_from_unseen_pages(spark, extractor):
    labelled_pages = {
        page_id: make_labelled_page(page_id) for page_id in range(200, 300)
    }
    rows = [
        (page_id, re.sub(" data-main(=false)?", "", page), None)
        for page_id, (page, _) in labelled_pages.items()
    ]
    actual = extract_main_text(make_pages_df(spark, rows), extractor).collect()
    assert sum(row.text == labelled_pages[row.page_id][1] for row in actual) >= 98


def test_edge_case_pages(spark, extractor):
    long_page, long_text = make_labelled_page(1, paragraphs=5000)
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, "<p> </p>", None),
        (3, long_page, None),
        (3, long_page, None),
    ]
    actual_df = extract_main_text(make_pages_df(spark, rows), extractor).select(
        "page_id", "text"
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        [(1, ""), (2, ""), (None, ""), (3, long_text), (3, long_text)]
    )


def test_empty_tables(spark, extractor):
    assert extract_main_text(make_pages_df(spark, []), extractor).collect() == []
    untrained_extractor = fit_extractor(make_pages_df(spark, []))
    assert (
        extract_main_text(
            make_pages_df(spark, [(1, "<nav>a</nav>b", None)]), untrained_extractor
        )
        .first()
        .text
        == "a b"
    )
