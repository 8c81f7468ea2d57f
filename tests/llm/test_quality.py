import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    words,
)
from tickerframe.llm.quality import (
    embed_texts,
    fit_quality_model,
    remove_low_quality,
    score_quality,
)
from tickerframe.operators.frames import create_local_dataframe


def make_low_quality_text(seed):
    """Generate deliberately corrupted text: all caps, symbol-heavy or repetitive."""
    tokens = words(seed, 20 + seed % 90)
    variants = (
        [f"{word.upper()}!" for word in tokens],
        [f"{word}#*#" for word in tokens],
        sorted(tokens[:5] * 9),
    )
    return " ".join(variants[seed % 3])


ROWS = [
    (i, make_low_quality_text(i) if i % 4 == 0 else make_prose(i, 3 + i % 150))
    for i in range(400)
]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (7777, 0),
        (9001, 1),
    ]
    docs = with_conflicting_columns(documents(spark, ROWS + make_edge_case_rows()))
    return fit_quality_model(
        docs, with_conflicting_columns(labels(spark, label_rows)), per_class=100
    )


def test_classifies_unseen_documents(spark, model):
    assert sorted(np.bincount(model.labels.astype(int))) in ([50, 99], [50, 100])
    scored_rows = score_quality(documents(spark, ROWS[200:]), model).collect()
    assert sum(row.predicted == (row.doc_id % 4 > 0) for row in scored_rows) >= 198


def test_scores_match_weighted_knn_votes(spark, model):
    rows = [(i, f"{make_prose(i, 40)} {make_low_quality_text(i)}") for i in range(300)]
    expected = []
    for _, text in rows:
        similarities = (
            model.vectors.astype(float)
            @ embed_texts(pa.array([text]), model.centre, model.axes)[0]
        )
        weights = np.where(
            similarities >= max(sorted(similarities)[-7], 1), similarities**4, 0
        )
        expected.append(weights @ model.labels / weights.sum())
    scores = dict(
        score_quality(documents(spark, rows, 1), model, neighbours=7)
        .select("doc_id", "score")
        .collect()
    )
    np.testing.assert_allclose(
        [scores[doc_id] for doc_id, _ in rows], expected, atol=1e-12
    )


def test_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scored_rows = score_quality(docs, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)} == {0}
    assert {
        row.predicted for row in scored_rows if row.doc_id in (9004, 9006, 9007, None)
    } == {1}
    filtered_df = remove_low_quality(docs, model).select("doc_id", "score")
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        (r.doc_id, "extra") for r in scored_rows if r.predicted
    )


def test_empty_tables(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
    untrained_model = fit_quality_model(documents(spark, ROWS[:3]), labels(spark, []))
    scored_df = score_quality(
        documents(spark, [(1, "some words"), (2, None)]), untrained_model
    )
    assert to_sorted_tuples(scored_df.drop("text")) == [(1, 0.5, 1), (2, 0.0, 0)]
