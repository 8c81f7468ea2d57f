"""End-to-end pipeline tests on a synthetic corpus with rows for each filtering stage to remove."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import make_edge_case_rows, make_prose, with_conflicting_columns
from tests.llm.test_quality import make_low_quality_text
from tickerframe.llm.tables import read_table
from tickerframe.session import materialize_as_parquet

BENCHMARK_TEXT = make_prose(777, 30)
CLEAN_DOCS = {doc_id: make_prose(doc_id, 60 + doc_id) for doc_id in range(120)}
LOW_QUALITY_DOCS = {doc_id: make_low_quality_text(doc_id) for doc_id in range(200, 260)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: CLEAN_DOCS[100] + " Rosa dedi."}
CONTAMINATED_DOCS = {400: f"{make_prose(400)} {BENCHMARK_TEXT}"}


def write_corpus(corpus_dir, rows):
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    sources = [["web", "web", "books", None][i % 4] for i in range(len(rows))]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    tables = {
        "documents": pa.table([ids, texts, sources], schema=schema),
        "labels": pa.table(
            {
                "doc_id": [*CLEAN_DOCS, *LOW_QUALITY_DOCS],
                "quality": [1] * len(CLEAN_DOCS) + [0] * len(LOW_QUALITY_DOCS),
            }
        ),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        [
            *(
                CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
            ).items(),
            *make_edge_case_rows()[:3],
            *make_edge_case_rows()[5:-1],
        ],
    )
    docs, id_counts = (
        with_conflicting_columns(read_table(spark, corpus_dir, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        input_schema, docs = docs.schema, materialize_as_parquet(
            stage(spark, docs, corpus_dir)
        )
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
        assert (
            docs.schema.simpleString() == input_schema.simpleString()
            or name == "token_ids"
        )

    assert id_counts["quality"] == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, 9006, 9006, 9007, 9007, None]
    )
    assert id_counts["near_dedup"] == Counter(
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, 9006, 9007, None]
    )
    assert id_counts["decontamination"] == Counter([*CLEAN_DOCS, 9006, 9007, None])
    assert id_counts["mixing"].keys() < id_counts["decontamination"].keys() and set(
        id_counts["mixing"].values()
    ) == {1, 2, 3}
    assert id_counts["token_ids"] == id_counts["mixing"]


@pytest.mark.parametrize(
    "rows",
    [[], [make_edge_case_rows()[3]]],
    ids=["no documents", "one very long document"],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    index_rows = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect()
    assert [(row.doc_id, row.start, row.n_tokens > 200_000) for row in index_rows] == [
        (doc_id, 0, True) for doc_id, _ in rows
    ]
