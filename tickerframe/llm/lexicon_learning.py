"""Learn a toxicity lexicon, including its weights and exceptions, from labelled documents."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    exists,
    explode,
    length,
    lit,
    log,
    split,
    substring,
    when,
    xxhash64,
)

from tickerframe.llm.descent import minimise_with_adam
from tickerframe.llm.folding import fold_texts, build_folding_table
from tickerframe.llm.joins import with_group_stats
from tickerframe.llm.near_duplicates import find_near_duplicates
from tickerframe.llm.tables import sample_labelled_docs
from tickerframe.llm.texts import map_texts, split_text_batch
from tickerframe.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    compute_length_factor,
    build_match_pattern,
)
from tickerframe.operators.frames import NumberedRows, broadcast_if_small, number_rows
from tickerframe.session import materialize_as_parquet

_STEM_LENGTHS = range(4, 11)

# A candidate's toxic-to-clean document frequency ratio must exceed this, with the clean count smoothed by adding two.
_MIN_TOXIC_RATIO = 10

# A toxic document is covered once its length-normalised match count reaches this threshold.
_COVERAGE_THRESHOLD = 1.5

# A term is selected only if it matches at least this many toxic documents that are not yet covered.
_MIN_TOXIC_COUNT = 2

# A word matching a stem is an exception if at least this many clean documents have it and its toxic rate is no higher.
_MIN_CLEAN_COUNT = 3

# Standard deviation of each weight's Gaussian prior, which is centred on its value in the initial lexicon.
_PRIOR_SCALE = 4.0


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 10_000,
    page_terms: int = 5000,
    start: Lexicon = Lexicon(),
) -> Lexicon:
    """Extend and reweight ``start`` using at most ``per_class`` documents per ``label`` (see ``sample_labelled_docs``).

    Candidates are all words and stems associated with toxic documents. They are selected greedily, best first, if
    they cover documents that earlier terms do not. They are evaluated in pages of ``page_terms``, which does not
    affect the result. Near-duplicates with the same label count as one document in every step, so ordinary words
    from a heavily duplicated text are not selected. Words that start with a stem but are not associated with toxic
    documents become exceptions. The weights and offset are then fitted by non-negative logistic regression.
    Returns ``start`` unchanged unless both classes have examples.
    """
    table = build_folding_table()
    examples = _build_training_examples(docs, labels, per_class, table)
    class_sizes = dict(
        examples.groupBy("label").agg(count_distinct("leader")).collect()
    )
    if len(class_sizes) < 2:
        return start

    toxic, clean = col("toxic"), col("clean")
    sum_exprs = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    word_counts = materialize_as_parquet(
        _count_word_groups(examples).groupBy("word").agg(*sum_exprs)
    )
    stems = (
        when(length("word") >= n, concat(substring("word", 1, n), lit("*")))
        for n in _STEM_LENGTHS
    )
    term_counts = (
        word_counts.withColumn("term", explode(array("word", *stems)))
        .dropna()
        .groupBy("term")
        .agg(*sum_exprs)
    )
    ratio = toxic / class_sizes[1] / ((clean + 2) / class_sizes[0])
    sort_keys = (
        (toxic * log(ratio / _MIN_TOXIC_RATIO)).desc(),
        col("term").endswith("*"),
        length("term").desc(),
        "term",
    )
    candidates = number_rows(
        term_counts.filter((ratio > _MIN_TOXIC_RATIO) & (toxic >= _MIN_TOXIC_COUNT)),
        sort_keys,
        "rank",
    )
    terms = _select_covering_terms(
        examples, list(start.weights), _paginate_terms(candidates, page_terms), table
    )

    selected_stems = [
        fold_texts([term], table)[0].strip() for term in terms if term.endswith("*")
    ]
    matches_stem = exists(
        lit(selected_stems).cast("array<string>"),
        lambda stem: col("word").startswith(stem),
    )
    benign_words = word_counts.filter(
        (clean >= _MIN_CLEAN_COUNT)
        & (toxic / class_sizes[1] <= clean / class_sizes[0])
        & matches_stem
    )
    exception_rows = benign_words.orderBy(clean.desc(), "word").collect()
    return _fit_term_weights(
        examples,
        terms,
        (*start.exceptions, *(row.word for row in exception_rows)),
        start,
        table,
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, per_class: int, table: np.ndarray
) -> DataFrame:
    """Sample examples with ``label``, folded ``text``, and the ``leader`` and ``group_size`` of same-label near-duplicates."""
    folded_text = map_texts(
        lambda: lambda texts: pa.array(
            fold_texts(texts.to_pylist(), table), pa.string()
        ),
        "string",
    )
    example_id = xxhash64("text", "label").alias("doc_id")
    sample = materialize_as_parquet(
        sample_labelled_docs(docs, labels, per_class).select(
            example_id, "label", folded_text.alias("text")
        )
    )
    components = find_near_duplicates(sample).join(
        sample.select("doc_id", "label"), "doc_id"
    )
    groups = materialize_as_parquet(
        with_group_stats(components, ["component_id", "label"]).select(
            "doc_id", "leader", "group_size"
        )
    )
    return sample.join(broadcast_if_small(groups, 2 * per_class), "doc_id")


def _count_word_groups(examples: DataFrame) -> DataFrame:
    """Return partial counts of the toxic and clean groups in which any member contains each word."""
    singletons = examples.filter("group_size = 1").select("label", "text")
    word = explode(split("text", " ")).alias("word")
    group_words = (
        examples.filter("group_size > 1")
        .select("leader", "label", word)
        .filter("word <> ''")
        .distinct()
    )
    singleton_counts = singletons.mapInArrow(
        _count_words, "word string, toxic long, clean long"
    )
    return singleton_counts.union(group_words.selectExpr("word", "label", "1 - label"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies, one chunk at a time."""
    for batch in batches:
        for chunk in split_text_batch(batch["text"], 4 << 20):
            counters_by_label = Counter(), Counter()
            for example in batch[chunk].to_pylist():
                counters_by_label[example["label"]].update(set(example["text"].split()))
            for label, counter in enumerate(counters_by_label):
                words = pa.array(counter.keys(), pa.string())
                counts = np.fromiter(counter.values(), np.int64)
                yield pa.record_batch(
                    {
                        "word": words,
                        "toxic": counts * label,
                        "clean": counts * (1 - label),
                    }
                )


def _paginate_terms(candidates: NumberedRows, page_terms: int) -> Iterator[list[str]]:
    """Yield pages of terms in ``rank`` order, collecting each page lazily."""
    for first_rank in range(0, candidates.size, page_terms):
        page = candidates.rows.filter(
            col("rank").between(first_rank, first_rank + page_terms - 1)
        )
        yield [term for _, term in sorted(page.select("rank", "term").collect())]


class _TermMatrix(NamedTuple):
    """A sparse (COO) document-term matrix of length-normalised counts, with each example's label and group."""

    labels: np.ndarray
    leaders: np.ndarray
    doc_nos: np.ndarray
    term_nos: np.ndarray
    densities: np.ndarray


def _build_term_matrix(
    examples: DataFrame, counter_factory: Callable[[], Callable[[str], Counter[int]]]
) -> _TermMatrix:
    def compute_densities(
        texts: pa.Array, count_terms: Callable[[str], Counter[int]]
    ) -> pa.Array:
        counts_and_factors = (
            (count_terms(text), compute_length_factor(text))
            for text in texts.to_pylist()
        )
        rows = [
            [(term_index, count * factor) for term_index, count in counts.items()]
            for counts, factor in counts_and_factors
        ]
        return pa.array(
            rows, pa.list_(pa.struct({"term": pa.int32(), "density": pa.float64()}))
        )

    matches = map_texts(
        lambda: partial(compute_densities, count_terms=counter_factory()),
        "array<struct<term int, density double>>",
    )
    collected = (
        examples.select("doc_id", "label", "leader", matches.alias("found"))
        .toArrow()
        .sort_by("doc_id")
    )
    match_lists = collected["found"].combine_chunks()
    columns = (
        collected["label"],
        collected["leader"],
        match_lists.value_parent_indices(),
        *match_lists.flatten().flatten(),
    )
    return _TermMatrix(*(column.to_numpy() for column in columns))


def _select_covering_terms(
    examples: DataFrame, known: list[str], pages: Iterable[list[str]], table: np.ndarray
) -> list[str]:
    """Greedily extend ``known`` with candidates whose toxic groups include at least two, and at least 25%, uncovered."""
    toxic_examples = examples.filter("label = 1")
    matrix = _build_term_matrix(
        toxic_examples, lambda: LexiconMatcher(known, (), table).count
    )
    coverage = np.zeros(len(matrix.labels))
    patterns = {term: build_match_pattern(term, table) for term in known}
    np.add.at(coverage, matrix.doc_nos, matrix.densities)
    for page in pages:
        if (coverage >= _COVERAGE_THRESHOLD).all():
            break
        matrix = _build_term_matrix(
            toxic_examples, partial(_make_candidate_counter, page)
        )
        end_offsets = np.cumsum(np.bincount(matrix.term_nos, minlength=len(page)))
        for term, entries in zip(
            page, np.split(np.argsort(matrix.term_nos), end_offsets)
        ):
            doc_indices = matrix.doc_nos[entries]
            pattern = build_match_pattern(term, table)
            groups = matrix.leaders[doc_indices]
            uncovered_groups = np.unique(
                groups[coverage[doc_indices] < _COVERAGE_THRESHOLD]
            )
            adds_coverage = len(uncovered_groups) >= max(
                _MIN_TOXIC_COUNT, len(np.unique(groups)) / 4
            )
            if adds_coverage and not pattern.startswith(tuple(patterns.values())):
                patterns[term] = pattern
                coverage[doc_indices] += matrix.densities[entries]
    return list(patterns)


def _make_candidate_counter(candidates: list[str]) -> Callable[[str], Counter[int]]:
    """Return a function that counts matches in a folded text by candidate index. A word may match several candidates."""
    term_to_index = {term: i for i, term in enumerate(candidates)}
    min_stem_length = min(_STEM_LENGTHS)
    prefixes = {term[:min_stem_length] for term in candidates}

    def count_terms(text: str) -> Counter[int]:
        words = (word for word in text.split() if word[:min_stem_length] in prefixes)
        forms = (
            form
            for word in words
            for form in {word, *(f"{word[:n]}*" for n in _STEM_LENGTHS)}
        )
        return Counter(term_to_index[form] for form in forms if form in term_to_index)

    return count_terms


def _fit_term_weights(
    examples: DataFrame,
    terms: list[str],
    exceptions: tuple[str, ...],
    start: Lexicon,
    table: np.ndarray,
) -> Lexicon:
    """Fit the lexicon's term weights and offset by logistic regression, weighting all near-duplicate groups equally."""
    labels, leaders, doc_indices, term_indices, densities = _build_term_matrix(
        examples, lambda: LexiconMatcher(terms, exceptions, table).count
    )
    _, group_indices, group_sizes = np.unique(
        leaders, return_inverse=True, return_counts=True
    )
    prior = np.array([*(start.weights.get(term, 0.0) for term in terms), start.offset])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        log_odds = (
            np.bincount(doc_indices, densities * params[term_indices], len(labels))
            - params[-1]
        )
        errors = (np.exp(-np.logaddexp(0, -log_odds)) - labels) / group_sizes[
            group_indices
        ]
        loss_gradient = np.append(
            np.bincount(term_indices, densities * errors[doc_indices], len(terms)),
            -errors.sum(),
        )
        return loss_gradient + (params - prior) / _PRIOR_SCALE**2

    *weights, offset = minimise_with_adam(
        compute_gradient, prior, steps=1000, rate=0.2, least=0.0
    ).tolist()
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights, strict=True) if weight},
        exceptions,
        offset,
    )
