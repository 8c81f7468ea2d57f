import json
import random
from dataclasses import dataclass
from datetime import date, datetime
from tests.made_up import EDGE_CASE_BODIES
from tickerframe import Settings
from tickerframe.models.classifiers import WordListClassifier
from tickerframe.operators import news, sentiment
from tickerframe.plans import stages
from tickerframe.plans.datasets import Datasets
from tickerframe.schemas import ARTICLES, NEWS_RESPONSES
from tickerframe.sources.landing import Landing

DAY = date(2025, 6, 2)
WORD_LIST_CLASSIFIER = WordListClassifier(
    positive=("gain", "strong"), negative=("weak",)
)


def make_responses_df(spark, *bodies):
    rows = [
        (response_id, "A", DAY, DAY, 200, body, datetime(2025, 6, 2))
        for response_id, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, NEWS_RESPONSES)


def score(spark, texts, classifier=WORD_LIST_CLASSIFIER, **options):
    articles_df = spark.createDataFrame(
        [("A", DAY, *text) for text in texts], ARTICLES
    ).coalesce(1)
    return sentiment.score_sentiment(articles_df, classifier, **options).collect()


def make_failing_classifier(trigger_word):
    """Return a classifier that raises on any batch containing ``trigger_word`` and otherwise predicts positive."""

    @dataclass
    class FailingClassifier:
        def load(self):
            def predict(texts):
                if any(trigger_word in text for text in texts.to_pylist()):
                    raise RuntimeError(trigger_word)
                return ["positive"] * len(texts), [0.75] * len(texts)

            return predict

    return FailingClassifier()


def test_only_well_formed_arrays_of_objects_are_valid(spark):
    # Synthetic bodies that try to escape the parser's JSON envelope, or that only lenient parsers accept.
    bad_bodies = [
        '[],"bytes":14}',
        '[],"x":1',
        '[{"datetime":1750000000}],"next":"p2"',
        '{"error":1},"items":[{}]',
    ]
    bad_bodies += [
        '[]],"x":[1',
        '[{"datetime": NaN}]',
        "[{},]",
        "[[]]",
        '[{"headline": {/"a": 1}}]',
    ]
    outcomes = news.with_outcome(
        make_responses_df(spark, *EDGE_CASE_BODIES, *bad_bodies)
    ).collect()
    valid_outcomes = {
        row.body: row.outcome for row in outcomes if row.outcome != "malformed"
    }
    assert valid_outcomes == {
        "[]": "empty",
        EDGE_CASE_BODIES[-2]: "ok",
        EDGE_CASE_BODIES[-1]: "ok",
    }


def test_validation_of_fuzzed_bodies_matches_strict_json_parser(spark):
    # Fuzz a synthetic body with random mutations.
    body = '[{"datetime": 17, "headline": "a\\n", "id": [1.5, {"b": null}]}, {"summary": true}]'
    rng = random.Random(1)
    fragments = [*"[]{}\",:\\ 0-e.'\n", "", "", ',"x":1', "],[", "},{", ',"items":[]']
    offsets = [rng.choice([len(body), *range(len(body))]) for _ in range(4000)]
    fuzzed = {
        body[:pos] + rng.choice(fragments) + body[pos + rng.choice([0, 0, 1, 2, 99]) :]
        for pos in offsets
    }

    def is_array_of_objects(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return False
        return isinstance(parsed, list) and all(
            isinstance(item, dict) for item in parsed
        )

    outcomes = news.with_outcome(make_responses_df(spark, *fuzzed)).collect()
    assert {row.body for row in outcomes if row.outcome != "malformed"} == set(
        filter(is_array_of_objects, fuzzed)
    )


def test_flatten_preserves_item_positions_and_applies_time_zones(spark):
    body = '[{"datetime": "soon"}, {"datetime": 1577836800, "headline": null}]'
    flat_df = news.flatten_responses(
        make_responses_df(spark, body), {"utc": "UTC", "east": "America/New_York"}
    )
    assert [tuple(row) for row in flat_df.collect()] == [
        (0, 1, "A", date(2020, 1, 1), date(2019, 12, 31), "", "")
    ]


def test_request_slices_share_boundary_dates_and_last_is_not_clipped(spark):
    stocks_df = spark.createDataFrame([("A",)], "symbol string")
    slices_df = news.build_request_slices(
        stocks_df, Settings(date(2025, 6, 1), date(2025, 6, 10))
    )
    assert [(row.from_date.day, row.to_date.day) for row in slices_df.collect()] == [
        (1, 8),
        (8, 15),
    ]


def test_word_list_matches_ascii_words_case_insensitively(spark):
    rows = score(
        spark,
        [
            ("STRONG", "égain2gain"),
            ("weak", "gainful"),
            ("wea\N{KELVIN SIGN}", None),
            (None, None),
        ],
    )
    assert [(row.label, row.sentiment_score) for row in rows] == [
        ("positive", 4 / 5),
        ("negative", -2 / 3),
        ("neutral", 0),
        ("neutral", 0),
    ]
    assert (rows[-1].scored_text, rows[-1].confidence) == (". ", 0.5)


def test_text_limit_counts_code_points_and_can_be_disabled(spark):
    texts = [("\U0001f4c8" * 508 + "gainful", "weak weak")]
    (truncated,), (untruncated,) = score(spark, texts), score(
        spark, texts, text_limit=None
    )
    assert (len(truncated.scored_text), truncated.label) == (512, "positive")
    assert untruncated.label == "negative"


def test_failed_article_scores_zero_without_failing_its_batch(spark):
    rows = score(
        spark,
        [("poison" if i in (2, 9) else "fine", "") for i in range(11)],
        make_failing_classifier("poison"),
    )
    assert [i for i, row in enumerate(rows) if row.failed] == [2, 9]
    assert [row.sentiment_score for row in rows] == [
        0 if row.failed else 0.75 for row in rows
    ]


def test_failed_articles_are_reported(spark, awkward_dir, warehouse):
    scores_df = stages.score_articles(
        Datasets(
            Landing(spark, awkward_dir), classifier=make_failing_classifier("padded")
        ),
        warehouse,
    )
    reported_count = warehouse.read_report("unscored_articles").count()
    assert (
        reported_count
        == scores_df.filter("contains(scored_text, 'padded')").count()
        > 0
    )


def test_articles_are_repartitioned_for_slow_classifier(spark):
    classifier = make_failing_classifier("poison")
    classifier.articles_per_task = 10
    articles_df = spark.createDataFrame(
        [("A", DAY, "fine", "")] * 45, ARTICLES
    ).coalesce(1)
    assert (
        sentiment.score_sentiment(articles_df, classifier).rdd.glom().map(len).collect()
        == [9] * 5
    )
