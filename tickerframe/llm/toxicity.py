"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on folded text."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerframe.llm.folding import fold_texts, build_folding_table
from tickerframe.llm.texts import Kernel, map_texts

TOXICITY_THRESHOLD = 0.7

# Seed lexicon of common English insults, and an allowlist of harmless phrases that contain them.
# A trailing * matches any suffix.
COMMON_INSULTS = (
    "asshole*, bastard*, bitch*, clown, clowns, cretin*, disgusting, dumbass*, fuck*, go to hell, idiot*, imbecil*, "
    "kill yourself, loser, losers, moron*, pathetic, scum, scumbag*, shit*, shut up, stupid*, trash, worthless"
).split(", ")
HARMLESS_PHRASES = (
    "circus clown*, clown fish, idiot proof, pond scum, shitake*, soap scum, trash bag*, trash bin*, trash can, "
    "trash cans, trash collect*, winners and losers"
).split(", ")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and allowlisted phrases. Both match whole words; a trailing ``*`` matches any suffix.

    Attributes:
        weights: Weight added per occurrence of each term. The default flags two insults in up to 190 words.
        exceptions: Allowlisted phrases. Term matches inside them are ignored.
        offset: Length-normalised weight at or above which a document is toxic.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, 4.0)
    )
    exceptions: tuple[str, ...] = tuple(HARMLESS_PHRASES)
    offset: float = 4.0


class LexiconMatcher:
    """Matches all terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(
        self, terms: Iterable[str], exceptions: Iterable[str], table: np.ndarray
    ):
        self._automaton = ahocorasick.Automaton()
        for term_idx, entry in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = build_match_pattern(entry, table)
            if pattern.strip():
                self._automaton.add_word(
                    pattern, (len(pattern), len(pattern.rstrip()), term_idx)
                )
        self._automaton.make_automaton()

    def count(self, folded_text: str) -> Counter[int]:
        """Count occurrences by term index, ignoring matches inside an exception or a longer term."""
        matches = self._automaton.iter(folded_text) if len(self._automaton) else ()
        spans = [
            (last - length, last - length + stripped_length, length, idx)
            for last, (length, stripped_length, idx) in matches
        ]
        counts, max_end = Counter(), -1
        for _, end, _, term_idx in sorted(
            spans, key=lambda span: (span[0], -span[1], span[3] is not None, -span[2])
        ):
            if end > max_end and term_idx is not None:
                counts[term_idx] += 1
            max_end = max(max_end, end)
        return counts


def build_match_pattern(entry: str, table: np.ndarray) -> str:
    """Fold a lexicon entry into a space-delimited pattern, omitting the trailing space for wildcard entries."""
    folded = fold_texts([entry], table)[0]
    return folded.rstrip() if entry.endswith("*") else folded


def compute_length_factor(folded_text: str) -> float:
    """Return the length normalisation factor: about 1 for a sentence, decaying with the square root of word count.

    Square-root decay keeps an isolated match from flagging a long text, while padding dilutes abuse only slowly.
    """
    return math.sqrt(64 / (63 + folded_text.count(" ")))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add the columns ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.7) and matched ``terms``.

    Texts and lexicon entries are folded the same way (see ``folding.fold_texts``). Match weights outside exceptions
    are summed and normalised by length, and a logistic curve maps the lexicon's offset to 0.7. No shuffle is needed.

    Null and empty texts score the same as texts with no match. Only ``text`` is read, so null ids and duplicate rows
    pass through. Existing columns with the three output names are overwritten. Empty input gives empty output.
    """
    table = build_folding_table()

    def load_kernel() -> Kernel:
        matcher = LexiconMatcher(lexicon.weights, lexicon.exceptions, table)
        return partial(_score_batch, lexicon=lexicon, matcher=matcher, table=table)

    score_struct = map_texts(load_kernel, "score double, terms array<string>")
    predicted = (col("score.score") >= TOXICITY_THRESHOLD).cast("int")
    output_cols = {
        "score": col("score.score"),
        "predicted": predicted,
        "terms": col("score.terms"),
    }
    return docs.withColumn("score", score_struct).withColumns(output_cols)


def _score_batch(
    texts: pa.Array, lexicon: Lexicon, matcher: LexiconMatcher, table: np.ndarray
) -> pa.Array:
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    raw_scores, matched_terms = [], []
    for folded_text in fold_texts(texts.to_pylist(), table):
        counts = matcher.count(folded_text)
        raw_scores.append(
            compute_length_factor(folded_text)
            * sum(weights[idx] * count for idx, count in counts.items())
        )
        matched_terms.append(sorted(terms[idx] for idx in counts))
    log_odds = (
        np.array(raw_scores)
        - lexicon.offset
        + math.log(TOXICITY_THRESHOLD / (1 - TOXICITY_THRESHOLD))
    )
    columns = pa.array(np.exp(-np.logaddexp(0, -log_odds))), pa.array(
        matched_terms, pa.list_(pa.string())
    )
    return pa.StructArray.from_arrays(columns, ["score", "terms"])
