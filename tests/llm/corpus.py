"""Small synthetic corpora for tests."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerframe.operators.frames import create_local_dataframe

_SYLLABLES = "ba be bi bo da de di do fa fé ga go ka ko la lo ma mü na ño pa po ra ro sa so ta to va zo".split()

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "salt leader group_size length bits row_no count doc found more score label size start shard ids block "
    "component_id kept n_tokens n_words secrets position weight"
).split()


def words(seed: int, count: int) -> list[str]:
    """Generate mostly distinct words deterministically from a seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(seed: int, count: int = 80) -> str:
    """Generate sentences in which a few words are frequent and most are rare."""
    rng = random.Random(seed)
    common_words = words(-1, 30)
    tokens = [
        rng.choice(common_words) if rng.random() < 0.4 else word
        for word in words(seed, count)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text`` with the given number of partitions."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' own columns, to test for name collisions."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, a very long word, a duplicate row, and duplicate and null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, make_prose(9004, 200_000)),
        (9005, "z" * 300_000),
        (9006, make_prose(9006)),
        (9006, make_prose(9006)),
        (9007, make_prose(9007)),
        (9007, make_prose(9008)),
        (None, make_prose(9009)),
        (-5, "\x00 日本語 😀 İ\u00a0\u2003x"),
    ]


def get_sample_dir(scale: str = "sf0.01") -> str:
    """Return the sample corpus directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
