"""Helpers for building small test corpora. All texts, labels and conversations in this directory are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import collect_records

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "version",
    "position",
    "digest",
    "words",
    "shingle",
    "size",
    "count",
    "key",
    "row",
    "label",
    "a.b",
]

_SYLLABLES = "ba ko li mu ne po ra si tu ve".split()
_FUNCTION_WORDS = "a an of to in the and".split()


def prose(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no long n-grams."""
    rng = random.Random(seed)
    function_words = _FUNCTION_WORDS if syllables is _SYLLABLES else syllables[:3]

    def generate_word() -> str:
        word = (
            rng.choice(function_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        return word + rng.choices(["", ",", "."], [16, 1, 1])[0]

    return " ".join(generate_word() for _ in range(n_words))


def make_corpus(spark: SparkSession, rows, **columns: list) -> DataFrame:
    """Build a documents DataFrame from ``(id, text)`` pairs, or from texts with ids assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = pa.array([pair[0] for pair in pairs], pa.int64())
    texts = pa.array([pair[1] for pair in pairs], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts, **columns}))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_and_check_conflicting_columns(result: DataFrame) -> list[dict]:
    rows = collect_records(result)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def index_by_doc_id(result: DataFrame | list[dict], column: str) -> dict:
    return {
        row["doc_id"]: row[column]
        for row in (result if isinstance(result, list) else collect_records(result))
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
