"""Tests for benchmark decontamination by n-gram overlap."""

from __future__ import annotations

from collections import Counter

import pytest

from carepace.llm import decontamination
from carepace.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    prose,
    collect_and_check_conflicting_columns,
    with_conflicting_columns,
)

ITEMS = [
    (10, "one two three four five six"),
    (10, "one two three four five six"),
    (9, "zero ONE, two; three-four"),
    (2, "Érable"),
    (3, "red fox"),
    (None, "nameless item here"),
    (4, "?!"),
    (5, None),
]


def items(spark, rows):
    return make_corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 1_200])
def test_flags_words_in_matching_ngrams_and_drops_contaminated_rows(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    cases = [
        (1, "x One_two\nTHREE four five y", 7, (1, 2, 3, 4, 5), (9, 10)),
        (2, "one two three x four five six", 7, (), ()),
        (2, "two one three four", 4, (), ()),
        (3, "four five six", 3, (), ()),
        (4, "érable Érable red, fox red", 5, (1, 2, 3), (2, 3)),
        (4, "érable Érable red, fox red", 5, (1, 2, 3), (2, 3)),
        (None, "nameless item here", 3, (0, 1, 2), ()),
        (None, "fox", 1, (), ()),
        (5, None, 0, (), ()),
        (6, "", 0, (), ()),
        (7, "?!", 0, (), ()),
    ]
    docs = with_conflicting_columns(make_corpus(spark, [case[:2] for case in cases]))
    result = find_contamination(
        docs, with_conflicting_columns(items(spark, ITEMS)), window_words=4
    )
    rows = collect_and_check_conflicting_columns(result)
    actual = [
        (
            r["doc_id"],
            r["text"],
            r["n_words"],
            tuple(r["hit_words"]),
            tuple(r["item_ids"]),
        )
        for r in rows
    ]
    assert Counter(actual) == Counter(cases)
    assert all(
        row["n_hit"] == len(row["hit_words"])
        and row["contaminated"] == (row["n_hit"] > 0)
        for row in rows
    )

    clean_df = drop_contaminated(docs, items(spark, ITEMS), window_words=4)
    clean_rows = [
        (row["doc_id"], row["text"])
        for row in collect_and_check_conflicting_columns(clean_df)
    ]
    assert clean_df.dtypes == docs.dtypes and Counter(clean_rows) == Counter(
        case[:2] for case in cases if not case[3]
    )


def test_detects_contamination_at_end_of_very_long_text(spark):
    docs = make_corpus(spark, [f"{prose(1, 200_000)} {prose(2, 12)}"])
    assert index_by_doc_id(
        find_contamination(docs, items(spark, [prose(2, 30)])), "hit_words"
    ) == {0: [*range(200_000, 200_012)]}


def test_empty_benchmark_flags_no_documents(spark):
    assert index_by_doc_id(
        find_contamination(make_corpus(spark, ["some words"]), items(spark, [])),
        "contaminated",
    ) == {0: False}
    assert index_by_doc_id(
        drop_contaminated(make_corpus(spark, ["some words"]), items(spark, [])), "text"
    ) == {0: "some words"}
