"""Tests for line-level deduplication across documents."""

from __future__ import annotations

from collections import Counter

from carepace.llm.lines import drop_common_lines
from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    collect_and_check_conflicting_columns,
    with_conflicting_columns,
)

FOOTER = "All rights are reserved."


def test_keeps_common_line_only_in_last_document(spark, as_if_large):
    line_19_chars = "é" * 19
    line_20_chars = "😀" * 20
    accented = "Élan is not quite the same as this"
    cases = [
        (
            1,
            f"own\n{FOOTER}\n{line_19_chars}\n{line_20_chars}",
            f"own\n{line_19_chars}",
            4,
            2,
        ),
        (
            2,
            f" \t{FOOTER.upper()}\r\n{line_19_chars}\n{line_20_chars}\n",
            f"{line_19_chars}\n",
            4,
            2,
        ),
        (
            9,
            f"{FOOTER}\n{FOOTER}\n{line_19_chars}\n{line_20_chars}",
            f"{FOOTER}\n{FOOTER}\n{line_19_chars}\n{line_20_chars}",
            4,
            0,
        ),
        (3, FOOTER, "", 1, 1),
        (3, FOOTER, "", 1, 1),
        (None, f"{FOOTER}\n{accented}", accented, 2, 1),
        (
            4,
            f"{accented}\n{accented}\n{accented}",
            f"{accented}\n{accented}\n{accented}",
            3,
            0,
        ),
        (4, accented, accented, 1, 0),
        (5, accented, accented, 1, 0),
        (6, accented.lower(), accented.lower(), 1, 0),
        (7, None, None, 1, 0),
        (8, "", "", 1, 0),
    ]
    docs = with_conflicting_columns(
        make_corpus(
            spark, [case[:2] for case in cases], n_lines=["replaced"] * len(cases)
        )
    )
    rows = collect_and_check_conflicting_columns(drop_common_lines(docs))
    actual = [
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )


def test_preserves_line_order_in_very_long_text(spark):
    unique_lines = [f"line number {i} of a long text" for i in range(50_000)]
    docs = make_corpus(spark, [f"\n{FOOTER}\n".join(unique_lines), FOOTER, FOOTER])
    assert index_by_doc_id(drop_common_lines(docs), "text") == {
        0: "\n".join(unique_lines),
        1: "",
        2: FOOTER,
    }
