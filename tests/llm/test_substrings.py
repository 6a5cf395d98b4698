"""Tests for substring deduplication, which removes passages found in earlier documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carepace.llm import substrings
from carepace.llm.automaton import SuffixAutomaton
from carepace.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    prose,
    collect_and_check_conflicting_columns,
    with_conflicting_columns,
)
from tests.support.compare import collect_records

phrases = st.text("ab", max_size=14)


@given(st.lists(phrases, max_size=5), phrases, st.integers(0, 5))
@settings(deadline=None, database=None)
def test_matching_statistics_match_brute_force_over_earlier_passages(
    passages, query, cutoff_id
):
    automaton = SuffixAutomaton()
    for doc_id, passage in enumerate(passages):
        automaton.add(passage, doc_id)
    earlier_text = "|".join(passages[:cutoff_id])
    expected = [
        max(n for n in range(end + 1) if query[end - n : end] in earlier_text)
        for end in range(1, len(query) + 1)
    ]
    assert list(automaton.matching_statistics(query, cutoff_id)) == expected


def deduplicate_by_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram: dict[tuple, int] = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    results = []
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - width + 1) if doc_id is not None else []
        duplicate_positions = {
            s + offset
            for s in starts
            if first_doc_by_ngram[tuple(words[s : s + width])] < doc_id
            for offset in range(width)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(duplicate_positions),
                tuple(w for i, w in enumerate(words) if i not in duplicate_positions),
            )
        )
    return results


@pytest.mark.parametrize(
    "broadcast_words", [300, 10**6], ids=["mostly shuffled", "all broadcast"]
)
def test_deduplication_matches_brute_force_under_heavy_repetition(
    spark, monkeypatch, broadcast_words
):
    limits = {
        "BROADCAST_WORDS": broadcast_words,
        "BLOCK_WORDS": 60,
        "COMMON_ANCHOR_RUNS": 4,
        "BUSIEST_SHARDS": 30,
    }
    for name, value in (limits | {"SHARD_WORDS": 16, "RUN_WINDOWS": 8}).items():
        monkeypatch.setattr(substrings, name, value)
    rng = random.Random(1)
    passages = [prose(seed, rng.randint(3, 25)) for seed in range(12)] + [
        "la " * 30,
        "a b " * 9,
        "x y " * 9,
    ]
    texts = ["\n".join(rng.choices(passages, k=rng.randint(1, 5))) for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=80)) for _ in range(15)]
    rows = list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (-99, None),
        (-98, ""),
        (-97, " \t"),
    ]

    result = remove_repeated_passages(
        with_conflicting_columns(make_corpus(spark, rows)), min_words=8
    )
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple((row["text"] or "").encode().split()),
        )
        for row in collect_and_check_conflicting_columns(result)
    ]
    assert Counter(actual) == Counter(deduplicate_by_brute_force(rows, 8))


def test_removes_fifty_word_duplicate_from_end_of_long_text_and_preserves_whitespace(
    spark,
):
    shared_passage = prose(1, 50)
    long_text = prose(2, 150_000)
    texts = [
        shared_passage,
        f"First  line\n{shared_passage}\nlast\tline",
        f"{long_text} {shared_passage}",
        prose(1, 49),
        None,
    ]
    rows = collect_records(remove_repeated_passages(make_corpus(spark, texts)))
    assert index_by_doc_id(rows, "text") == {
        0: shared_passage,
        1: "First  line\nlast\tline",
        2: f"{long_text} ",
        3: texts[3],
        4: None,
    }
    assert index_by_doc_id(rows, "removed_spans")[2] == [
        {"start": 150_000, "end": 150_050}
    ]
