"""Tests for the Jaccard similarity join, signature trees and connected components."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carepace.llm import jaccard
from carepace.llm.components import connected_components
from carepace.llm.jaccard import group_near_duplicates, find_similar_pairs
from carepace.llm.signature_tree import Node, Traversal, build_bitmaps, build_tree
from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    prose,
    collect_and_check_conflicting_columns,
    with_conflicting_columns,
)
from tests.support.compare import values


def build_tree_from_sets(sets) -> Node:
    arrays = [np.array(sorted(members)) for members in sets]
    return build_tree(
        [
            Node(bitmap, len(s), len(s), len(s), i)
            for i, (s, bitmap) in enumerate(zip(sets, build_bitmaps(arrays)))
        ]
    )


def find_links_by_brute_force(sets: dict, percent: int = 80) -> list[tuple]:
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [pair for pair in pairs if pair[2] and 100 * pair[2] >= percent * pair[3]]


def compute_reference_components(ids, edges) -> dict:
    component_ids = {doc_id: doc_id for doc_id in ids}
    for left, right, *_ in edges:
        low, high = sorted([component_ids[left], component_ids[right]])
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return component_ids


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


@given(
    st.lists(st.frozensets(st.integers(0, 7), min_size=1), min_size=1, max_size=20),
    st.integers(1, 100),
)
@settings(deadline=None, database=None)
def test_traversal_pairs_and_components_match_brute_force(sets, percent):
    expected = find_links_by_brute_force(dict(enumerate(sets)), percent)
    assert (
        sorted(Traversal(percent, spanning=False).within(build_tree_from_sets(sets)))
        == expected
    )
    spanning_edges = list(
        Traversal(percent, spanning=True).within(build_tree_from_sets(sets))
    )
    assert compute_reference_components(
        range(len(sets)), spanning_edges
    ) == compute_reference_components(range(len(sets)), expected)


@pytest.mark.parametrize(
    "group_size", [2, 1_024], ids=["unrelated pairs", "one mass of near copies"]
)
def test_traversal_prunes_most_pairs(group_size):
    sets = [{-i - 1, *(i // group_size * 20 + np.arange(20))} for i in range(1_024)]
    traversal = Traversal(80, spanning=True)
    assert (
        len(list(traversal.within(build_tree_from_sets(sets))))
        == 1_024 - 1_024 // group_size
    )
    assert traversal.visited < 10_000


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Generate texts with similarities on both sides of the threshold.

    Includes sliding-window chains, clusters of edited copies and two groups that share a template.
    """
    rng = random.Random(2)

    def apply_random_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    samples = [
        apply_random_edits(prose(seed, 90), rng.randint(0, 3))
        for seed in range(3)
        for _ in range(25)
    ]
    samples += [
        " ".join(prose(7, 300).split()[start : start + 60])
        for start in range(0, 150, 5)
    ]
    samples += [
        f"{prose(8, 100)} {prose(9 + i % 2, 12)} {prose(i, i % 4)}" for i in range(30)
    ]
    samples += [prose(20, n) for n in (12, 14, 7, 8, 9)] + [
        prose(seed, 40) for seed in range(30, 40)
    ]
    samples += [None, "", " ", "Two words", "TWO\nwords ", "two words two", "É", "é"]
    return dict(zip(rng.sample(range(-9, 10**15), len(samples)), samples))


@pytest.mark.parametrize(
    "block_sets", [jaccard.BLOCK_SETS, 3], ids=["single blocks", "many blocks"]
)
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, texts, block_sets):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block_sets)
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    rows = collect_and_check_conflicting_columns(
        group_near_duplicates(
            with_conflicting_columns(make_corpus(spark, texts.items()))
        )
    )
    assert index_by_doc_id(rows, "n_shingles") == {
        doc_id: len(members) for doc_id, members in sets.items()
    }
    assert index_by_doc_id(rows, "component_id") == compute_reference_components(
        sets, find_links_by_brute_force(sets)
    )


def test_pairs_between_representatives_match_brute_force(spark, monkeypatch, texts):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 5)
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    representatives = {
        doc_id: (
            min(other_id for other_id in sets if sets[other_id] == sets[doc_id])
            if sets[doc_id]
            else doc_id
        )
        for doc_id in sets
    }
    pairs, members = find_similar_pairs(make_corpus(spark, texts.items()))
    assert index_by_doc_id(members, "representative") == representatives
    assert values(pairs, *pairs.columns) == find_links_by_brute_force(
        {doc_id: sets[doc_id] for doc_id in representatives.values()}
    )


def test_handles_null_ids_duplicate_ids_and_very_long_texts(spark):
    long_text = prose(1, 100_000)
    same_prefix_text = f"{prose(1, 50_000)} {prose(2, 50_000)}"
    rows = [(1, long_text), (2, f"{long_text} end"), (3, same_prefix_text)]
    rows += [(None, "x"), (4, "x"), (5, "x"), (5, "x"), (5, "y"), (6, "y")]
    actual = values(
        group_near_duplicates(make_corpus(spark, rows)), "doc_id", "component_id"
    )
    assert actual == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
        (5, 4),
        (5, 4),
        (6, 4),
        (None, None),
    ]


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((2_000, leaf) for leaf in range(1_000, 1_300)),
        (5_000, 5_000),
    ]
    actual = index_by_doc_id(
        connected_components(spark.createDataFrame(edges, "left long, right long")),
        "component_id",
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1_001, 1_300), 2_000], 1_000
    )
