"""Tests for the language, toxicity and quality classifiers on synthetic data."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepace.llm import corpus as shared
from carepace.llm import language, quality, toxicity
from carepace.llm.training import SampleLimit, draw_sample
from tests.llm.support import (
    make_corpus,
    prose,
    collect_and_check_conflicting_columns,
    with_conflicting_columns,
)
from tests.support.compare import collect_records, values

SYLLABLES = {
    "aa": "ba ko li mu ne".split(),
    "bb": "zy xö qu wr ff".split(),
    "cc": "жа до ми ку ле".split(),
}
INSULTS = ["grumpkin", "snarfwit", "blorthead"]
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n"),
    (903, "12 + 34"),
    (903, "12 + 34"),
    (None, "!"),
]


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    docs = make_corpus(spark, ["x" * 10] * 1_000 + ["y" * 5_000])
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).alias("label"))
    sample = draw_sample(docs, labels, SampleLimit(rows=150, text_bytes=1_000))
    assert (
        len(sample.texts) == 100
        and 35 <= sum(sample.labels) <= 65
        and sample.class_sizes == {True: 101, False: 900}
    )
    assert (
        draw_sample(
            docs.repartition(7), labels, SampleLimit(rows=60, text_bytes=1_000)
        ).labels
        == sample.labels[:60]
    )


@pytest.mark.parametrize("stretch", [1, 2, 3, language.STRETCH_WORDS])
def test_forward_backward_matches_brute_force(monkeypatch, stretch):
    monkeypatch.setattr(language, "STRETCH_WORDS", stretch)
    rng = np.random.default_rng(0)
    emissions = rng.random((8, 3))
    transitions = rng.normal(size=(3, 3))
    starts = np.array([0, 4, 5, 8])
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(starts):
        paths = np.array(list(product(range(3), repeat=end - start)))
        transition_weights = np.exp(
            transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        weights = (
            emissions[np.arange(start, end), paths].prod(axis=1) * transition_weights
        )
        for path, path_prob in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += path_prob
            np.add.at(transition_counts, (path[:-1], path[1:]), path_prob)
    forward_backward = language.ForwardBackward(emissions, transitions, starts)
    assert np.allclose(forward_backward.marginals(), marginals) and np.allclose(
        forward_backward.expected_transitions(), transition_counts
    )


def test_evidence_propagates_through_long_sequence_but_not_across_sequences():
    emissions = np.ones((3_020, 2))
    emissions[1_500, 0] = 1e-9
    marginals = language.ForwardBackward(
        emissions, 15 * np.eye(2), np.array([0, 10, 10, 3_010, 3_020])
    ).marginals()[:, 1]
    assert marginals[10:3_010].min() > 0.99 and np.allclose(
        [*marginals[:10], *marginals[3_010:]], 0.5
    )


def test_identifies_language_spans_in_code_switched_text(spark):
    labels = [*list(SYLLABLES) * 10, None, "aa"]
    texts = [
        prose(seed, 80, SYLLABLES[lang]) for seed, lang in enumerate(labels[:-2])
    ] + ["unlabelled", None]
    model = language.train_language_model(
        with_conflicting_columns(make_corpus(spark, texts, lang=labels))
    )
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()

    segments = [
        prose(50, 6, SYLLABLES["aa"]),
        "42",
        prose(51, 14, SYLLABLES["cc"]).upper(),
        prose(52, 5, SYLLABLES["bb"]),
    ]
    mixed_text = " ".join(segments)
    long_text = (
        f"{prose(53, 30_000, SYLLABLES['aa'])} {prose(54, 70_000, SYLLABLES['bb'])}"
    )
    docs = with_conflicting_columns(
        make_corpus(spark, [(0, mixed_text), (1, long_text), *EDGE_CASE_ROWS])
    )
    rows = collect_and_check_conflicting_columns(
        language.identify_languages(docs, model)
    )
    actual = [
        (
            r["lang_pred"],
            round(r["lang_score"], 2),
            [tuple(s.values()) for s in r["lang_spans"]],
        )
        for r in rows
    ]
    assert actual[0] == ("cc", 0.56, [(0, 6, "aa"), (7, 21, "cc"), (21, 26, "bb")])
    assert actual[1] == ("bb", 0.7, [(0, 30_000, "aa"), (30_000, 100_000, "bb")])
    assert actual[2:] == [("und", 0, [])] * len(EDGE_CASE_ROWS)


def test_detects_toxicity_in_held_out_and_very_long_texts(spark):
    def make_text(seed: int) -> str:
        words = prose(seed, 60).split()
        rng = random.Random(seed)
        if seed % 4 == 0:
            words.insert(rng.randrange(60), rng.choice(INSULTS))
        return " ".join(words)

    docs = with_conflicting_columns(make_corpus(spark, map(make_text, range(300))))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    model = toxicity.train_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    non_toxic_text = " ".join([prose(1, 60)] * 1_000)
    extra_docs = make_corpus(
        spark,
        [(800, f"{non_toxic_text} Grumpkin!"), (801, non_toxic_text), *EDGE_CASE_ROWS],
    )
    rows = collect_and_check_conflicting_columns(
        toxicity.score_toxicity(docs.union(with_conflicting_columns(extra_docs)), model)
    )
    assert len(rows) == 308 and all(0 <= row["toxicity"] <= 1 for row in rows)
    assert [row["doc_id"] for row in rows if row["toxicity"] >= 0.5] == [
        *range(0, 300, 4),
        800,
    ]


def test_calibrates_toxicity_threshold_per_language(spark):
    groups = [
        ("aa", 0.05, 0),
        ("aa", 0.305, 1),
        ("bb", 0.705, 0),
        ("bb", 0.9, 1),
        ("cc", 0.2, 1),
        (None, 0.6, 0),
    ]
    rows = [(doc_id, *group) for doc_id, group in enumerate(groups * 10)]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, toxicity double, toxic int"
    )
    thresholds = toxicity.calibrate_thresholds(scored_df, scored_df)
    assert values(thresholds, "lang", "toxicity_threshold") == [
        ("aa", 0.3),
        ("bb", 0.71),
    ]
    flagged_df = toxicity.flag_toxic(scored_df.where("doc_id < 6"), thresholds)
    assert values(flagged_df.where("is_toxic"), "doc_id") == [1, 3, 5]


@pytest.mark.parametrize(
    "broadcast_bytes", [shared.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_applies_all_thresholds_with_high_language_cardinality(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(shared, "BROADCAST_BYTES", broadcast_bytes)
    columns = (
        "id AS doc_id",
        "string(id DIV 2) AS lang",
        "IF(id % 2 = 1, 0.305D, 0.05D) AS toxicity",
        "id % 2 AS toxic",
    )
    scored_df = with_conflicting_columns(spark.range(3_000).selectExpr(*columns))
    stale_df = scored_df.withColumn("toxicity_threshold", F.lit("replaced"))
    flagged_df = toxicity.flag_toxic(
        stale_df, toxicity.calibrate_thresholds(scored_df, scored_df, min_examples=1)
    )
    rows = collect_and_check_conflicting_columns(flagged_df)
    assert (
        flagged_df.columns == [*scored_df.columns, "toxicity_threshold", "is_toxic"]
        and len(rows) == 3_000
    )
    assert all(
        row["toxicity_threshold"] == 0.3 and row["is_toxic"] == row["toxic"]
        for row in rows
    )


def test_label_model_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(1)
    prose_accuracy = np.array([0.98, 0.9, 0.8, 0.95, 0.7])
    junk_accuracy = np.array([0.6, 0.9, 0.8, 0.7, 0.95])
    is_prose = rng.random((50_000, 1)) < 0.8
    is_correct = rng.random((50_000, 5)) < np.where(
        is_prose, prose_accuracy, junk_accuracy
    )
    votes = np.where(is_prose == is_correct, quality.PROSE, quality.JUNK) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prose_share == pytest.approx(0.8, abs=0.01)
    assert np.allclose(
        [model.accuracy_on_prose, model.accuracy_on_junk],
        [prose_accuracy, junk_accuracy],
        atol=0.02,
    )


def test_quality_model_rejects_junk_and_accepts_prose_of_any_length(spark):
    # Generate junk by deliberately corrupting prose.
    corruptions = [
        lambda words: [f"{word}###" for word in words],
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: [f"{word} |" for word in words if len(word) > 4],
        lambda words: [word for word in words[:6] for _ in range(20)],
    ]
    junk_texts = [
        " ".join(corruptions[seed % 4](prose(seed, 120).split())) for seed in range(60)
    ]
    docs = make_corpus(
        spark,
        junk_texts
        + [prose(seed, 120) for seed in range(240)]
        + [prose(1, 3), prose(2, 100_000)],
    )
    docs = with_conflicting_columns(docs.union(make_corpus(spark, EDGE_CASE_ROWS)))
    model = quality.train_quality_model(docs.where(F.col("doc_id") % 3 != 0))
    rows = collect_and_check_conflicting_columns(quality.score_quality(docs, model))
    assert [row["doc_id"] for row in rows[:305] if not row["accepted"]] == [
        *range(60),
        900,
        901,
        902,
    ]
    assert len(rows) == 308 and all(0 <= row["quality_score"] <= 1 for row in rows)


def test_models_handle_empty_training_data_and_invalid_utf8(spark):
    empty_df = make_corpus(spark, []).withColumns(
        {"lang": F.lit("aa"), "toxic": F.lit(1)}
    )
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.lit(b"some \xff words").cast("string").alias("text"),
    )
    docs = language.identify_languages(docs, language.train_language_model(empty_df))
    docs = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(empty_df, empty_df)
    )
    (row,) = collect_records(
        quality.score_quality(docs, quality.train_quality_model(empty_df)).drop("text")
    )
    assert (row["lang_pred"], row["lang_score"], row["accepted"]) == (
        "und",
        0,
        True,
    ) and row["toxicity"] < 0.5
