"""Weakly supervised text quality classifier that needs no manual labels.

Cheap, overlapping labelling functions vote on every document. Expectation-maximisation over the vote pattern counts
(Dawid and Skene, 1979) estimates each function's accuracy on prose and on junk. The resulting probabilities are used
as soft labels to train a linear model on hashed features, which has no hard thresholds and also scores texts on which
the labelling functions abstain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.llm.corpus import with_derived_columns
from carepace.llm.tasks import apply_text_udf, iter_batch_slices
from carepace.llm.training import Adam, SampleLimit, draw_sample, sigmoid
from carepace.llm.words import (
    CAPITAL,
    MARK,
    SYMBOL,
    RaggedArray,
    TokenizedTexts,
    classify_characters,
    code_points,
    hash64,
)

ABSTAIN, JUNK, PROSE = range(3)

# Ratios are unreliable below this word count, so labellers abstain and the score stays near the base rate.
MIN_WORDS = 20

FEATURE_BITS = 18

# Vote patterns are collected to the driver, and there can be up to 3 ** MAX_LABELLERS of them.
MAX_LABELLERS = 12

_EM_STEPS = 100
_SCORER_STEPS = 150


@dataclass(frozen=True)
class LabellingFunction:
    """Votes prose or junk when a metric reaches the ``prose`` or ``junk`` threshold, and abstains in between."""

    measure: str
    prose: float
    junk: float

    def votes(self, values: np.ndarray) -> np.ndarray:
        junk_score = (values - self.prose) / (self.junk - self.prose)
        return np.select([junk_score <= 0, junk_score >= 1], [PROSE, JUNK], ABSTAIN)


DEFAULT_LABELLERS = (
    LabellingFunction("symbol_characters", prose=0.08, junk=0.15),
    LabellingFunction("capital_characters", prose=0.15, junk=0.4),
    LabellingFunction("ordinary_words", prose=0.85, junk=0.7),
    LabellingFunction("short_words", prose=0.15, junk=0.05),
    LabellingFunction("noisy_words", prose=0.1, junk=0.3),
    LabellingFunction("commonest_words", prose=0.5, junk=0.7),
    LabellingFunction("stuttered_words", prose=0.1, junk=0.3),
    LabellingFunction("repeated_phrases", prose=0.2, junk=0.5),
)


class TextFeatures:
    """Quality metrics and hashed features for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = TokenizedTexts.of(texts)
        self._characters = code_points(self._words.vocabulary)
        self._kinds = classify_characters(self._characters.values)
        self._hashes = self._words.each(self._characters.hashes())
        self.n_words = self._hashes.lengths

    def measures(self) -> dict[str, np.ndarray]:
        """Return character and word ratios for each text. None relies on a language-specific word list."""
        word_lengths = self._characters.lengths
        n_letters, n_capitals, n_symbols = (
            self._characters.sums(mask)
            for mask in (
                self._kinds <= MARK,
                self._kinds == CAPITAL,
                self._kinds == SYMBOL,
            )
        )
        is_ordinary = (
            (n_letters > 0) & (word_lengths - n_letters <= 1) & (n_capitals <= 1)
        )
        n_characters = np.maximum(self._total(word_lengths), 1)
        n_words = np.maximum(self.n_words, 1)
        word_counts = _value_counts_per_row(self._hashes)
        is_frequent = word_counts.values > np.maximum(
            2, 0.05 * self.n_words[word_counts.owners]
        )
        return {
            "symbol_characters": self._total(n_symbols) / n_characters,
            "capital_characters": self._total(n_capitals) / n_characters,
            "ordinary_words": self._total(is_ordinary) / n_words,
            "short_words": self._total(is_ordinary & (word_lengths <= 3)) / n_words,
            "noisy_words": self._total((n_letters == 0) | (n_symbols >= 2)) / n_words,
            "commonest_words": word_counts.sums(word_counts.values * is_frequent)
            / n_words,
            "stuttered_words": self._stutters() / n_words,
            "repeated_phrases": self._repeated_phrases() / n_words,
        }

    def votes(self, labellers: Sequence[LabellingFunction]) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        metrics = self.measures()
        votes = np.stack(
            [labeller.votes(metrics[labeller.measure]) for labeller in labellers],
            axis=1,
        )
        return np.where(self.n_words[:, None] >= MIN_WORDS, votes, ABSTAIN)

    def features(self) -> list[RaggedArray]:
        """Return the hashed feature indices for each text.

        The feature groups are words, word shapes, shape bigrams, consecutive duplicate words and repeated trigrams.
        A word shape collapses each run of lowercase letters, uppercase letters or digits to one character, e.g. ``Aa!!``.
        """
        shape_codes = np.where(
            self._kinds == SYMBOL, self._characters.values + SYMBOL, self._kinds
        )
        is_run_start = (
            (self._kinds == SYMBOL)
            | (self._characters.positions == 0)
            | (shape_codes != np.roll(shape_codes, 1))
        )
        shapes = self._words.each(
            self._characters.having(shape_codes).where(is_run_start).hashes()
        )
        groups = [self._hashes, shapes, shapes.ngrams(2)]
        for feature_hash, counts in zip(
            hash64(np.array([-1, -2])), (self._stutters(), self._repeated_phrases())
        ):
            groups.append(
                RaggedArray(
                    np.full(counts.sum(), feature_hash), np.append(0, np.cumsum(counts))
                )
            )
        return [
            group.having((group.values >> np.uint64(64 - FEATURE_BITS)).view(np.int64))
            for group in groups
        ]

    def _total(self, vocabulary_values: np.ndarray) -> np.ndarray:
        return self._words.codes.sums(self._words.each(vocabulary_values).values)

    def _stutters(self) -> np.ndarray:
        words = self._hashes
        return words.sums(
            (words.values == np.roll(words.values, 1)) & (words.positions > 0)
        )

    def _repeated_phrases(self) -> np.ndarray:
        trigrams = self._hashes.ngrams(3)
        return trigrams.lengths - _value_counts_per_row(trigrams).lengths


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of prose, and each labeller's accuracy on prose and on junk, excluding abstentions."""

    prose_share: float
    accuracy_on_prose: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run expectation-maximisation on distinct vote patterns, with a weak prior that labellers are mostly correct."""
        prose_votes = votes == PROSE
        junk_votes = votes == JUNK
        has_voted = votes != ABSTAIN
        posterior = 0.25 ** junk_votes.sum(axis=1)
        for _ in range(_EM_STEPS):
            prose_counts = counts * posterior
            junk_counts = counts * (1 - posterior)
            model = cls(
                prose_share=(prose_counts.sum() + 3) / (counts.sum() + 4),
                accuracy_on_prose=(prose_counts @ prose_votes + 9.9)
                / (prose_counts @ has_voted + 10),
                accuracy_on_junk=(junk_counts @ junk_votes + 1)
                / (junk_counts @ has_voted + 2),
            )
            posterior = model.posterior(votes)
        return model

    def base_logit(self) -> float:
        return float(np.log(self.prose_share / (1 - self.prose_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of prose for each row of votes, ignoring abstentions."""
        prose_log_ratio = np.log(self.accuracy_on_prose / (1 - self.accuracy_on_junk))
        junk_log_ratio = np.log((1 - self.accuracy_on_prose) / self.accuracy_on_junk)
        return sigmoid(
            self.base_logit()
            + (votes == PROSE) @ prose_log_ratio
            + (votes == JUNK) @ junk_log_ratio
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on length-normalised feature counts. The intercept is the label model's prior log-odds."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        text_features = TextFeatures(texts)
        weighted_sum = sum(
            group.sums(self.weights[group.values]) for group in text_features.features()
        )
        scores = sigmoid(
            self.label_model.base_logit()
            + weighted_sum / (text_features.n_words + MIN_WORDS)
        )
        return pa.array(scores * (text_features.n_words > 0))


def fit_label_model(
    docs: DataFrame, labellers: Sequence[LabellingFunction] = DEFAULT_LABELLERS
) -> LabelModel:
    """Estimate the labellers' accuracies from their votes on all documents."""
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"at most {MAX_LABELLERS} labellers can vote")
    base3_powers = 3 ** np.arange(len(labellers))
    pattern = apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(TextFeatures(texts).votes(labellers) @ base3_powers),
        "long",
    )
    counts = (
        docs.select(pattern.alias("pattern"))
        .groupBy("pattern")
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    return LabelModel.fit(
        counts["pattern"].to_numpy()[:, None] // base3_powers % 3,
        counts["count"].to_numpy(),
    )


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = DEFAULT_LABELLERS,
    limit: SampleLimit = SampleLimit(4_000, 8_000_000),
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on soft labels for a sample capped by ``limit``."""
    model = QualityModel(fit_label_model(docs, labellers), np.zeros(2**FEATURE_BITS))
    texts = draw_sample(
        docs, docs.select("doc_id", F.lit(0).alias("label")), limit
    ).texts
    if len(texts):
        votes, rows, columns, values = _build_design_matrix(texts, labellers)
        feature_ids, columns = np.unique(columns, return_inverse=True)
        targets = model.label_model.posterior(votes)
        weights = np.zeros(len(feature_ids))
        # Regularise rare features more strongly to avoid overfitting to individual texts.
        penalty = 0.5 / np.bincount(columns, minlength=len(feature_ids))
        optimizer = Adam([weights], rate=0.3)
        for _ in range(_SCORER_STEPS):
            logits = model.label_model.base_logit() + np.bincount(
                rows, values * weights[columns], len(texts)
            )
            errors = sigmoid(logits) - targets
            optimizer.descend(
                np.bincount(columns, values * errors[rows], len(feature_ids))
                + penalty**2 * weights
            )
        model.weights[feature_ids] = weights
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (the probability of prose) and ``accepted`` (whether the score is at least ``threshold``).

    Null, empty or blank text scores 0. Texts are not penalised just for being short. Reads only the text column and
    requires no shuffle.
    """
    scores = apply_text_udf(docs.sparkSession, model.score, "double")
    return with_derived_columns(
        docs,
        scores,
        lambda score: {"quality_score": score, "accepted": score >= threshold},
    )


def _value_counts_per_row(hashes: RaggedArray) -> RaggedArray:
    """Count the occurrences of each distinct value within each row."""
    keys = np.sort(
        hashes.owners.view(np.uint64) << np.uint64(40) | hashes.values >> np.uint64(24)
    )
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return RaggedArray(
        np.diff(run_starts, append=len(keys)),
        np.searchsorted(run_starts, hashes.starts),
    )


def _build_design_matrix(
    texts: pa.Array, labellers: Sequence[LabellingFunction]
) -> list[np.ndarray]:
    """Return the vote matrix and the sparse feature matrix in COO format (rows, columns, values)."""
    parts = []
    for batch_slice in iter_batch_slices(texts):
        text_features = TextFeatures(texts[batch_slice])
        flat_indices = np.concatenate(
            [
                group.owners << FEATURE_BITS | group.values
                for group in text_features.features()
            ]
        )
        unique_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(unique_indices, 2**FEATURE_BITS)
        values = counts / (text_features.n_words[rows] + MIN_WORDS)
        parts.append(
            (text_features.votes(labellers), rows + batch_slice.start, columns, values)
        )
    return [np.concatenate(arrays) for arrays in zip(*parts)]
