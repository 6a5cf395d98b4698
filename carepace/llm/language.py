"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's score for a language is the sum of its feature weights: character n-grams, prefixes, suffixes and lexicon
membership. Learned transition weights model dependencies between adjacent words, and the forward-backward algorithm
computes per-word marginal probabilities, so a text may switch language at any word.

Labels are available only at the document level, so the CRF is trained on synthetic sequences built by concatenating
short runs of words from different documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.llm.corpus import with_derived_columns
from carepace.llm.tasks import apply_text_udf
from carepace.llm.training import Adam, SampleLimit, draw_sample
from carepace.llm.words import (
    CAPITAL,
    MARK,
    RaggedArray,
    TokenizedTexts,
    classify_characters,
    prefix_sum,
    hash64,
)

UNDETERMINED = "und"

NGRAM_SIZES = (1, 2, 3)
AFFIX_SIZES = (1, 2, 3, 4)
FEATURE_BITS = 16

# Minimum number of occurrences in a language's training texts for a word to be included in its lexicon.
LEXICON_MIN_COUNT = 5

# Long texts are split into chunks of this many words for vectorized processing. This affects only performance.
STRETCH_WORDS = 512

# Message propagation has converged once no relative change exceeds this tolerance.
_ROUNDING_TOLERANCE = 1e-12

_MAX_RUN_LENGTH = 40
_STEPS = 120
_RUNS_PER_STEP = 200
_TRAINING_CHAIN_WORDS = 64
_SPAN_TYPE = "struct<start: long, end: long, lang: string>"
_RESULT_TYPE = (
    f"struct<lang_pred: string, lang_score: double, lang_spans: array<{_SPAN_TYPE}>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. ``weights`` has a row per language, and a column per hashed character feature, then per lexicon."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, word_chars: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word indices and column indices into ``weights``."""
        char_hashes = word_chars.having(hash64(word_chars.values))
        word_indices, feature_hashes = [], []
        for size in sorted({*NGRAM_SIZES, *AFFIX_SIZES}):
            ngrams = char_hashes.ngrams(size)
            if size in NGRAM_SIZES:
                word_indices.append(ngrams.owners)
                feature_hashes.append(ngrams.values)
            if size in AFFIX_SIZES:
                nonempty_rows = np.flatnonzero(ngrams.lengths)
                prefix_indices = ngrams.starts[nonempty_rows]
                suffix_indices = ngrams.starts[nonempty_rows + 1] - 1
                word_indices += [nonempty_rows, nonempty_rows]
                feature_hashes += [
                    hash64(ngrams.values[prefix_indices]),
                    hash64(~ngrams.values[suffix_indices]),
                ]
        feature_indices = [
            (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            for hashes in feature_hashes
        ]

        word_hashes = word_chars.hashes()
        for lexicon_index, lexicon in enumerate(self.lexicons):
            lexicon_matches = np.flatnonzero(
                np.searchsorted(lexicon, word_hashes, "right")
                > np.searchsorted(lexicon, word_hashes)
            )
            word_indices.append(lexicon_matches)
            feature_indices.append(
                np.full(len(lexicon_matches), 2**FEATURE_BITS + lexicon_index)
            )
        return np.concatenate(word_indices), np.concatenate(feature_indices)

    def emissions(
        self, features: tuple[np.ndarray, np.ndarray], n_words: int
    ) -> np.ndarray:
        """Compute emission potentials per word and language, scaled so that each word's maximum is 1."""
        word_indices, feature_indices = features
        scores = np.stack(
            [
                np.bincount(word_indices, weights[feature_indices], n_words)
                for weights in self.weights
            ],
            axis=1,
        )
        return np.exp(scores - scores.max(axis=1, keepdims=True))

    def identify(self, texts: pa.Array) -> pa.Array:
        vocabulary, token_ids, positions = _extract_alphabetic_words(texts)
        emissions = self.emissions(self.features(vocabulary), len(vocabulary))
        marginals = ForwardBackward(
            emissions[token_ids.values], self.transitions, token_ids.starts
        ).marginals()

        mean_probs = (
            np.stack([token_ids.sums(column) for column in marginals.T], 1)
            / np.maximum(token_ids.lengths, 1)[:, None]
        )
        language_names = pa.array([*self.languages, UNDETERMINED])
        predictions = language_names.take(
            np.where(
                token_ids.lengths > 0, mean_probs.argmax(axis=1), len(self.languages)
            )
        )
        scores = np.clip(mean_probs.max(axis=1), 0, 1) * (
            self.languages != [UNDETERMINED]
        )
        spans = _build_language_spans(
            token_ids.having(marginals.argmax(axis=1)), positions, language_names
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores), spans],
            ["lang_pred", "lang_score", "lang_spans"],
        )


class ForwardBackward:
    """Batched forward-backward algorithm. ``starts`` holds the row offsets of the sequences in ``emissions``.

    Messages are first computed within short chunks, then propagated across chunk boundaries until they converge, which
    rarely takes more than a few words. The result is equivalent to processing each sequence in full.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray
    ) -> None:
        self._emissions = emissions
        self._moves = np.exp(transitions)
        self._forward = _normalize_rows(emissions)
        self._backward = np.ones_like(emissions)
        positions = RaggedArray(emissions, starts).positions
        self._follows = np.append(positions > 0, False)

        chunk_starts = np.flatnonzero(positions % STRETCH_WORDS == 0)
        chunk_lengths = np.diff(chunk_starts, append=len(emissions))
        indices_by_step = [
            chunk_starts[chunk_lengths > step] + step
            for step in range(1, chunk_lengths.max(initial=0))
        ]
        for indices in indices_by_step:
            self._forward[indices] = self._from_before(indices)
        for indices in reversed(indices_by_step):
            self._backward[indices - 1] = self._from_after(indices - 1)

        chunk_boundaries = chunk_starts[self._follows[chunk_starts]]
        _propagate_messages(
            self._forward, self._from_before, chunk_boundaries, 1, self._follows[1:]
        )
        _propagate_messages(
            self._backward, self._from_after, chunk_boundaries - 1, -1, self._follows
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        return _normalize_rows(self._forward * self._backward)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        indices = np.flatnonzero(self._follows)
        prev_forward = self._forward[indices - 1]
        weighted_backward = self._emissions[indices] * self._backward[indices]
        return (
            (
                prev_forward
                / (prev_forward @ self._moves * weighted_backward).sum(
                    axis=1, keepdims=True
                )
            ).T
            @ weighted_backward
            * self._moves
        )

    def _from_before(self, at: np.ndarray) -> np.ndarray:
        return _normalize_rows(
            self._forward.take(at - 1, 0) @ self._moves * self._emissions.take(at, 0)
        )

    def _from_after(self, at: np.ndarray) -> np.ndarray:
        return _normalize_rows(
            self._emissions.take(at + 1, 0)
            * self._backward.take(at + 1, 0)
            @ self._moves.T
        )


def train_language_model(
    docs: DataFrame, sample_limit: SampleLimit = SampleLimit(4_000, 6_000_000)
) -> LanguageModel:
    """Train the CRF on a sample of the documents that have a ``lang`` label, capped by ``sample_limit``.

    The sample is split equally between languages. With no training examples, the model always predicts ``und``.
    """
    sample = draw_sample(
        docs,
        docs.select("doc_id", F.col("lang").cast("string").alias("label")),
        sample_limit,
    )
    vocabulary, token_ids, _ = _extract_alphabetic_words(sample.texts)
    doc_labels = np.array(sample.labels, dtype=object)
    languages = sorted(set(doc_labels[token_ids.lengths > 0]))
    tokens_by_language = [
        token_ids.values[(doc_labels == language)[token_ids.owners]]
        for language in languages
    ]

    word_hashes = vocabulary.hashes()
    word_counts = (
        np.unique(word_hashes[tokens], return_counts=True)
        for tokens in tokens_by_language
    )
    lexicons = [hashes[counts >= LEXICON_MIN_COUNT] for hashes, counts in word_counts]
    n_labels = max(len(languages), 1)
    weights = np.zeros((n_labels, 2**FEATURE_BITS + n_labels))
    transitions = np.zeros((n_labels, n_labels))
    model = LanguageModel(languages or [UNDETERMINED], lexicons, weights, transitions)

    rng = np.random.default_rng(0)
    weight_optimizer = Adam([weights], rate=0.03)
    transition_optimizer = Adam([transitions], rate=0.1)
    for _ in range(_STEPS if n_labels > 1 else 0):
        weight_grad, transition_grad = _compute_gradients(
            model, vocabulary, *_synthesize_code_switched_text(tokens_by_language, rng)
        )
        weight_optimizer.descend(weight_grad + 0.01 * weights)
        transition_optimizer.descend(transition_grad)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in each document, using only the text and without a shuffle.

    Adds ``lang_pred``, the language with the largest expected fraction of the words (ties are broken alphabetically),
    that fraction as ``lang_score``, and ``lang_spans``, the single-language spans as end-exclusive ranges of word
    positions after splitting on ASCII whitespace. A text without letters gets ``und``, a score of 0 and no spans.
    """
    prediction = apply_text_udf(docs.sparkSession, model.identify, _RESULT_TYPE)
    return with_derived_columns(
        docs,
        prediction,
        lambda result: {
            name: result[name] for name in ("lang_pred", "lang_score", "lang_spans")
        },
    )


def _extract_alphabetic_words(
    texts: pa.Array,
) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
    """Return the letters of each vocabulary word, and the token ids and original positions of words with letters."""
    tokenized = TokenizedTexts.of(texts)
    vocabulary = tokenized.bare(MARK)
    has_letters = tokenized.each(
        vocabulary.sums(classify_characters(vocabulary.values) <= CAPITAL) > 0
    ).values
    return (
        vocabulary,
        tokenized.codes.where(has_letters),
        tokenized.codes.positions[has_letters],
    )


def _propagate_messages(
    messages: np.ndarray,
    compute_messages: Callable,
    at: np.ndarray,
    step: int,
    has_next: np.ndarray,
) -> None:
    """Recompute ``messages`` in place from indices ``at``, moving by ``step`` until convergence or the sequence ends."""
    while len(at):
        updated = compute_messages(at)
        changed = (np.abs(updated - messages[at]) > _ROUNDING_TOLERANCE * updated).any(
            axis=1
        )
        messages[at] = updated
        at = at[changed & has_next[at]] + step


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))


def _build_language_spans(
    labels: RaggedArray, positions: np.ndarray, language_names: pa.Array
) -> pa.Array:
    is_span_start = (labels.positions == 0) | (
        labels.values != np.roll(labels.values, 1)
    )
    columns = [
        positions[is_span_start],
        positions[np.roll(is_span_start, -1)] + 1,
        language_names.take(labels.values[is_span_start]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(prefix_sum(is_span_start)[labels.starts], spans)


def _synthesize_code_switched_text(
    tokens_by_language: list[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate code-switched token ids and labels by concatenating runs of random language, offset and length."""
    labels = rng.integers(len(tokens_by_language), size=_RUNS_PER_STEP)
    lengths = rng.integers(1, _MAX_RUN_LENGTH + 1, size=_RUNS_PER_STEP)
    runs = [
        tokens_by_language[label].take(
            rng.integers(len(tokens_by_language[label])) + np.arange(length),
            mode="wrap",
        )
        for label, length in zip(labels, lengths)
    ]
    return np.concatenate(runs), np.repeat(labels, lengths)


def _compute_gradients(
    model: LanguageModel,
    vocabulary: RaggedArray,
    token_ids: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Compute negative log-likelihood gradients for the weights and transitions, as expected minus observed counts."""
    char_indices = RaggedArray.ranges(
        vocabulary.starts[token_ids], vocabulary.lengths[token_ids]
    )
    word_indices, feature_indices = features = model.features(
        char_indices.having(vocabulary.values[char_indices.values])
    )
    starts = np.append(
        np.arange(0, len(token_ids), _TRAINING_CHAIN_WORDS), len(token_ids)
    )
    posterior = ForwardBackward(
        model.emissions(features, len(token_ids)), model.transitions, starts
    )

    one_hot_labels = np.eye(len(model.languages))[labels]
    errors = (posterior.marginals() - one_hot_labels).T
    weight_grad = np.stack(
        [
            np.bincount(feature_indices, error[word_indices], model.weights.shape[1])
            for error in errors
        ]
    )
    transition_indices = np.flatnonzero(
        np.arange(len(token_ids)) % _TRAINING_CHAIN_WORDS
    )
    return [
        weight_grad,
        posterior.expected_transitions()
        - one_hot_labels[transition_indices - 1].T @ one_hot_labels[transition_indices],
    ]
