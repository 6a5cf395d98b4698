"""Toxicity scoring with a convolutional text classifier (Kim, 2014) and per-language decision thresholds.

Each word is embedded using two hashes, one of the word and one of its stem, so that inflections share weights. The
model applies convolution filters of several widths, global max pooling and a linear output layer. Because of max
pooling, a single insult has the same effect in a very long text as in a short one.

In addition to its trained channels, each embedding has one static channel per hash: a target encoding of how
overrepresented the hash is in toxic examples. Training uses leave-one-out counts to prevent target leakage, so the
filters learn how reliable a rare word is instead of memorizing it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepace.llm.corpus import join_materialized, store
from carepace.llm.tasks import apply_text_udf
from carepace.llm.training import Adam, SampleLimit, draw_sample, sigmoid
from carepace.llm.words import DIGIT, TokenizedTexts, hash64
from carepace.operators.skew import salted_lookup_join

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
TRAINED_CHANNELS = 14
STEM_LETTERS = 5

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100

_STATIC_CHANNELS = 2
_CHANNELS = _STATIC_CHANNELS + TRAINED_CHANNELS
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_POOLING_BATCH_SIZE = 32_768
_STEPS, _TEXTS_PER_STEP = 400, 24


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters and forward pass of the toxicity classifier.

    Hashes seen in at least two training examples have their own row in ``counts`` and ``embeddings``; all others map
    to a final, all-zero out-of-vocabulary row. ``counts`` holds the non-toxic and toxic example counts per hash, and
    ``odds`` is the overall ratio of toxic to non-toxic examples. ``filters`` has one row per filter, zero-padded to
    the maximum filter width.
    """

    hashes: np.ndarray
    counts: np.ndarray
    odds: float
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(
            np.append(self.hashes, np.uint64(0))[indices] == hashes,
            indices,
            len(self.hashes),
        )

    def embed(self, indices: np.ndarray, left_out: np.ndarray | int = 0) -> np.ndarray:
        """Return word vectors, given the row indices of each word's two hashes."""
        counts = np.maximum(self.counts[indices] - left_out, 0)
        log_odds = np.log((1 + counts[..., 1]) / (1 + self.odds * counts[..., 0]))
        return np.hstack(
            [log_odds, self.embeddings[indices[:, 0]] + self.embeddings[indices[:, 1]]],
            dtype=np.float32,
        )

    def convolve(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-padded windows (one per word, plus one past the end) and their filter activations."""
        padded = np.vstack(
            [vectors, np.zeros((_MAX_FILTER_WIDTH, _CHANNELS), np.float32)]
        )
        windows = np.hstack(
            [
                padded[shift : shift + len(vectors) + 1]
                for shift in range(_MAX_FILTER_WIDTH)
            ]
        )
        return windows, self.filters @ windows.T

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden layer activations and the toxicity score."""
        hidden = np.maximum(pooled + self.filter_biases, 0)
        return hidden, sigmoid(
            (hidden * self.output).sum(axis=-1) + self.output_bias[0]
        )

    def score(self, texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.of(texts)
        vectors = self.embed(self.rows_of(_word_hashes(tokens)))
        pooled = np.full((len(texts), len(self.filters)), -np.inf)
        for running_max, token_ids in zip(pooled, tokens.codes.rows()):
            for start in range(0, len(token_ids) + 1, _POOLING_BATCH_SIZE):
                _, activations = self.convolve(
                    vectors.take(
                        token_ids[
                            start : start + _POOLING_BATCH_SIZE + _MAX_FILTER_WIDTH
                        ],
                        0,
                    )
                )
                np.maximum(
                    running_max,
                    activations[:, :_POOLING_BATCH_SIZE].max(axis=1),
                    out=running_max,
                )
        return pa.array(self.classify(pooled)[1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(8_000, 16_000_000),
) -> ToxicityModel:
    """Fit the classifier on a sample, capped by ``limit``, of documents whose ``toxic`` label is 0 or 1.

    Sampling and training are class-balanced; the output bias is then corrected for the true class prior. Null labels
    and labels for unknown documents are ignored. If either class has no examples, the model predicts a constant score.
    """
    toxic = F.col("toxic").cast("int")
    sample = draw_sample(
        docs,
        labels.where(toxic.isin(0, 1)).select("doc_id", toxic.alias("label")),
        limit,
    )
    tokens = TokenizedTexts.of(sample.texts)
    targets = np.array(sample.labels, dtype=int)
    hashes = _word_hashes(tokens)
    sequences = tokens.codes.rows()
    rng = np.random.default_rng(0)
    model = _init_model(hashes, sequences, targets, rng)

    class_indices = [np.flatnonzero(targets == label) for label in (0, 1)]
    if all(map(len, class_indices)):
        embedding_ids = model.rows_of(hashes)
        optimizer = Adam(
            [model.filters, model.filter_biases, model.output, model.output_bias],
            rate=0.02,
        )
        for _ in range(_STEPS):
            batch = np.concatenate(
                [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in class_indices]
            )
            gradients = [
                _backpropagate(model, embedding_ids[sequences[index]], targets[index])
                for index in batch
            ]
            optimizer.descend(
                *(np.mean(param_grads, axis=0) for param_grads in zip(*gradients))
            )
    model.output_bias[0] += np.log(
        (sample.class_sizes.get(1, 0) + 1) / (sample.class_sizes.get(0, 0) + 2)
    )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] from the text alone. Blank text scores the same as out-of-vocabulary text."""
    return docs.withColumn(
        "toxicity", apply_text_udf(docs.sparkSession, model.score, "double")
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Materialize the ``toxicity_threshold`` that maximizes F1 over all labelled documents of each ``lang``.

    Ties go to the threshold closest to the default. Languages with fewer than ``min_examples`` in either class are
    omitted.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .where("toxic IN (0, 1)")
    )
    examples = salted_lookup_join(
        scored.select("doc_id", "lang", "toxicity").dropna(),
        doc_labels,
        ["doc_id"],
        "inner",
    )
    score_bin = F.floor(F.col("toxicity") * THRESHOLD_STEPS).alias("level")
    histogram = examples.groupBy("lang", score_bin).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")
    )

    candidates = histogram.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    is_flagged = (F.col("level") >= F.col("step")).cast("long")
    f1 = F.try_divide(
        2 * F.sum(is_flagged * F.col("toxic")),
        F.sum(is_flagged * F.col("n") + F.col("toxic")),
    )
    minority_count = F.least(F.sum("toxic"), F.sum(F.col("n") - F.col("toxic")))
    metrics = candidates.groupBy(
        "lang", (F.col("step") / THRESHOLD_STEPS).alias("threshold")
    ).agg(f1.alias("f1"), minority_count.alias("examples"))
    window = Window.partitionBy("lang").orderBy(
        F.desc("f1"), F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    ranked = metrics.where(F.col("examples") >= min_examples).withColumn(
        "nth", F.row_number().over(window)
    )
    return store(
        ranked.where("nth = 1").select(
            "lang", F.col("threshold").alias("toxicity_threshold")
        )
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``toxicity_threshold`` and ``is_toxic``, using the default threshold if ``lang`` is null or unmatched."""
    docs = scored.drop("toxicity_threshold")
    threshold = F.coalesce("toxicity_threshold", F.lit(DEFAULT_THRESHOLD)).alias(
        "toxicity_threshold"
    )
    joined = join_materialized(docs, thresholds, ["lang"], "left").select(
        docs["*"], threshold
    )
    return joined.withColumn(
        "is_toxic", F.col("toxicity") >= F.col("toxicity_threshold")
    )


def _word_hashes(tokens: TokenizedTexts) -> np.ndarray:
    """Return the word hash and stem hash of each vocabulary entry, after lowercasing and removing punctuation."""
    chars = tokens.bare(DIGIT)
    return np.stack(
        [chars.hashes(), hash64(chars.where(chars.positions < STEM_LETTERS).hashes())],
        axis=1,
    )


def _filter_mask() -> np.ndarray:
    return (
        np.arange(_MAX_FILTER_WIDTH * _CHANNELS)
        < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * _CHANNELS
    )


def _init_model(
    hashes: np.ndarray,
    sequences: list[np.ndarray],
    targets: np.ndarray,
    rng: np.random.Generator,
) -> ToxicityModel:
    unique_hashes, inverse_indices = np.unique(hashes.ravel(), return_inverse=True)
    counts = np.zeros((len(unique_hashes), 2), np.float32)
    for token_ids, target in zip(sequences, targets):
        counts[np.unique(inverse_indices.reshape(-1, 2)[token_ids]), target] += 1
    in_vocabulary = counts.sum(axis=1) >= 2

    embeddings = rng.normal(
        0, 0.01, (in_vocabulary.sum() + 1, TRAINED_CHANNELS)
    ).astype(np.float32)
    embeddings[-1] = 0
    mask = _filter_mask()
    return ToxicityModel(
        hashes=unique_hashes[in_vocabulary],
        counts=np.vstack([counts[in_vocabulary], np.zeros((1, 2), np.float32)]),
        odds=float(targets.sum() / max(len(targets) - targets.sum(), 1)),
        embeddings=embeddings,
        filters=(rng.normal(0, 0.1, mask.shape) * mask).astype(np.float32),
        filter_biases=np.zeros(len(mask)),
        output=np.zeros(len(mask)),
        output_bias=np.zeros(1),
    )


def _backpropagate(
    model: ToxicityModel, indices: np.ndarray, target: int, learning_rate: float = 0.002
) -> list[np.ndarray]:
    """Backpropagate one example, updating its embeddings in place and returning the gradients of the other layers."""
    windows, activations = model.convolve(
        model.embed(indices, left_out=np.eye(2, dtype=np.float32)[target])
    )
    max_positions = activations.argmax(axis=1)
    hidden, score = model.classify(activations.max(axis=1))
    error = score - target
    grad_pooled = error * model.output * (hidden > 0)

    positions = (max_positions[:, None] + np.arange(_MAX_FILTER_WIDTH)).ravel()
    in_bounds = positions < len(indices)
    grad_vectors = (grad_pooled[:, None] * model.filters).reshape(-1, 1, _CHANNELS)[
        in_bounds, :, _STATIC_CHANNELS:
    ]
    np.subtract.at(
        model.embeddings,
        indices[positions[in_bounds]],
        (learning_rate * grad_vectors).astype(np.float32),
    )
    model.embeddings[-1] = 0
    return [
        grad_pooled[:, None] * windows[max_positions] * _filter_mask(),
        grad_pooled,
        error * hidden,
        np.array([error]),
    ]
