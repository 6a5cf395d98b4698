"""Shared classifier training utilities: size-limited sampling and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.llm.corpus import store
from carepace.llm.tasks import valid_utf8_text
from carepace.session import releasing_steps

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class SampleLimit:
    """Limits on the sample collected to the driver. Texts larger than a quarter of ``text_bytes`` are excluded."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """Untruncated sample texts, their labels, and the document count per class before sampling."""

    texts: pa.Array
    labels: list
    class_sizes: dict


def draw_sample(docs: DataFrame, labels: DataFrame, limit: SampleLimit) -> Sample:
    """Sample the documents in ``labels`` (``doc_id``, ``label``), balancing classes as far as their sizes allow.

    Sampling uses a hash of the id, so it does not depend on row order or partitioning. Nulls are excluded.
    """
    doc_ids = docs.select("doc_id").distinct()
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(doc_ids, "doc_id", "left_semi")
    )
    with releasing_steps(docs.sparkSession):
        valid_labels = store(valid_labels)
        label_counts = valid_labels.groupBy("label").count()
        class_sizes = dict(label_counts.take(MAX_CLASSES + 1))
        if len(class_sizes) > MAX_CLASSES:
            raise ValueError(f"more than {MAX_CLASSES} different labels")

        # Approximate each row's rank within its class, so rows far beyond the limit can be dropped before the sort.
        approx_rank = (
            F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53 * F.col("count")
        )
        ranked = valid_labels.join(F.broadcast(label_counts), "label").select(
            "doc_id", "label", approx_rank.alias("turn")
        )
        sampled = (
            ranked.where(F.col("turn") < 2 * limit.rows + 100)
            .orderBy("turn", "doc_id", "label")
            .limit(limit.rows)
        )
        joined = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled), "doc_id")
            .withColumn("text", valid_utf8_text())
        )
        size_filtered = joined.where(F.octet_length("text") <= limit.text_bytes // 4)
        examples = store(
            size_filtered.groupBy("turn", "doc_id", "label").agg(
                F.min("text").alias("text")
            )
        )

        sizes = (
            examples.groupBy("turn")
            .agg(F.sum(F.octet_length("text")).alias("size"))
            .toArrow()
            .sort_by("turn")
        )
        ranks_within_limit = sizes["turn"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= limit.text_bytes
        ]
        table = examples.where(
            F.col("turn") <= float(ranks_within_limit.max(initial=-1))
        ).toArrow()
    table = table.sort_by([(name, "ascending") for name in ("turn", "doc_id", "label")])
    return Sample(
        table["text"].combine_chunks(), table["label"].to_pylist(), class_sizes
    )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = 0

    def descend(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(logits, np.float64)))
