"""Predefined corpus queries. Each takes a session and a folder containing ``documents``, ``labels`` and ``benchmark``.

Each query applies one operator to the whole corpus and returns digests instead of long outputs, so runs are cheap to
compare. Queries that can be expressed in plain SQL have an equivalent DuckDB ``.sql`` file in this package.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    lines,
    quality,
    substrings,
    toxicity,
)
from carepace.llm.corpus import store, text_or_empty

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def get_query_sql(name: str) -> str:
    """Return the SQL equivalent of the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def held_out() -> Column:
    """Return a predicate for the holdout set: the fifth of document ids excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language, the fraction of words in that language, and its language spans."""
    docs = read_table(spark, folder)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out()))
    )
    score = F.col("lang_score").alias("score")
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", score, "lang_spans"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages; return each document's word counts and a digest of its remaining, single-spaced text."""
    deduplicated = substrings.remove_repeated_passages(read_table(spark, folder))
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop boilerplate lines; return each document's line counts and a digest of its remaining text."""
    cleaned = lines.drop_common_lines(read_table(spark, folder))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and its predictions at 0.5 and at the per-language threshold."""
    docs = read_table(spark, folder)
    labels = read_table(spark, folder, "labels").where(~held_out())
    model = toxicity.train_toxicity_model(docs, labels)
    scored = store(
        toxicity.score_toxicity(docs, model).select("doc_id", "lang", "toxicity")
    )
    return toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(scored, labels)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.DEFAULT_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        "toxicity_threshold",
        "is_toxic",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = bpe.encode_and_decode(read_table(spark, folder), read_vocabulary())
    token_ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    digests = F.sha2(token_ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenized.select("doc_id", "n_tokens", *digests)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being prose rather than junk, and whether to keep it. Reads no labels."""
    docs = read_table(spark, folder)
    scored = quality.score_quality(docs, quality.train_quality_model(docs))
    return scored.select(
        "doc_id", F.col("quality_score").alias("score"), F.col("accepted").alias("keep")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at Jaccard similarity >= 0.8."""
    return jaccard.group_near_duplicates(read_table(spark, folder)).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words matching the benchmark, its matched item count and an item id digest."""
    contamination = decontamination.find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )
