"""Corpus pipeline: quality filtering, boilerplate and near-duplicate removal, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages but the last
preserve the input schema and pass extra columns through unchanged. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.llm import bpe, decontamination, jaccard, lines, quality
from carepace.llm.corpus import join_materialized, store, text_or_empty
from carepace.llm.queries import read_table, read_vocabulary
from carepace.operators.relational import latest_by
from carepace.session import releasing_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and blank texts. Duplicates get the same prediction."""
    scored_docs = quality.score_quality(
        _pack_original_row(docs), quality.train_quality_model(docs)
    )
    return scored_docs.where("accepted").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines and recompute ``n_chars`` for changed texts. Rows are kept even if no text remains."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return (
        lines.drop_common_lines(_pack_original_row(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties by text in ascending order.

    Rows with no words or a null id belong to no cluster and are kept.
    """
    packed_docs = _pack_original_row(docs)
    components = (
        jaccard.group_near_duplicates(packed_docs)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    joined_docs = join_materialized(
        packed_docs,
        store(components.where(~is_canonical | (F.col("count") > 1))),
        ["doc_id"],
        "left",
    )
    tie_breakers = [F.asc_nulls_last("text"), F.xxhash64(F.col("row").cast("string"))]
    canonical_docs = latest_by(
        joined_docs.where(is_canonical), ["doc_id"], tie_breakers
    )
    return (
        joined_docs.where(F.isnull("component_id"))
        .unionByName(canonical_docs)
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text shares an n-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether ids decode to the text). Null text has no tokens."""
    tokenized_docs = bpe.encode_and_decode(docs, read_vocabulary())
    return tokenized_docs.withColumn(
        "round_trip", F.col("decoded") == text_or_empty().cast("binary")
    ).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    with releasing_steps(spark):
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            docs = store(stage(spark, docs, sf_dir), keep=stage_number == len(STAGES))
    return docs


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack the original row into a struct so output columns cannot overwrite its fields."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
