"""Tests for the built-in corpus queries and the pipeline, on sample and small synthetic tables."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carepace.llm import queries
from carepace.llm.corpus import store
from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    prose,
    collect_and_check_conflicting_columns,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_records, values

QUERIES_WITH_SQL = [
    "repeated_passages",
    "common_lines",
    "near_duplicate_groups",
    "benchmark_overlap",
]
QUERY_NAMES = [
    *QUERIES_WITH_SQL,
    "document_languages",
    "document_toxicity",
    "document_quality",
    "token_round_trip",
]
TABLES = ["documents", "labels", "benchmark"]


@pytest.fixture(scope="module")
def empty(folders, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{folders['sf0.001']}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, folders, empty):
    """Yield query futures, run concurrently in separate sessions because small queries leave most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return getattr(queries, name)(spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        inputs = {"sample": folders["sf0.01"], "empty": empty}
        yield {
            (name, dataset): pool.submit(run_query, name, data_dir)
            for dataset, data_dir in inputs.items()
            for name in QUERY_NAMES
        }


@pytest.fixture
def sql(folders):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{folders['sf0.01']}/{name}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, sql, name):
    assert_same_rows(
        results[name, "sample"].result(),
        sql.sql(queries.get_query_sql(name)).to_arrow_table(),
    )


@pytest.mark.parametrize(
    ("name", "right", "among", "least"),
    [
        ("document_languages", "lang_pred = lang", "held_out", 0.99),
        ("document_toxicity", "predicted = toxic", "held_out", 0.95),
        ("document_toxicity", "predicted = 1", "held_out AND toxic = 1", 0.8),
        ("document_quality", "keep", "quality = 1", 0.99),
        ("document_quality", "NOT keep", "quality = 0", 0.95),
    ],
)
def test_accuracy_on_unseen_labels(results, sql, name, right, among, least):
    sql.register("result", results[name, "sample"].result())
    from_clause = (
        "documents LEFT JOIN result USING (doc_id) LEFT JOIN labels USING (doc_id)"
    )
    aggregates = f"avg(({right})::INT) FILTER ({among}), bool_and(coalesce(score BETWEEN 0 AND 1, false))"
    ((accuracy, all_scored),) = sql.sql(
        f"SELECT {aggregates} FROM {from_clause}"
    ).fetchall()
    assert accuracy >= least and all_scored


def test_tokenizer_round_trip_preserves_every_text(results, sql):
    texts = sql.sql("SELECT doc_id, text FROM documents").fetchall()
    digests = index_by_doc_id(
        collect_records(results["token_round_trip", "sample"].result()),
        "decoded_sha256",
    )
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest() for doc_id, text in texts
    }


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_empty_corpus_returns_empty_result_with_same_column_types(results, name):
    empty_result = results[name, "empty"].result()
    assert (
        empty_result.num_rows == 0
        and empty_result.schema.types == results[name, "sample"].result().schema.types
    )


def test_pipeline_stages_transform_rows_and_preserve_input_columns(spark, tmp_path):
    footer = "Sign up for the letter of the week."
    benchmark_text = prose(500, 15)
    make_corpus(spark, [benchmark_text]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    clean_rows = [
        (doc_id, prose(doc_id, 150) + (f"\n{footer}" if doc_id < 3 else ""))
        for doc_id in range(60)
    ]
    # Generate junk by deliberately corrupting prose.
    junk_rows = [
        (100 + seed, "$$$ ".join(prose(seed, 90).upper().split())) for seed in range(10)
    ] + [(110, None), (111, "")]
    duplicate_rows = [
        clean_rows[5],
        (200, clean_rows[6][1]),
        (201, f"{clean_rows[7][1]} and more"),
    ]
    rows = [
        *clean_rows,
        (60, prose(60, 50_000)),
        (None, prose(61, 50)),
        *junk_rows,
        *duplicate_rows,
        (300, f"{prose(300, 90)} {benchmark_text}"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows)).withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "accepted": F.lit(7),
            "contaminated": F.lit("no"),
        }
    )

    ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = values(docs, "doc_id")
    assert (
        ids_by_stage["quality_classifier"]
        == ids_by_stage["line_dedup"]
        == [*sorted([*range(61), 5]), 200, 201, 300, None]
    )
    assert ids_by_stage["ngram_jaccard_join"] == [*range(61), 300, None]
    assert (
        ids_by_stage["benchmark_decontamination"]
        == ids_by_stage["byte_level_bpe"]
        == [*range(61), None]
    )
    output_rows = collect_and_check_conflicting_columns(docs)
    assert [row["doc_id"] for row in output_rows if footer in row["text"]] == [2]
    assert all(
        row["round_trip"]
        and row["n_chars"] == len(row["text"])
        and row["accepted"] == 7
        for row in output_rows
    )


def test_pipeline_handles_empty_corpus_and_keeps_only_final_checkpoint(
    spark, empty, results
):
    for future in results.values():
        future.result()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/step-*"))
    assert corpus_pipeline.run(spark, empty).isEmpty()
    assert len(set(checkpoint_dir.glob("*/step-*")) - existing_checkpoints) == 1
