"""Tests for Order MinHash fingerprints."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carepace.llm.fingerprints import (
    OrderMinHash,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    index_by_doc_id,
    make_corpus,
    get_executed_plan,
    prose,
    collect_and_check_conflicting_columns,
    with_conflicting_columns,
)


def compute_reference_fingerprints(docs, sketch: OrderMinHash) -> dict[int, str]:
    """Compute expected fingerprints by exploding to one row per k-mer and ranking with window functions."""
    words = docs.select("doc_id", F.posexplode(F.split("text", " ")))
    next_word = F.lead("col").over(Window.partitionBy("doc_id").orderBy("pos"))
    kmers = words.withColumn("kmer", F.shiftright(F.xxhash64("col", next_word), 32))
    numbered_df = kmers.withColumn(
        "nth",
        F.row_number().over(Window.partitionBy("doc_id", "kmer").orderBy("pos")) - 1,
    )
    seeded_df = numbered_df.withColumn(
        "seed", F.explode(F.sequence(F.lit(1), F.lit(sketch.functions)))
    )
    hash_value = F.xxhash64("kmer", "nth", "seed")
    bin_number = (
        F.shiftrightunsigned(hash_value, 64 - sketch.bin_bits)
        if sketch.bin_bits
        else F.lit(0)
    )
    binned_df = seeded_df.withColumn(
        "entry", (F.col("seed") - 1) * 2**sketch.bin_bits + bin_number
    )
    ranked_df = binned_df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("doc_id", "entry").orderBy(hash_value)),
    )
    ordered_kmers = F.sort_array(F.collect_list(F.struct("pos", "kmer")))["kmer"]
    min_hash_groups = ranked_df.where(F.col("rank") <= sketch.tuple_size).groupBy(
        "doc_id", "entry"
    )
    entries = {
        row[:2]: row[2]
        for row in min_hash_groups.agg(
            F.hex(F.shiftrightunsigned(F.xxhash64(ordered_kmers), 32))
        ).collect()
    }
    num_entries = sketch.functions * 2**sketch.bin_bits
    return {
        doc_id: ":".join(
            entries.get((doc_id, entry), "-") for entry in range(num_entries)
        )
        for doc_id, _ in entries
    }


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(tuple_size=3, functions=5, bin_bits=0)]
)
def test_fingerprints_match_reference_implementation(spark, sketch):
    docs = make_corpus(
        spark,
        [
            "one",
            "la " * 99 + "la",
            prose(1, 9),
            prose(2, 700),
            f"{prose(3, 40)} {prose(3, 40)}",
        ],
    )
    assert index_by_doc_id(
        fingerprint_documents(docs, sketch), "fingerprint"
    ) == compute_reference_fingerprints(docs, sketch)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = prose(1, 2_000).split()
    variants = {
        "same": words,
        "few edits": [word if i % 50 else "x" for i, word in enumerate(words)],
        "many edits": [word if i % 5 else "x" for i, word in enumerate(words)],
        "halves swapped": words[1_000:] + words[:1_000],
        "doubled": words + words,
        "unrelated": prose(2, 2_000).split(),
    }
    sketch = OrderMinHash()
    similarity = fingerprint_similarity(
        sketch.fingerprint(F.col("text")), sketch.fingerprint(F.lit(" ".join(words)))
    )
    docs = make_corpus(spark, map(" ".join, variants.values())).withColumn(
        "near", similarity
    )
    scores = dict(zip(variants, index_by_doc_id(docs, "near").values()))
    assert (
        1
        == scores["same"]
        > scores["few edits"]
        > scores["many edits"]
        > scores["unrelated"]
        == 0
    )
    assert 0.25 < scores["halves swapped"] < 0.75 and 0.05 < scores["doubled"] < 0.5


def test_fingerprinting_handles_edge_cases_without_python_udf_or_shuffle(spark):
    long_text = prose(1, 100_000)
    texts = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "a b"),
        (3, "a b"),
        (None, "a\tb "),
        (4, long_text),
        (5, f"{long_text} {long_text}"),
    ]
    result = fingerprint_documents(with_conflicting_columns(make_corpus(spark, texts)))
    assert "Python" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)
    rows = collect_and_check_conflicting_columns(
        result.withColumn(
            "own", fingerprint_similarity(F.col("fingerprint"), F.col("fingerprint"))
        )
    )
    fingerprints = index_by_doc_id(rows, "fingerprint")
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[None]
        and fingerprints[4] != fingerprints[5]
    )
    assert [row["own"] for row in rows] == [1] * len(texts)
    assert fingerprint_documents(make_corpus(spark, [])).isEmpty()
