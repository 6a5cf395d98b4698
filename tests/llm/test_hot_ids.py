"""Tests for data skew, using a corpus dominated by duplicates of a single row."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.llm import corpus as shared
from carepace.llm.corpus import DOC_KEY, select_keyed_texts, store, with_annotations
from carepace.llm.decontamination import drop_contaminated, find_contamination
from carepace.llm.jaccard import group_near_duplicates
from carepace.llm.lines import drop_common_lines
from carepace.llm.substrings import remove_repeated_passages
from tests.llm.support import make_corpus, prose
from tests.support.compare import values

REPEATS = 600
TEXT = prose(1, 60)


@pytest.fixture(autouse=True)
def nothing_is_broadcast(monkeypatch, as_if_large) -> None:
    monkeypatch.setattr(shared, "BROADCAST_BYTES", 0)


def make_skewed_corpus(spark, hot_id: int | None, partitions: int = 3) -> DataFrame:
    """Build a corpus skewed on ``hot_id``.

    Documents 1 and 9 share their text with the duplicate rows. Document 2 and one extra ``hot_id`` row have unique texts.
    """
    duplicates_df = spark.range(REPEATS, numPartitions=partitions).select(
        F.lit(hot_id).cast("long"), F.lit(TEXT)
    )
    base_df = make_corpus(
        spark, [(1, TEXT), (9, TEXT), (2, prose(2, 60)), (hot_id, prose(3, 60))]
    ).coalesce(1)
    return base_df.union(duplicates_df).withColumn("_salt", F.lit("mine"))


@pytest.mark.parametrize("hot_id", [5, None])
def test_duplicates_are_processed_once_and_joined_back_across_partitions(
    spark, configure, hot_id
):
    docs = make_skewed_corpus(spark, hot_id, partitions=12)
    annotations_df = store(
        select_keyed_texts(docs).select(*DOC_KEY, F.length("text").alias("length"))
    )
    assert annotations_df.count() == 5

    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    result = with_annotations(
        docs,
        annotations_df,
        lambda annotation: {"right": annotation["length"] == F.length("text")},
    )
    rows = values(
        result.withColumn("task", F.spark_partition_id()), "task", "right", "_salt"
    )
    assert Counter(row[1:] for row in rows) == {(True, "mine"): REPEATS + 4}
    assert max(Counter(row[0] for row in rows).values()) < REPEATS / 3


def find_the_text(docs: DataFrame) -> DataFrame:
    return find_contamination(
        docs,
        make_corpus(docs.sparkSession, [TEXT]).withColumnRenamed("doc_id", "item_id"),
    )


@pytest.mark.parametrize(
    ("operator", "column", "of_repeats", "of_others"),
    [
        (drop_common_lines, "n_dropped", 1, [(1, 1), (9, 0), (2, 0), (5, 0)]),
        (remove_repeated_passages, "n_removed", 60, [(1, 0), (9, 60), (2, 0), (5, 0)]),
        (group_near_duplicates, "component_id", 1, [(1, 1), (9, 1), (2, 2), (5, 1)]),
        (find_the_text, "n_hit", 60, [(1, 60), (9, 60), (2, 0), (5, 0)]),
    ],
)
def test_operators_preserve_and_annotate_every_duplicate_row(
    spark, operator, column, of_repeats, of_others
):
    actual = values(operator(make_skewed_corpus(spark, 5)), "doc_id", column)
    assert Counter(actual) == Counter([(5, of_repeats)] * REPEATS + of_others)


@pytest.mark.parametrize("hot_id", [5, None])
def test_drops_contaminated_duplicates_but_keeps_clean_row_with_same_id(spark, hot_id):
    clean_df = drop_contaminated(
        make_skewed_corpus(spark, hot_id),
        make_corpus(spark, [TEXT]).withColumnRenamed("doc_id", "item_id"),
    )
    assert values(clean_df, "doc_id", "text") == [
        (2, prose(2, 60)),
        (hot_id, prose(3, 60)),
    ]
