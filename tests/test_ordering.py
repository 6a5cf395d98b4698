"""Test distributed ranking, running totals and the as-of join against pure Python reference results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from carepace.operators import asof, skew
from carepace.operators.ranking import (
    top_n_rows,
    running_total,
    explode_positions,
    with_row_number,
)
from carepace.sources.catalog import LONG, TEXT, TIME, schema
from tests.support.compare import to_row_multiset, values
from tests.support.rows import make_df, october


@pytest.mark.parametrize("count", [0, 1, 7, 5_001, 50_000])
def test_top_n_rows_with_small_and_large_limits(spark, configure, count):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(6_000, numPartitions=5).withColumn("score", F.col("id") * 37 % 11)
    expected = sorted(range(6_000), key=lambda row_id: (-(row_id * 37 % 11), row_id))[
        :count
    ]
    top_df = top_n_rows(df, [F.desc("score"), F.asc("id")], count)
    assert values(top_df, "position", "id") == list(enumerate(expected, 1))


def test_row_numbering_spreads_identical_rows_across_partitions(spark, as_if_large):
    numbered_df = with_row_number(
        spark.range(8_000).select(F.lit("same").alias("value")), [F.asc("value")]
    )
    assert values(numbered_df, "position") == list(range(1, 8_001))
    assert (
        max(values(numbered_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 4_000
    )


def test_running_total_handles_block_boundaries_gaps_and_nulls(spark, as_if_large):
    positions = [-(2**63), -5, -4, -1, 0, 1, 3, 4, 90, 2**63 - 1, None]
    rows = [
        {"group": group, "at": pos, "amount": n}
        for group in "ab"
        for n, pos in enumerate(positions, 1)
    ]
    df = make_df(spark, schema(group=TEXT, at=LONG, amount=LONG), rows)
    totals = running_total(df, ["group"], F.col("at"), F.col("amount"), "total")
    assert values(totals, "group", "amount", "total") == [
        (g, n, n * (n + 1) // 2) for g in "ab" for n in range(1, 12)
    ]


def test_each_position_is_generated_once(spark, as_if_large):
    exploded_df = explode_positions(spark.range(-1, 11), F.col("id"))
    assert values(exploded_df, "id", "position") == [
        (n, pos) for n in range(11) for pos in range(1, n + 1)
    ]


@pytest.mark.parametrize(
    ("hot_key_rows", "max_hot_keys"), [(10**6, 100), (40, 100), (1, 100), (1, 2)]
)
def test_as_of_join_matches_brute_force_lookup(
    spark, monkeypatch, hot_key_rows, max_hot_keys
):
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    rng = random.Random(5)
    keys = ["hot"] * 6 + ["a", "b", "c", "", None]
    timestamps = [
        None,
        *(
            october(day) + timedelta(seconds=sec)
            for day in (1, 2, 9)
            for sec in (0, 1, 2, 40, 41)
        ),
    ]
    rows = [
        {"key": rng.choice(keys), "asked": rng.choice(timestamps)} for _ in range(150)
    ]
    versions = [
        {
            "key": rng.choice(keys),
            "since": rng.choice(timestamps[::2]),
            "value": rng.choice([1, 2, 3, None]),
        }
        for _ in range(50)
    ]

    def lookup_as_of(key, as_of_ts) -> tuple:
        matches = [
            v
            for v in versions
            if key is not None and v["key"] == key and v["since"] and as_of_ts
        ]
        candidates = [
            (v["since"], v["value"]) for v in matches if v["since"] <= as_of_ts
        ]
        return min(
            candidates,
            key=lambda v: (-v[0].timestamp(), v[1] is None, v[1]),
            default=(None, None),
        )

    joined_df = asof.as_of_join(
        make_df(spark, schema(key=TEXT, asked=TIME), rows),
        make_df(spark, schema(key=TEXT, since=TIME, value=LONG), versions),
        "key",
        "asked",
        "since",
    )
    assert to_row_multiset(joined_df) == Counter(
        (*row.values(), *lookup_as_of(*row.values())) for row in rows
    )
