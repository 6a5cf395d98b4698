"""Tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace import Dataset
from carepace.operators.relational import latest_by
from carepace.operators.selection import top_n_in_queue, plan_open_campaigns, plan_week
from carepace.operators.skew import salted_lookup_join
from carepace.queries import all_queries
from carepace.queries.defaults import NEXT_WEEK, load_scores, load_universe
from carepace.sources import catalog
from tests.support.compare import assert_same_rows, values
from tests.support.events import capture_event_log
from tests.support.rows import dispatch, make_df, october, score, week


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def make_skewed_df(spark, hot_key) -> DataFrame:
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(90_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize(
    ("how", "hot"),
    [("left", 1), ("left", None), ("inner", 1), ("left_semi", 1), ("left_anti", -1)],
)
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, as_if_large, configure, how, hot
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    skewed_df = make_skewed_df(spark, hot).drop("id")
    lookup_df = (
        spark.range(45_000)
        .groupBy((F.col("id") + 1).cast("int").alias("key"))
        .agg(F.count("*").alias("rows"))
    )
    joined = (
        salted_lookup_join(skewed_df, lookup_df, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_same_rows(joined.drop_columns("task"), skewed_df.join(lookup_df, "key", how))
    assert (
        joined.num_rows >= 60_000
        and joined.to_pandas()["task"].value_counts().max() < 10_000
    )


def test_latest_by_applies_partial_window_limit_before_shuffle(spark):
    plan = get_formatted_plan(
        latest_by(make_skewed_df(spark, 1), ["key"], [F.desc("id")])
    )
    assert "row_number(), 1, Partial" in plan


def test_universe_scans_feeds_once_prunes_payloads_and_shuffles_snapshots_once(
    spark, folders, as_if_large
):
    plan = get_formatted_plan(load_universe(Dataset(spark, folders["sf0.001"])))
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert len(read_schemas) == 3 and not re.search(
        "payload|event_subtype", " ".join(read_schemas)
    )
    assert (
        sum(
            "phone_e164" in columns
            for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
        )
        == 1
    )


def test_outcome_independent_rules_do_not_scan_outcomes(spark, folders):
    assert "event_id" not in get_formatted_plan(
        all_queries()["dq_universe_missing_fields"](spark, folders["sf0.001"])
    )


def test_small_selection_uses_take_ordered_and_pushes_down_campaign_filter(
    spark, folders
):
    dataset = Dataset(spark, folders["sf0.001"])
    plan = get_formatted_plan(
        plan_week(load_scores(dataset), dataset.ledger(), dataset.weeks(), NEXT_WEEK)
    )
    assert "TakeOrderedAndProject" in plan and "EqualTo(campaign_id,CAMPAIGN_A)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "booking_attribution",
        "consent_at_dispatch_audit",
        "dispatch_audit",
        "dq_missing_backfill",
        "pacing_report",
        "plan_campaign",
        "plan_open_campaigns",
        "priority_queue",
        "replacement_counts",
        "weekly_outcome_report",
    ],
)
def test_plans_avoid_single_partitions_cartesian_joins_broadcasts_and_python_udfs(
    spark, folders, tmp_path, as_if_large, name
):
    log = capture_event_log(
        spark,
        tmp_path,
        lambda: all_queries()[name](spark, folders["sf0.001"]).toArrow(),
    )
    for start_event in log.events("SQLExecutionStart"):
        assert not re.search(
            "Cartesian|Broadcast|EvalPython|InPandas",
            start_event["physicalPlanDescription"],
        )
        assert all(
            "partial_" in operator
            for operator in find_single_partition_operators(
                start_event["sparkPlanInfo"]
            )
        )


def find_single_partition_operators(node: dict) -> list[str]:
    """Return the operators that feed a single-partition exchange. A partial aggregate emits one row per partition."""
    direct_inputs = [
        child["simpleString"]
        for child in node["children"]
        if "SinglePartition" in node["simpleString"]
    ]
    return direct_inputs + [
        operator
        for child in node["children"]
        for operator in find_single_partition_operators(child)
    ]


@pytest.mark.parametrize("scores", [1, 1_000], ids=["all scores tie", "spread"])
def test_large_top_n_shuffles_close_to_n_rows(spark, tmp_path, scores):
    candidates_df = spark.range(100_000, 200_000).select(
        F.col("id").cast("string").alias("patient_id"),
        F.lit(2).alias("risk_tier_rank"),
        (F.col("id") % scores).cast("double").alias("weighted_priority_score"),
    )
    selected = []
    log = capture_event_log(
        spark,
        tmp_path,
        lambda: selected.extend(
            values(top_n_in_queue(candidates_df, 6_000), "position", "patient_id")
        ),
    )
    expected_order = sorted(
        range(100_000, 200_000), key=lambda patient_id: -(patient_id % scores)
    )
    assert (
        selected == list(enumerate(map(str, expected_order[:6_000]), 1))
        and log.rows_shuffled() < 9_000
    )


def test_closed_campaign_dispatches_are_not_shuffled_or_written(spark, tmp_path):
    closed_dispatches = [
        dispatch(f"P{i}", "SENT", campaign_id="CLOSED") for i in range(5_000)
    ]
    ledger_df = make_df(
        spark, catalog.LEDGER, [dispatch("P0", "SENT"), *closed_dispatches]
    )
    scores_df = make_df(
        spark, catalog.SCORES, [score(f"P{i}", 9 - i) for i in range(9)]
    )
    weeks_df = make_df(
        spark, catalog.WEEKS, [week(2, 2, 9), week(1, 9_999, 9_999, "CLOSED")]
    )
    log = capture_event_log(
        spark,
        tmp_path,
        lambda: plan_open_campaigns(
            scores_df, ledger_df, weeks_df, october(12).date()
        ).collect(),
    )
    assert log.rows_shuffled() + log.rows_written() < 200
