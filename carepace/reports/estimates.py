"""Approximate metrics from mergeable sketches, for cases where exact results do not justify a sort or distinct count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.config import Event
from carepace.functions.dates import MICROS_PER_SECOND, micros_between, week_start

# 2**14 HyperLogLog registers give a standard error of 0.8%, and negligible error for small groups.
HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_patient_reach(events: DataFrame) -> DataFrame:
    """Count sends and estimate distinct patients reached per campaign and week, per campaign, per week and overall.

    HyperLogLog sketches are built once per campaign and week, then merged for the coarser aggregation levels.
    """
    sends = events.where(
        (F.col("event_type") == Event.SENT) & F.isnotnull("campaign_id")
    )
    sketches = sends.groupBy(
        "campaign_id", week_start("event_ts").alias("week_start")
    ).agg(
        F.count("*").alias("sends"),
        F.hll_sketch_agg(F.xxhash64("patient_id"), HLL_LOG_REGISTERS).alias("patients"),
    )
    level = F.lit(["CAMPAIGN_WEEK", "CAMPAIGN", "WEEK", "ALL"])[
        F.grouping_id().cast("int")
    ]
    reach = sketches.cube("campaign_id", "week_start").agg(
        level.alias("level"),
        F.sum("sends").alias("sends"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_reached"),
    )
    return reach.select(
        "level", "campaign_id", "week_start", "sends", "patients_reached"
    )


def estimate_score_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Estimate score percentiles for the eligible patients in each tier. Defaults to quintile cutoffs."""
    cutoffs = _estimate_quantiles(
        scored.where("is_eligible"),
        "risk_tier",
        F.col("weighted_priority_score"),
        percentiles,
    )
    return cutoffs.withColumnsRenamed(
        {"rows": "patient_count", "value": "score_cutoff"}
    )


def estimate_outcome_lag(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate ingestion lag percentiles per event type, in whole seconds, to help size the late-data window."""
    lag_seconds = F.floor(
        micros_between("event_ts", "_ingested_at") / MICROS_PER_SECOND
    )
    quantiles = _estimate_quantiles(events, "event_type", lag_seconds, percentiles)
    return quantiles.withColumnsRenamed({"rows": "event_count", "value": "lag_seconds"})


def _estimate_quantiles(
    df: DataFrame, group_col: str, value_col: Column, percentiles: Sequence[int]
) -> DataFrame:
    values = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    summary = df.groupBy(group_col).agg(
        F.count("*").alias("rows"), values.alias("values")
    )
    by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "values"
    )
    quantiles = summary.select(
        group_col, "rows", F.explode(by_percentile).alias("percentile", "value")
    )
    return quantiles.select(group_col, "percentile", "rows", "value")
