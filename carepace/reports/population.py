"""Reports on the eligible patient population and how it changes over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.config import DEFAULT_POLICY, Policy
from carepace.functions.contact import is_false, is_true
from carepace.functions.dates import instant
from carepace.operators.history import END_OF_TIME, universe_history
from carepace.sources.feeds import Feeds


def eligibility_funnel(universe: DataFrame) -> DataFrame:
    """Return a single row of patient counts: total, eligible, and ineligible by reason.

    Reasons overlap and a null flag matches none of them, so the counts may not sum to the total.
    """
    conditions = {
        "eligible_patients": is_true("is_eligible"),
        "ineligible_no_consent": is_false("consent_sms"),
        "ineligible_dnc": is_true("do_not_contact"),
        "ineligible_bad_phone": is_false("is_valid_phone"),
        "ineligible_opted_out": is_true("has_opted_out"),
        "ineligible_already_scheduled": is_true("already_scheduled"),
    }
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return universe.agg(F.count("*").alias("total_patients"), *count_exprs)


def patient_overview(
    events: DataFrame, universe: DataFrame, scores: DataFrame
) -> DataFrame:
    """Join the three Silver tables to return each patient's eligibility, priority and event count."""
    eligibility = universe.select(
        "patient_id", "snapshot_ts", "risk_tier", "is_eligible"
    )
    priority = scores.select("patient_id", "risk_tier_rank", "weighted_priority_score")
    counts = events.groupBy("patient_id").agg(F.count("*").alias("event_count"))
    return (
        eligibility.join(priority, "patient_id", "left")
        .join(counts, "patient_id", "left")
        .fillna({"event_count": 0})
    )


def eligibility_changes(
    feeds: Feeds, since: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return patients who entered or left the eligible population, or changed tier within it, after ``since``."""
    is_baseline = F.col("as_of") == instant(since)
    snapshots = universe_history(feeds, [since, END_OF_TIME], policy)
    comparison = snapshots.groupBy("patient_id").agg(
        F.bool_or(is_baseline & is_true("is_eligible")).alias("was_in"),
        F.bool_or(~is_baseline & is_true("is_eligible")).alias("is_in"),
        F.max(F.when(is_baseline, F.col("risk_tier"))).alias("earlier_tier"),
        F.max(F.when(~is_baseline, F.col("risk_tier"))).alias("current_tier"),
    )
    was_eligible = F.col("was_in")
    is_eligible = F.col("is_in")
    change_type = (
        F.when(is_eligible & ~was_eligible, "ENTERED")
        .when(was_eligible & ~is_eligible, "LEFT")
        .when(
            is_eligible & (F.col("earlier_tier") != F.col("current_tier")), "RETIERED"
        )
    )
    changes = comparison.select(
        "patient_id", change_type.alias("change_type"), "earlier_tier", "current_tier"
    )
    return changes.where(F.isnotnull("change_type"))
