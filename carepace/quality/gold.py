"""Data quality rules for the ledger, run just before sending. ``totals`` is the output of ``pacing.week_totals``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.config import DEFAULT_POLICY, Policy, Status
from carepace.functions.dispatch import has_status, is_one_of, is_reserved
from carepace.functions.text import any_missing
from carepace.operators.patients import get_latest_snapshot
from carepace.operators.skew import salted_lookup_join
from carepace.quality.checks import Check, RowRule, Severity, UniqueRule
from carepace.sources.catalog import DISPATCH_KEY, WEEK_KEY

# Patients with more than one row in a campaign week, regardless of status.
dispatch_duplicates = UniqueRule(tuple(DISPATCH_KEY))

dispatch_missing_keys = RowRule(
    lambda: any_missing(*DISPATCH_KEY, "dispatch_id"), (*DISPATCH_KEY, "dispatch_id")
)


def build_invalid_tier_rule(policy: Policy) -> RowRule:
    """Build a rule that flags planned or sent rows whose stored tier does not exactly match a policy tier."""
    output_columns = (*DISPATCH_KEY, "risk_tier", "send_status")
    return RowRule(
        lambda: is_reserved() & ~is_one_of("risk_tier", *policy.tiers), output_columns
    )


dispatch_invalid_tier = build_invalid_tier_rule(DEFAULT_POLICY)


def find_duplicate_dispatch_ids(ledger: DataFrame) -> DataFrame:
    """Find dispatch IDs shared by multiple rows, all of which a single vendor response would update.

    Audit only; not part of the quality gate.
    """
    grouped_by_id = ledger.where(F.isnotnull("dispatch_id")).groupBy("dispatch_id")
    counts = grouped_by_id.agg(
        F.count("*").alias("dup_count"),
        F.count_distinct("patient_id").alias("patient_count"),
    )
    return counts.where(F.col("dup_count") > 1)


def find_weekly_cap_violations(totals: DataFrame) -> DataFrame:
    """Find weeks whose planned and sent rows exceed the weekly cap."""
    over_cap = totals.where((F.col("ledger_rows") > 0) & (F.col("weekly_room") < 0))
    return over_cap.select(*WEEK_KEY, "reserved_or_sent", "weekly_target_count")


def find_cumulative_cap_violations(totals: DataFrame) -> DataFrame:
    """Find weeks that end with the campaign's running total above the cumulative target."""
    reserved = F.col("cumulative_reserved")
    over_cap = totals.where(reserved > F.col("cumulative_target_count"))
    return over_cap.select(
        *WEEK_KEY,
        reserved.alias("cumulative_reserved_count"),
        "cumulative_target_count",
    )


def find_ineligible_sends(ledger: DataFrame, scored: DataFrame) -> DataFrame:
    """Find sent rows for patients not eligible in their latest score, including those who booked after the text."""
    latest_scores = get_latest_snapshot(
        scored.select("patient_id", "scored_ts", "is_eligible"), "scored_ts"
    )
    sent = ledger.where(has_status(Status.SENT)).select(*DISPATCH_KEY, "send_status")
    return salted_lookup_join(
        sent, latest_scores.where("is_eligible"), ["patient_id"], "left_anti"
    )


def find_missing_backfills(ledger: DataFrame, totals: DataFrame) -> DataFrame:
    """Find suppressed rows with no reserved row ranked after them, in weeks with remaining capacity.

    Comparing against the week's last reserved rank avoids counting replacements for each row.
    """
    weeks_with_capacity = totals.where(F.col("weekly_room") > 0).select(
        *WEEK_KEY, "weekly_room", "last_reserved_rank"
    )
    suppressed = salted_lookup_join(
        ledger.where(has_status(Status.SUPPRESSED)),
        weeks_with_capacity,
        WEEK_KEY,
        "inner",
    )
    is_replaced = (F.col("last_reserved_rank") > F.col("selected_rank")).eqNullSafe(
        True
    )
    missing_backfills = suppressed.where(~is_replaced).select(
        *DISPATCH_KEY,
        "selected_rank",
        F.lit(0).cast("long").alias("replacement_count"),
        F.col("weekly_room").alias("remaining_capacity"),
    )
    return missing_backfills.distinct()


def halting_checks(
    ledger: DataFrame, totals: DataFrame, policy: Policy = DEFAULT_POLICY
) -> list[Check]:
    """Return the checks that block a campaign from sending when they fail."""
    return [
        Check("dq_dispatch_duplicates", Severity.HALT, ledger, dispatch_duplicates),
        Check("dq_weekly_cap", Severity.HALT, find_weekly_cap_violations(totals)),
        Check(
            "dq_cumulative_cap", Severity.HALT, find_cumulative_cap_violations(totals)
        ),
        Check("dq_dispatch_missing_keys", Severity.HALT, ledger, dispatch_missing_keys),
        Check(
            "dq_dispatch_bad_tier",
            Severity.HALT,
            ledger,
            build_invalid_tier_rule(policy),
        ),
    ]


def gold_checks(
    ledger: DataFrame,
    totals: DataFrame,
    scored: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> list[Check]:
    """Return all ledger checks.

    The last two only warn, since a healthy campaign fails them when patients book or the eligible pool is exhausted.
    """
    return [
        *halting_checks(ledger, totals, policy),
        Check(
            "dq_sent_ineligible", Severity.WARN, find_ineligible_sends(ledger, scored)
        ),
        Check(
            "dq_missing_backfill", Severity.WARN, find_missing_backfills(ledger, totals)
        ),
    ]
