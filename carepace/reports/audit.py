"""Ledger audits: selection basis, consent at dispatch time and reconciliation with vendor events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.config import Event, Status, Tier
from carepace.functions.contact import is_false, is_true, is_valid_phone
from carepace.functions.dispatch import has_status, is_reserved
from carepace.functions.text import all_present
from carepace.operators.asof import as_of_join
from carepace.operators.pacing import week_totals
from carepace.operators.patients import INTAKE_FIELDS, clean_intake
from carepace.operators.ranking import running_total
from carepace.operators.skew import salted_lookup_join
from carepace.sources.catalog import DISPATCH_KEY, PAIR_KEY, WEEK_KEY

RANK_KEY = [*WEEK_KEY, "selected_rank"]


def dispatch_audit(ledger: DataFrame, weeks: DataFrame) -> DataFrame:
    """For each row in a calendar week, return capacity used up to its rank, remaining capacity and selection basis.

    Rows with tied ranks share a running total, and null ranks sort last.
    """
    rank_totals = running_total(
        _count_reserved_per_rank(ledger),
        WEEK_KEY,
        F.col("selected_rank"),
        F.col("reserved"),
        "used",
    )
    rank_capacity = salted_lookup_join(
        rank_totals, week_totals(weeks, ledger), WEEK_KEY, "inner", skewed_like=ledger
    )
    total_used = (
        F.col("cumulative_reserved") - F.col("reserved_or_sent") + F.col("used")
    )
    remaining = F.least(
        F.col("weekly_target_count") - F.col("used"),
        F.col("cumulative_target_count") - total_used,
    )
    rank_metrics = rank_capacity.select(
        *RANK_KEY,
        total_used.alias("cumulative_capacity_used"),
        remaining.alias("remaining_capacity_after_selection"),
        (F.col("selected_rank") > F.col("weekly_target_count"))
        .eqNullSafe(True)
        .alias("is_backfill_candidate"),
    )
    selection_basis = (
        F.when(F.col("risk_tier") == Tier.VIP, "VIP_PRIORITY")
        .when(F.col("is_backfill_candidate"), "BACKFILL")
        .otherwise("RANKED")
    )
    return salted_lookup_join(
        ledger, rank_metrics, RANK_KEY, "inner", match_nulls=True
    ).select(
        "dispatch_id",
        *WEEK_KEY,
        "patient_id",
        "selected_rank",
        "send_status",
        "cumulative_capacity_used",
        "remaining_capacity_after_selection",
        "is_backfill_candidate",
        selection_basis.alias("selection_basis"),
    )


def replacement_counts(ledger: DataFrame) -> DataFrame:
    """Count the reserved rows ranked after each suppressed dispatch in its week.

    Uses a running total in descending rank order to avoid a pairwise self-join within each week.
    """
    ranked = ledger.where(
        has_status(Status.SUPPRESSED, *Status.RESERVED) & F.isnotnull("selected_rank")
    )
    reverse_rank = F.bitwise_not("selected_rank")
    rank_totals = running_total(
        _count_reserved_per_rank(ranked),
        WEEK_KEY,
        reverse_rank,
        F.col("reserved"),
        "onward",
    )
    counts = rank_totals.where("has_vacancy").select(
        *RANK_KEY, (F.col("onward") - F.col("reserved")).alias("after")
    )
    joined = salted_lookup_join(
        _get_suppressed_dispatches(ledger), counts, RANK_KEY, skewed_like=ledger
    )
    return joined.select(
        *DISPATCH_KEY, "selected_rank", F.zeroifnull("after").alias("replacement_count")
    )


def replacement_pairs(ledger: DataFrame) -> DataFrame:
    """Pair each suppressed dispatch with the next reserved row by rank in its week, if any.

    The matched row is not necessarily a backfill. Use ``replacement_counts`` to count all later reserved rows.
    """
    join_key = F.concat("week_num", F.lit(":"), "campaign_id").alias("week")
    reverse_rank = F.bitwise_not("selected_rank")
    vacancies = _get_suppressed_dispatches(ledger).select(
        "*", join_key, reverse_rank.alias("vacant_at")
    )
    reserved = ledger.where(is_reserved()).select(
        join_key,
        F.try_add(reverse_rank, F.lit(1)).alias("available_from"),
        F.col("patient_id").alias("replacement_patient_id"),
        F.col("selected_rank").alias("replacement_rank"),
    )
    pairs = as_of_join(vacancies, reserved, "week", "vacant_at", "available_from")
    return pairs.drop("week", "vacant_at", "available_from")


def consent_at_dispatch_audit(
    ledger: DataFrame, intake: DataFrame, events: DataFrame
) -> DataFrame:
    """Find messages sent to patients who had opted out or were not contactable as of dispatch time."""
    messages = ledger.where(has_status(Status.SENT) & F.isnotnull("patient_id"))
    messages = messages.select(
        "dispatch_id", "campaign_id", "patient_id", "dispatch_ts"
    )
    snapshot_cols = INTAKE_FIELDS[: INTAKE_FIELDS.index("phone_e164") + 1]
    latest_load_first = (-F.unix_micros("_ingested_at")).alias("load_order")
    snapshots = clean_intake(intake).select(
        "patient_id", "intake_ts", latest_load_first, *snapshot_cols
    )
    messages_with_intake = as_of_join(
        messages, snapshots, "patient_id", "dispatch_ts", "intake_ts"
    )

    opt_outs = events.where(F.col("event_type") == Event.OPT_OUT)
    first_opt_outs = opt_outs.groupBy("patient_id").agg(
        F.min("event_ts").alias("opted_out_ts")
    )
    enriched = salted_lookup_join(
        messages_with_intake, first_opt_outs, ["patient_id"], skewed_like=messages
    )
    finding = (
        F.when(F.col("opted_out_ts") <= F.col("dispatch_ts"), "OPTED_OUT")
        .when(F.isnull("intake_ts"), "NO_INTAKE")
        .when(~is_false("do_not_contact"), "DO_NOT_CONTACT")
        .when(~is_true("consent_sms"), "NO_CONSENT")
        .when(~is_valid_phone(), "INVALID_PHONE")
    )
    return enriched.select(*messages.columns, finding.alias("finding")).where(
        F.isnotnull("finding")
    )


def reconcile_sends_with_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Find campaign-patient pairs whose send counts differ between the ledger and vendor events."""
    ledger_sends = ledger.where(has_status(Status.SENT)).select(
        *PAIR_KEY, "send_status"
    )
    vendor_sends = events.where(F.col("event_type") == Event.SENT).select(
        *PAIR_KEY, "event_type"
    )
    counts = (
        ledger_sends.unionByName(vendor_sends, allowMissingColumns=True)
        .where(all_present(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("send_status").alias("ledger_sent"),
            F.count("event_type").alias("event_sent"),
        )
    )
    mismatch = (
        F.when(F.col("event_sent") == 0, "NO_EVENT")
        .when(F.col("ledger_sent") == 0, "NOT_IN_LEDGER")
        .otherwise("COUNT_DIFFERS")
    )
    return counts.where(F.col("ledger_sent") != F.col("event_sent")).withColumn(
        "mismatch", mismatch
    )


def _get_suppressed_dispatches(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where(has_status(Status.SUPPRESSED))
        .select(*DISPATCH_KEY, "selected_rank")
        .distinct()
    )


def _count_reserved_per_rank(ledger: DataFrame) -> DataFrame:
    by_rank = ledger.where(all_present(*WEEK_KEY)).groupBy(*RANK_KEY)
    return by_rank.agg(
        F.count_if(is_reserved()).alias("reserved"),
        F.bool_or(has_status(Status.SUPPRESSED)).alias("has_vacancy"),
    )
