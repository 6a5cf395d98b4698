"""Build one current row per patient, with eligibility and priority.

Several functions accept ``by``: additional grouping columns, such as a point in time, within which the logic applies.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.config import DEFAULT_POLICY, Policy, Tier
from carepace.functions.contact import is_eligible, is_true, is_valid_phone
from carepace.functions.dates import instant
from carepace.functions.priority import days_since_visit, priority_score, tier_rank
from carepace.functions.text import all_present
from carepace.operators.outcomes import (
    curate_events,
    outcome_flags,
    filter_suppression_events,
)
from carepace.operators.relational import latest_by, newest_first
from carepace.sources import catalog
from carepace.sources.feeds import Feeds

INTAKE_FIELDS = (
    "risk_tier",
    "risk_score_raw",
    "consent_sms",
    "do_not_contact",
    "phone_e164",
    "last_pcp_visit_dt",
    "chronic_condition_count",
    "no_show_count_12m",
    "preferred_language",
)
ARRIVAL_FIELDS = ("risk_tier", "vip_reason")
_SCORE_INPUTS = (
    "risk_score_raw",
    "days_since_pcp_visit",
    "chronic_condition_count",
    "no_show_count_12m",
)


def clean_intake(intake: DataFrame) -> DataFrame:
    """Drop snapshots missing a patient id or timestamp, and uppercase the risk tier.

    NaN scores become null because NaN would sort ahead of every valid score. Rows missing only the batch id are kept:
    dropping one could reinstate consent that it withdraws.
    """
    valid_rows = intake.where(all_present("patient_id", "intake_ts")).select(
        catalog.LATEST_INTAKE.columns
    )
    score = F.nanvl("risk_score_raw", F.lit(None).cast("double"))
    return valid_rows.withColumns(
        {"risk_tier": F.upper("risk_tier"), "risk_score_raw": score}
    )


def clean_arrivals(vip: DataFrame) -> DataFrame:
    """Drop arrivals missing a patient id or timestamp, and uppercase the risk tier."""
    valid_rows = vip.where(all_present("patient_id", "arrival_ts")).select(
        catalog.LATEST_ARRIVALS.columns
    )
    return valid_rows.withColumn("risk_tier", F.upper("risk_tier"))


def newest_intake(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest snapshot row per patient. A late-arriving older snapshot never replaces a newer one."""
    return latest_by(
        cleaned,
        ["patient_id", *by],
        newest_first(["intake_ts", "_ingested_at"], INTAKE_FIELDS),
    )


def newest_arrivals(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest arrival row per patient."""
    return latest_by(
        cleaned,
        ["patient_id", *by],
        newest_first(["arrival_ts", "_ingested_at"], ARRIVAL_FIELDS),
    )


def get_latest_intake(intake: DataFrame) -> DataFrame:
    """Clean the raw intake feed and return the latest snapshot per patient."""
    latest = newest_intake(clean_intake(intake))
    return latest.select(
        "patient_id", F.col("intake_ts").alias("snapshot_ts"), *INTAKE_FIELDS
    )


def get_latest_vip(vip: DataFrame) -> DataFrame:
    """Clean the raw VIP feed and return the latest arrival per patient."""
    latest = newest_arrivals(clean_arrivals(vip))
    return latest.select(
        "patient_id", F.col("arrival_ts").alias("snapshot_ts"), *ARRIVAL_FIELDS
    )


def union_feeds(intake: DataFrame, vip: DataFrame) -> DataFrame:
    """Union the latest rows of both patient feeds, tagged by ``feed``. A patient in both feeds appears twice."""
    snapshots = get_latest_intake(intake).withColumn("feed", F.lit("intake"))
    return snapshots.unionByName(
        get_latest_vip(vip).withColumn("feed", F.lit("vip")), allowMissingColumns=True
    )


def get_latest_snapshot(
    rows: DataFrame, timestamp_col: str = "snapshot_ts"
) -> DataFrame:
    """Return the latest row per patient from any table with multiple rows per patient, such as a score history."""
    tiebreakers = [
        name for name in rows.columns if name not in ("patient_id", timestamp_col)
    ]
    return latest_by(rows, ["patient_id"], newest_first([timestamp_col], tiebreakers))


def resolved_tier() -> Column:
    """Resolve the risk tier: ``VIP`` for a patient with an arrival, unless the intake snapshot is strictly newer."""
    arrival_is_latest = F.col("arrival_ts") >= F.coalesce("intake_ts", "arrival_ts")
    return F.when(arrival_is_latest, Tier.VIP).otherwise(
        F.coalesce("risk_tier", "arrival_tier")
    )


def unify_patients(
    snapshots: DataFrame, arrivals: DataFrame, flags: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each patient's latest snapshot, latest arrival and outcome flags. Patients with only flags are dropped.

    Arrivals and flags are the small inputs and are joined first, so the wide snapshots are shuffled only once.
    """
    join_keys = ["patient_id", *by]
    arrival_info = arrivals.select(
        *join_keys, "arrival_ts", F.col("risk_tier").alias("arrival_tier"), "vip_reason"
    )
    joined = snapshots.join(
        arrival_info.join(flags, join_keys, "full"), join_keys, "full"
    )
    return joined.where(
        F.isnotnull("intake_ts") | F.isnotnull("arrival_ts")
    ).withColumns(
        {
            "snapshot_ts": F.greatest("intake_ts", "arrival_ts"),
            "risk_tier": resolved_tier(),
            "is_vip_arrival": F.isnotnull("arrival_ts"),
            "is_valid_phone": is_valid_phone(),
            "has_opted_out": is_true("has_opted_out"),
            "already_scheduled": is_true("already_scheduled"),
        }
    )


def assemble_universe(
    intake: DataFrame,
    arrivals: DataFrame,
    events: DataFrame,
    run_date: Column,
    policy: Policy,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the universe from curated events and cleaned snapshots and arrivals, which need not be deduplicated."""
    flags = outcome_flags(filter_suppression_events(events), by)
    patients = unify_patients(
        newest_intake(intake, by), newest_arrivals(arrivals, by), flags, by
    )
    derived_cols = {
        "days_since_pcp_visit": days_since_visit(run_date),
        "is_eligible": is_eligible(policy),
    }
    return patients.withColumns(derived_cols).select(*by, *catalog.UNIVERSE.columns)


def patient_universe(
    feeds: Feeds,
    run_date: date,
    policy: Policy = DEFAULT_POLICY,
    events: DataFrame | None = None,
) -> DataFrame:
    """Return one row per patient in the intake or arrivals feed, with contact eligibility.

    Contact and clinical fields come only from intake, so consent is never assumed for a patient who appears only in
    arrivals. Pass ``events`` if the outcomes have already been curated.
    """
    events = curate_events(feeds.outcomes) if events is None else events
    return assemble_universe(
        clean_intake(feeds.intake),
        clean_arrivals(feeds.vip),
        events,
        F.lit(run_date),
        policy,
    )


def build_patient_profiles(feeds: Feeds, run_date: date) -> DataFrame:
    """Build the universe without its three outcome-dependent columns, which avoids scanning the largest feed."""
    universe = patient_universe(
        feeds, run_date, events=feeds.outcomes.where(F.lit(False))
    )
    return universe.drop("has_opted_out", "already_scheduled", "is_eligible")


def with_priority(universe: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the tier rank and the weighted priority score."""
    priority_cols = {
        "risk_tier_rank": tier_rank(policy),
        "weighted_priority_score": priority_score(policy),
    }
    return universe.withColumns(priority_cols)


def score_patients(
    universe: DataFrame, run_time: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the score table for all patients, eligible or not, including the score inputs for auditing."""
    audit_cols = {name: F.zeroifnull(name) for name in _SCORE_INPUTS} | {
        "scored_ts": instant(run_time)
    }
    return (
        with_priority(universe, policy)
        .withColumns(audit_cols)
        .select(catalog.SCORES.columns)
    )
