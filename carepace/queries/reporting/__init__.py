"""Reporting and audit queries for dispatches and their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepace.operators import outcomes
from carepace.operators.relational import upsert
from carepace.queries.defaults import load_profiles, load_scores
from carepace.reports import activity, audit, estimates, performance, protected
from carepace.session import materialize
from carepace.sources.dataset import Dataset


def daily_outcome_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sends, replies, opt-outs and appointment events per campaign and day, with rates per send."""
    return activity.daily_outcome_report(_load_curated_events(Dataset(spark, sf_dir)))


def weekly_outcome_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return event counts and rates per send for each week of each campaign's calendar."""
    data = Dataset(spark, sf_dir)
    return activity.weekly_outcome_report(_load_curated_events(data), data.weeks())


def deliverability_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the failure rate from vendor status codes by campaign, day and phone number validity."""
    data = Dataset(spark, sf_dir)
    return activity.deliverability_report(
        outcomes.curate_outcomes(data.raw_outcomes()), load_profiles(data)
    )


def campaign_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each campaign against its target: patients reached, displaced, booked and opted out."""
    data = Dataset(spark, sf_dir)
    return performance.campaign_scorecard(
        data.weeks(), data.ledger(), _load_curated_events(data)
    )


def booking_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each booking to the latest preceding message sent to the patient."""
    data = Dataset(spark, sf_dir)
    return performance.booking_attribution(data.ledger(), _load_curated_events(data))


def conversion_by_priority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute booking rates by patient tier and score band at selection time."""
    data = Dataset(spark, sf_dir)
    return performance.conversion_by_priority(data.ledger(), _load_curated_events(data))


def appointment_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current state of each appointment after its bookings, reschedules and cancellations."""
    return performance.appointment_current_state(
        _load_appointment_facts(Dataset(spark, sf_dir))
    )


def dispatch_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cumulative capacity used, remaining capacity and selection basis for each ledger row."""
    data = Dataset(spark, sf_dir)
    return audit.dispatch_audit(data.ledger(), data.weeks())


def replacement_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the reserved rows ranked after each suppressed dispatch in its week."""
    return audit.replacement_counts(Dataset(spark, sf_dir).ledger())


def replacement_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each suppressed dispatch with the next reserved row in its week."""
    return audit.replacement_pairs(Dataset(spark, sf_dir).ledger())


def consent_at_dispatch_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sent messages that violated consent or contact rules as of dispatch time."""
    data = Dataset(spark, sf_dir)
    return audit.consent_at_dispatch_audit(
        data.ledger(), data.intake(), _load_curated_events(data)
    )


def reconcile_sends_with_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find mismatches in per-patient send counts between the ledger and vendor events."""
    data = Dataset(spark, sf_dir)
    return audit.reconcile_sends_with_events(data.ledger(), _load_curated_events(data))


def approx_patient_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct patients texted per campaign and week, per campaign, per week and overall."""
    return estimates.estimate_patient_reach(
        _load_curated_events(Dataset(spark, sf_dir))
    )


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate score quintile cutoffs for the eligible patients in each tier."""
    return estimates.estimate_score_quantiles(load_scores(Dataset(spark, sf_dir)))


def approx_outcome_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 ingestion lag for each event type."""
    return estimates.estimate_outcome_lag(_load_curated_events(Dataset(spark, sf_dir)))


def protected_reporting_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize dispatch and appointment facts with the session secret, omitting clinical fields and exact times."""
    data = Dataset(spark, sf_dir)
    return protected.reporting_extract(
        data.ledger(),
        _load_appointment_facts(data),
        protected.get_pseudonym_secret(spark),
    )


def protected_reporting_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count patients per campaign, week and status, omitting identifiers and masking small counts."""
    data = Dataset(spark, sf_dir)
    return protected.reporting_summary(data.ledger(), _load_appointment_facts(data))


def _load_curated_events(data: Dataset) -> DataFrame:
    return outcomes.curate_events(data.raw_outcomes())


def _load_appointment_facts(data: Dataset) -> DataFrame:
    events = materialize(
        outcomes.appointment_events(outcomes.curate_outcomes(data.raw_outcomes()))
    )
    return upsert(data.appointments(), events, ["outcome_id"])
