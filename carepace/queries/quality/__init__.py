"""Data quality gates and their individual rules. Each rule returns the rows that violate it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carepace.operators.pacing import week_totals
from carepace.operators.patients import with_priority
from carepace.plans import gates
from carepace.plans.silver import build_silver
from carepace.quality import bronze, gold, silver
from carepace.queries.defaults import RUN_TIME, load_profiles, load_scores
from carepace.sources import catalog
from carepace.sources.dataset import Dataset
from carepace.sources.warehouse import Warehouse


def bronze_quality_gate(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate the raw feeds, quarantine rows with missing keys, and return one finding per rule."""
    return gates.run_bronze_gate(
        Dataset(spark, sf_dir).working_copy(*catalog.BRONZE), run_time
    ).findings


def silver_quality_gate(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the Silver layer, validate the stored tables, and return one finding per rule."""
    warehouse = Dataset(spark, sf_dir).working_copy(*catalog.BRONZE)
    build_silver(warehouse, run_time)
    return gates.run_silver_gate(warehouse, run_time).findings


def gold_quality_gate(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate the current ledger and return one finding per rule."""
    data = Dataset(spark, sf_dir)
    tables = data.initial_rows(catalog.WEEKS, catalog.LEDGER) | {
        catalog.SCORES.name: load_scores(data, run_time)
    }
    return gates.run_gold_gate(Warehouse.scratch(spark, tables), run_time).findings


def dq_intake_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate intake snapshots by patient, timestamp and source."""
    return bronze.intake_duplicates(Dataset(spark, sf_dir).intake())


def dq_intake_missing_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find intake snapshots missing a batch ID, timestamp or patient ID."""
    return bronze.intake_missing_keys(Dataset(spark, sf_dir).intake())


def dq_consent_without_phone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find intake snapshots with SMS consent but no valid phone number."""
    return bronze.consent_without_phone(Dataset(spark, sf_dir).intake())


def dq_vip_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate VIP arrivals by patient and timestamp."""
    return bronze.vip_duplicates(Dataset(spark, sf_dir).vip_arrivals())


def dq_vip_missing_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find VIP arrivals missing a batch ID, timestamp or patient ID."""
    return bronze.vip_missing_keys(Dataset(spark, sf_dir).vip_arrivals())


def dq_outcome_missing_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find raw events missing an event ID, timestamp, patient ID or event type."""
    return bronze.outcome_missing_keys(Dataset(spark, sf_dir).raw_outcomes())


def dq_outcomes_not_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the Silver rule to find raw events that curation must drop or whose type it must normalize."""
    return silver.outcomes_not_normalized(Dataset(spark, sf_dir).raw_outcomes())


def dq_outcome_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the Silver rule to find duplicate event IDs in the raw feed."""
    return silver.outcome_duplicates(Dataset(spark, sf_dir).raw_outcomes())


def dq_universe_missing_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find patients missing a tier or contact permissions."""
    return silver.universe_missing_fields(load_profiles(Dataset(spark, sf_dir)))


def dq_score_missing_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find scored patients missing a tier, tier rank or score."""
    return silver.score_missing_fields(
        with_priority(load_profiles(Dataset(spark, sf_dir)))
    )


def dq_dispatch_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find patients with more than one ledger row in a campaign week."""
    return gold.dispatch_duplicates(Dataset(spark, sf_dir).ledger())


def dq_dispatch_id_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate dispatch IDs in the ledger, with their row and distinct patient counts."""
    return gold.find_duplicate_dispatch_ids(Dataset(spark, sf_dir).ledger())


def dq_dispatch_missing_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ledger rows missing a campaign ID, week number, patient ID or dispatch ID."""
    return gold.dispatch_missing_keys(Dataset(spark, sf_dir).ledger())


def dq_dispatch_bad_tier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find planned or sent rows whose tier is not eligible for contact."""
    return gold.dispatch_invalid_tier(Dataset(spark, sf_dir).ledger())


def dq_weekly_cap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find weeks that exceed their weekly cap."""
    data = Dataset(spark, sf_dir)
    return gold.find_weekly_cap_violations(week_totals(data.weeks(), data.ledger()))


def dq_cumulative_cap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find weeks that end with the campaign over its cumulative cap."""
    data = Dataset(spark, sf_dir)
    return gold.find_cumulative_cap_violations(week_totals(data.weeks(), data.ledger()))


def dq_sent_ineligible(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sent rows whose patient is currently ineligible."""
    data = Dataset(spark, sf_dir)
    return gold.find_ineligible_sends(data.ledger(), load_scores(data))


def dq_missing_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find suppressed rows that were not backfilled although their week has remaining capacity."""
    data = Dataset(spark, sf_dir)
    return gold.find_missing_backfills(
        data.ledger(), week_totals(data.weeks(), data.ledger())
    )
