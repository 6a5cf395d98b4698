"""Gold layer queries: campaign calendar, capacity and patient selection."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.config import CampaignRun, Event, utc_day
from carepace.operators import outcomes, pacing, patients, selection
from carepace.operators.relational import upsert
from carepace.plans import gold
from carepace.queries.defaults import (
    CAMPAIGN_ID,
    HIGH_TIER_MIN_SHARE,
    LAUNCH_TIME,
    NEXT_RUN_TIME,
    NEXT_WEEK,
    RUN_TIME,
    THIS_WEEK,
    load_scores,
    load_universe,
)
from carepace.reports import decisions
from carepace.session import materialize
from carepace.sources import catalog
from carepace.sources.catalog import WEEK_KEY
from carepace.sources.dataset import Dataset


def campaign_calendar(
    spark: SparkSession,
    sf_dir: str,
    campaign_id: str = CAMPAIGN_ID,
    launch: datetime = LAUNCH_TIME,
) -> DataFrame:
    """Build a five-week calendar sized to reach all currently eligible patients, split evenly across the weeks."""
    eligible = load_universe(Dataset(spark, sf_dir)).where("is_eligible")
    target = eligible.agg(
        F.lit(campaign_id).alias("campaign_id"), F.count("*").alias("target_count")
    )
    return pacing.build_even_calendar(target, utc_day(launch))


def upsert_campaign_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the pending calendar updates and return the stored calendar."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.working_copy(catalog.WEEKS)
    gold.merge_calendar(warehouse, dataset.week_updates())
    return warehouse[catalog.WEEKS].read()


def upsert_appointment_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the curated appointment events and return the stored fact table."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.working_copy(catalog.APPOINTMENTS)
    gold.merge_appointments(warehouse, outcomes.curate_outcomes(dataset.raw_outcomes()))
    return warehouse[catalog.APPOINTMENTS].read()


def weekly_reserved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count planned and sent ledger rows per campaign week, including weeks missing from the calendar."""
    return pacing.weekly_reserved(Dataset(spark, sf_dir).ledger())


def pacing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the remaining patient capacity of each campaign week."""
    dataset = Dataset(spark, sf_dir)
    return pacing.pacing_report(dataset.weeks(), dataset.ledger())


def week_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report row counts by status, the running total and the limiting cap for each campaign week."""
    dataset = Dataset(spark, sf_dir)
    return pacing.week_progress(dataset.weeks(), dataset.ledger())


def priority_queue(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rank eligible patients by priority. Scores are ranked at full precision, then rounded to two decimals."""
    queue = selection.rank_queue(load_scores(Dataset(spark, sf_dir), run_time))
    return queue.withColumn(
        "weighted_priority_score", F.round("weighted_priority_score", 2)
    )


def available_patients(
    spark: SparkSession, sf_dir: str, run: CampaignRun = NEXT_WEEK
) -> DataFrame:
    """Return the eligible patients still available for selection by the campaign."""
    dataset = Dataset(spark, sf_dir)
    return selection.available_patients(
        load_scores(dataset, run.run_time, run.policy), dataset.ledger(), run
    )


def dispatch_candidates(
    spark: SparkSession, sf_dir: str, run: CampaignRun = NEXT_WEEK
) -> DataFrame:
    """Write and return the week's candidates: the top available patients within the weekly and cumulative caps."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.working_copy(catalog.WEEKS, catalog.LEDGER)
    return gold.refresh_candidates(
        warehouse, load_scores(dataset, run.run_time, run.policy), run
    )


def explain_selection(
    spark: SparkSession, sf_dir: str, run: CampaignRun = NEXT_WEEK
) -> DataFrame:
    """Explain why each patient is or is not selected for the week, with their queue rank or suppression event."""
    dataset = Dataset(spark, sf_dir)
    events = materialize(
        outcomes.filter_suppression_events(
            outcomes.curate_events(dataset.raw_outcomes())
        )
    )
    universe = patients.patient_universe(
        dataset.feeds(), utc_day(run.run_time), run.policy, events
    )
    return decisions.explain_selection(
        universe, events, dataset.ledger(), dataset.weeks(), run
    )


def select_with_tier_floor(
    spark: SparkSession,
    sf_dir: str,
    run: CampaignRun = THIS_WEEK,
    share: Fraction = HIGH_TIER_MIN_SHARE,
) -> DataFrame:
    """Select the week's patients, reserving a share of the slots for the HIGH tier."""
    dataset = Dataset(spark, sf_dir)
    scored = load_scores(dataset, run.run_time, run.policy)
    return selection.select_with_tier_floor(
        scored, dataset.ledger(), dataset.weeks(), run, share
    )


def plan_campaign(
    spark: SparkSession, sf_dir: str, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Allocate the current queue across all weeks of the campaign's updated calendar, ignoring previous sends."""
    dataset = Dataset(spark, sf_dir)
    return selection.plan_campaign(
        load_scores(dataset),
        upsert(dataset.weeks(), dataset.week_updates(), WEEK_KEY),
        campaign_id,
    )


def plan_open_campaigns(
    spark: SparkSession, sf_dir: str, week_of: datetime = NEXT_RUN_TIME
) -> DataFrame:
    """Select patients for every campaign active in the given week (default: next week)."""
    dataset = Dataset(spark, sf_dir)
    return selection.plan_open_campaigns(
        load_scores(dataset), dataset.ledger(), dataset.weeks(), utc_day(week_of)
    )


def gold_build(
    spark: SparkSession, sf_dir: str, run: CampaignRun = THIS_WEEK
) -> DataFrame:
    """Merge the calendar, plan the week, merge the appointment facts, and return the full stored ledger."""
    dataset = Dataset(spark, sf_dir)
    is_relevant_event = F.col("event_type").isin(*Event.SUPPRESSING, *Event.APPOINTMENT)
    events = materialize(
        outcomes.curate_outcomes(dataset.raw_outcomes()).where(is_relevant_event)
    )
    universe = patients.patient_universe(
        dataset.feeds(), utc_day(run.run_time), run.policy, events
    )
    warehouse = dataset.working_copy(*catalog.GOLD)
    gold.build_gold(
        warehouse,
        patients.with_priority(universe, run.policy),
        events,
        dataset.week_updates(),
        run,
    )
    return warehouse[catalog.LEDGER].read()
