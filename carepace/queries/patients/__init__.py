"""Silver layer queries: curated events, the patient universe and priority scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.config import utc_day
from carepace.operators import outcomes, patients, periods
from carepace.plans import silver
from carepace.queries.defaults import (
    LAST_RUN_TIME,
    LAUNCH_TIME,
    RUN_TIME,
    load_scores,
    load_universe,
)
from carepace.reports import population
from carepace.sources import catalog
from carepace.sources.catalog import TableSpec
from carepace.sources.dataset import Dataset
from carepace.sources.warehouse import Warehouse


def clean_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all valid event records, normalized but not yet deduplicated."""
    return outcomes.clean_outcomes(Dataset(spark, sf_dir).raw_outcomes())


def curate_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the most recently ingested valid version of each event."""
    return _write_and_read_back(
        catalog.OUTCOMES,
        outcomes.curate_outcomes(Dataset(spark, sf_dir).raw_outcomes()),
    )


def appointment_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return curated bookings, reschedules and cancellations as they would be merged into the appointment facts."""
    return outcomes.appointment_events(
        outcomes.curate_outcomes(Dataset(spark, sf_dir).raw_outcomes())
    )


def outcome_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each patient with events has ever opted out or booked."""
    return outcomes.outcome_flags(
        outcomes.curate_events(Dataset(spark, sf_dir).raw_outcomes())
    )


def latest_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest intake snapshot for each patient."""
    return patients.get_latest_intake(Dataset(spark, sf_dir).intake())


def latest_vip_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest priority arrival for each patient."""
    return patients.get_latest_vip(Dataset(spark, sf_dir).vip_arrivals())


def union_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union each patient's latest intake and arrival records without reconciling them."""
    dataset = Dataset(spark, sf_dir)
    return patients.union_feeds(dataset.intake(), dataset.vip_arrivals())


def patient_universe(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write and return one current row per patient, including contact eligibility."""
    return _write_and_read_back(
        catalog.UNIVERSE, load_universe(Dataset(spark, sf_dir), run_time)
    )


def patient_priority_scores(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write and return every patient's tier rank and weighted score."""
    return _write_and_read_back(
        catalog.SCORES, load_scores(Dataset(spark, sf_dir), run_time)
    )


def silver_build(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the three Silver tables and return each patient's status, score and event count."""
    warehouse = Dataset(spark, sf_dir).working_copy(*catalog.BRONZE)
    silver.build_silver(warehouse, run_time)
    return population.patient_overview(
        *(warehouse[spec].read() for spec in catalog.SILVER)
    )


def eligibility_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the eligible patients and those excluded for each reason."""
    return population.eligibility_funnel(load_universe(Dataset(spark, sf_dir)))


def eligibility_changes(
    spark: SparkSession, sf_dir: str, since: datetime = LAUNCH_TIME
) -> DataFrame:
    """Return patients who entered, left or changed tier within the eligible pool after ``since`` (default: launch)."""
    return population.eligibility_changes(Dataset(spark, sf_dir).feeds(), since)


def patient_state_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each patient's full tier and eligibility history as validity periods (SCD Type 2) for auditing."""
    return periods.build_state_history(Dataset(spark, sf_dir).feeds())


def reconcile_late_outcomes(
    spark: SparkSession,
    sf_dir: str,
    last_run: datetime = LAST_RUN_TIME,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Curate events as of the last run, merge later loads, and return both curated and rejected late events."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.working_copy()
    feeds = dataset.feeds()
    warehouse[catalog.OUTCOMES].replace(
        outcomes.curate_outcomes(feeds.loaded_by(last_run).outcomes)
    )
    silver.reconcile_late_outcomes(
        warehouse, feeds.loaded_after(last_run).outcomes, run_time
    )
    reconciled = warehouse[catalog.OUTCOMES].read().withColumn("too_late", F.lit(False))
    return reconciled.unionByName(
        warehouse[catalog.LATE_OUTCOMES].read().withColumn("too_late", F.lit(True))
    )


def refresh_universe_incrementally(
    spark: SparkSession,
    sf_dir: str,
    last_run: datetime = LAST_RUN_TIME,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the universe as of the last run, refresh it incrementally from later loads, and flag new patients."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.working_copy()
    feeds = dataset.feeds()
    silver.start_refreshing(warehouse, feeds.loaded_by(last_run), utc_day(last_run))
    existing_patients = (
        warehouse[catalog.UNIVERSE]
        .read()
        .select("patient_id", F.lit(False).alias("is_new"))
    )
    silver.refresh_universe(warehouse, feeds.loaded_after(last_run), utc_day(run_time))
    return (
        warehouse[catalog.UNIVERSE]
        .read()
        .join(existing_patients, "patient_id", "left")
        .fillna({"is_new": True})
    )


def _write_and_read_back(spec: TableSpec, rows: DataFrame) -> DataFrame:
    table = Warehouse.scratch(rows.sparkSession)[spec]
    table.replace(rows)
    return table.read()
