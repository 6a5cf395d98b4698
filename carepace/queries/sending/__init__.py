"""Send-time queries: eligibility rechecks, backfills, the outbox and vendor responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.config import CampaignRun
from carepace.functions.dispatch import in_week, is_planned
from carepace.operators import delivery
from carepace.operators.selection import PATIENT_COLUMNS
from carepace.operators.vacancies import LedgerDraft
from carepace.plans import campaign, sending
from carepace.queries.defaults import RUN_TIME, THIS_WEEK, load_scores, load_universe
from carepace.sources import catalog
from carepace.sources.dataset import Dataset
from carepace.sources.warehouse import Warehouse


def apply_late_suppressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview each planned row's final status: suppressed if the patient is on the late suppression list, else sent."""
    data = Dataset(spark, sf_dir)
    return delivery.apply_suppressions(
        data.ledger().where(is_planned()), data.late_suppressions()
    ).select(
        "dispatch_id",
        *catalog.DISPATCH_KEY,
        "risk_tier",
        "selected_rank",
        F.col("send_status").alias("final_status"),
        "suppression_reason",
    )


def recheck_suppressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suppress the planned rows of patients who are no longer eligible; return all originally planned rows."""
    data = Dataset(spark, sf_dir)
    draft = sending.recheck_ledger(
        data.working_copy(catalog.LEDGER), load_universe(data), RUN_TIME
    )
    return draft.working.select(catalog.LEDGER.columns)


def backfill_vacancies(
    spark: SparkSession, sf_dir: str, run: CampaignRun = THIS_WEEK
) -> DataFrame:
    """Recheck the ledger and backfill open slots; return the week's rows with backfills flagged."""
    data = Dataset(spark, sf_dir)
    draft = sending.refill_week(
        _copy_ledger_warehouse(data), load_universe(data, run.run_time, run.policy), run
    )
    return _select_week_rows(draft, run, (F.col("added_in") > 0).alias("is_backfill"))


def displace_for_vips(
    spark: SparkSession, sf_dir: str, run: CampaignRun = THIS_WEEK
) -> DataFrame:
    """Admit waiting VIPs, displacing other patients if needed; return the week's rows with new rows flagged."""
    data = Dataset(spark, sf_dir)
    draft = sending.admit_vips(
        _copy_ledger_warehouse(data), load_universe(data, run.run_time, run.policy), run
    )
    return _select_week_rows(draft, run, (F.col("added_in") > 0).alias("is_new"))


def backfill_until_full(
    spark: SparkSession, sf_dir: str, run: CampaignRun = THIS_WEEK
) -> DataFrame:
    """Send and backfill until the week is at capacity; return its rows, each with the backfill round that added it."""
    data = Dataset(spark, sf_dir)
    scored = load_scores(data, run.run_time, run.policy)
    draft = sending.backfill_week_until_full(
        _copy_ledger_warehouse(data), scored, data.late_suppressions(), run
    )
    return _select_week_rows(draft, run, F.col("added_in").alias("round_added"))


def send_cycle(
    spark: SparkSession, sf_dir: str, run: CampaignRun = THIS_WEEK
) -> DataFrame:
    """Run the five-stage send cycle; return the week's rows, each with the stage that added it."""
    data = Dataset(spark, sf_dir)
    universe = load_universe(data, run.run_time, run.policy)
    draft = sending.run_send_cycle(
        _copy_ledger_warehouse(data), universe, data.vendor_responses(), run
    )
    return _select_week_rows(draft, run, F.col("added_in").alias("added_in_stage"))


def gated_outbox(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Release this week's messages for every campaign that passes the blocking quality rules; return the outbox."""
    warehouse = _copy_ledger_warehouse(Dataset(spark, sf_dir))
    sending.release_due_messages(warehouse, run_time)
    return sending.read_outbox(warehouse).drop("released_ts")


def recheck_released_messages(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Release due messages, then recheck them against landed files, vendor responses and the suppression list.

    Returns every message with its state: withdrawn, live, sent or failed. ``is_new`` flags second-release messages.
    """
    data = Dataset(spark, sf_dir)
    warehouse = data.working_copy(*catalog.BRONZE, catalog.WEEKS, catalog.LEDGER)
    sending.release_due_messages(warehouse, run_time)
    first_release = sending.read_outbox(warehouse).select(
        *catalog.DISPATCH_KEY, F.lit(True).alias("is_old")
    )

    feedback = sending.SendFeedback(
        data.vendor_responses(), suppressions=data.late_suppressions()
    )
    campaign.recheck_campaigns(warehouse, run_time, feedback, data.landed_records())
    messages = sending.read_ledger_with_messages(warehouse).where(
        F.isnotnull("released_ts")
    )
    return messages.join(first_release, catalog.DISPATCH_KEY, "left").select(
        "dispatch_id",
        *catalog.DISPATCH_KEY,
        "selected_rank",
        "message_state",
        F.when(F.isnotnull("withdrawn_ts"), F.col("suppression_reason")).alias(
            "suppression_reason"
        ),
        F.isnull("is_old").alias("is_new"),
    )


def classify_send_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each message that has a vendor response as sent or failed, with attempt count and acceptance time."""
    data = Dataset(spark, sf_dir)
    return delivery.classify_send_results(data.ledger(), data.vendor_responses())


def merge_send_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge vendor responses into the ledger and return the full stored table."""
    data = Dataset(spark, sf_dir)
    warehouse = data.working_copy(catalog.LEDGER)
    sending.record_responses(warehouse, data.vendor_responses())
    return warehouse[catalog.LEDGER].read()


def _copy_ledger_warehouse(data: Dataset) -> Warehouse:
    return data.working_copy(catalog.WEEKS, catalog.LEDGER)


def _select_week_rows(
    draft: LedgerDraft, run: CampaignRun, origin_col: Column
) -> DataFrame:
    week_rows = draft.rows.where(in_week(run))
    return week_rows.select(
        *PATIENT_COLUMNS,
        "selected_rank",
        "send_status",
        "suppression_reason",
        origin_col,
    )
