"""End-to-end campaign runs, from feed ingestion to the ledger and outbox."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.config import CampaignRun, Safeguards, utc_day
from carepace.functions.dates import instant
from carepace.functions.dispatch import in_campaign, in_week, is_planned
from carepace.operators.pacing import build_default_calendar
from carepace.operators.selection import PATIENT_COLUMNS
from carepace.operators.skew import salted_lookup_join
from carepace.plans import campaign, reporting
from carepace.plans.campaign import Step
from carepace.plans.sending import (
    SendFeedback,
    read_ledger_with_messages,
    read_outbox,
    record_responses,
)
from carepace.queries.defaults import (
    ALL_SAFEGUARDS,
    CAMPAIGN_ID,
    COMING_RUNS,
    FIRST_WEEK,
    THIS_WEEK,
)
from carepace.reports.feeds import table_sizes
from carepace.reports.protected import get_pseudonym_secret
from carepace.session import new_scratch_path
from carepace.sources import catalog
from carepace.sources.dataset import Dataset
from carepace.sources.warehouse import Warehouse

_SELECTION_COLUMNS = (
    *PATIENT_COLUMNS,
    "selected_rank",
    "send_status",
    "suppression_reason",
)


def campaign_run(
    spark: SparkSession,
    sf_dir: str,
    run: CampaignRun = THIS_WEEK,
    location: str | None = None,
) -> DataFrame:
    """Run the campaign in the warehouse at ``location``; return the week's messages, or no rows if a gate halts it."""
    data = Dataset(spark, sf_dir)
    warehouse = _open(data, location or new_scratch_path(spark, "warehouse"))
    released = campaign.run_campaign(
        warehouse, run, data.landed_records(), data.week_updates()
    )
    return campaign.pending_messages(warehouse, run).where(F.lit(released))


def campaign_run_restart(
    spark: SparkSession, sf_dir: str, run: CampaignRun = THIS_WEEK
) -> DataFrame:
    """Simulate failure recovery: interrupt the run twice, complete it, rerun it, and return each table's size.

    Attempts share only persisted state. The resulting sizes match those of a single uninterrupted run.
    """
    data = Dataset(spark, sf_dir)
    location = new_scratch_path(spark, "warehouse")
    for last_step in (Step.BRONZE_LOAD, Step.LEDGER_APPEND, Step.OUTBOX, Step.OUTBOX):
        warehouse = _open(data, location)
        campaign.run_campaign(
            warehouse,
            run,
            data.landed_records(),
            data.week_updates(),
            stop_after=last_step,
        )
    tables = {
        spec.name: warehouse[spec].read()
        for spec in (*catalog.BRONZE, *catalog.SILVER, *catalog.GOLD)
    }
    return table_sizes(tables | {catalog.OUTBOX.name: read_outbox(warehouse)})


def successive_weekly_runs(
    spark: SparkSession,
    sf_dir: str,
    runs: Sequence[CampaignRun] = COMING_RUNS,
    location: str | None = None,
) -> DataFrame:
    """Run several send cycles against one warehouse, incrementally ingesting landed files and vendor responses.

    Each run sees only persisted state and data that arrived by its run time; calendar updates apply from the second
    run on. Returns the campaign's ledger, with the numbers of the runs that added, released and withdrew each row.
    """
    data = Dataset(spark, sf_dir)
    location = location or new_scratch_path(spark, "warehouse")
    feedback = SendFeedback(data.vendor_responses(), data.later_vendor_responses())
    for run in runs:
        warehouse = _open(data, location)
        updates = None if run is runs[0] else data.week_updates()
        campaign.run_campaign(
            warehouse,
            run,
            data.records_landed_by(run.run_time),
            updates,
            feedback=feedback,
        )

    def get_run_number(ts_col: str) -> Column:
        return F.array_position(
            F.array(*(instant(run.run_time) for run in runs)), F.col(ts_col)
        )

    initial_keys = (
        data.ledger()
        .where(in_campaign(run))
        .select("week_num", "patient_id", F.lit(True).alias("is_old"))
    )
    ledger = read_ledger_with_messages(warehouse).where(in_campaign(run))
    return salted_lookup_join(
        ledger, initial_keys.distinct(), ["week_num", "patient_id"], match_nulls=True
    ).select(
        "week_num",
        "dispatch_ts",
        *_SELECTION_COLUMNS,
        F.when(F.isnull("is_old"), get_run_number("dispatch_ts")).alias("added_in_run"),
        get_run_number("released_ts").alias("released_in_run"),
        get_run_number("withdrawn_ts").alias("withdrawn_in_run"),
    )


def safeguarded_campaign_run(
    spark: SparkSession,
    sf_dir: str,
    run: CampaignRun = THIS_WEEK,
    safeguards: Safeguards = ALL_SAFEGUARDS,
    location: str | None = None,
) -> DataFrame:
    """Run the campaign with payload rejection, the late-data window, the eligibility recheck and the HIGH-tier floor.

    Returns the week's ledger rows, with flags for whether each was selected because of the floor and whether it was
    released, plus the patient's curated event count.
    """
    data = Dataset(spark, sf_dir)
    warehouse = _open(data, location or new_scratch_path(spark, "warehouse"))
    released = campaign.run_campaign(
        warehouse, run, data.landed_records(), safeguards=safeguards
    )

    week_rows = warehouse[catalog.LEDGER].read().where(in_week(run))
    floor_flags = (
        warehouse[catalog.FLOOR_CHOICES]
        .read()
        .groupBy("dispatch_id")
        .agg(F.max("by_floor").alias("by_floor"))
    )
    event_counts = warehouse[catalog.OUTCOMES].read().groupBy("patient_id").count()
    return salted_lookup_join(
        salted_lookup_join(week_rows, floor_flags, ["dispatch_id"]),
        event_counts,
        ["patient_id"],
        skewed_like=week_rows,
    ).select(
        *_SELECTION_COLUMNS,
        "by_floor",
        (is_planned() & F.lit(released)).alias("released"),
        F.zeroifnull("count").alias("event_count"),
    )


def publish_campaign_reports(
    spark: SparkSession, sf_dir: str, run: CampaignRun = THIS_WEEK
) -> DataFrame:
    """Run the campaign, record vendor responses and publish the reports; return the union of three of them."""
    data = Dataset(spark, sf_dir)
    warehouse = _open(data, new_scratch_path(spark, "warehouse"))
    campaign.run_campaign(warehouse, run, data.landed_records(), data.week_updates())
    record_responses(warehouse, data.vendor_responses())
    reporting.publish_reports(warehouse, get_pseudonym_secret(spark))

    specs = {
        "DAILY": reporting.DAILY_REPORT,
        "WEEKLY": reporting.WEEKLY_REPORT,
        "SCORECARD": reporting.SCORECARD,
    }
    reports = [
        warehouse[spec].read().withColumn("report", F.lit(name))
        for name, spec in specs.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    key_cols = ["report", "campaign_id", "event_date", "week_num"]
    return combined.select(*key_cols, *combined.drop(*key_cols).columns)


def first_campaign_run(
    spark: SparkSession, sf_dir: str, run: CampaignRun = FIRST_WEEK
) -> DataFrame:
    """Launch the campaign in a new warehouse with the default calendar, and return the first week's ledger."""
    warehouse = Dataset(spark, sf_dir).working_copy(*catalog.BRONZE)
    campaign.launch_campaign(
        warehouse,
        build_default_calendar(spark, run.campaign_id, utc_day(run.run_time)),
        run,
    )
    return warehouse[catalog.LEDGER].read()


def replay_campaign_weeks(
    spark: SparkSession, sf_dir: str, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Replay each week's patient selection on point-in-time data, starting from an empty ledger."""
    warehouse = Dataset(spark, sf_dir).working_copy(*catalog.BRONZE, catalog.WEEKS)
    campaign.replay_campaign(warehouse, campaign_id)
    return (
        warehouse[catalog.LEDGER]
        .read()
        .drop("dispatch_id", "send_status", "suppression_reason")
    )


def _open(data: Dataset, location: str) -> Warehouse:
    return Warehouse(
        data.spark, location, data.initial_rows(*catalog.BRONZE, *catalog.GOLD)
    )
