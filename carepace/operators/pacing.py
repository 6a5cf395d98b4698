"""Campaign calendars and ledger usage against their weekly and cumulative caps.

The ledger is always pre-aggregated to one row per campaign week, so large campaigns do not skew the downstream joins
and windows.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from carepace.config import CampaignRun, Status
from carepace.functions.dispatch import has_status, in_campaign, in_week, is_reserved
from carepace.functions.text import all_present
from carepace.operators.relational import find_duplicate_keys
from carepace.sources.catalog import WEEK_KEY

# The standard pilot: 1,000 patients over five weeks.
DEFAULT_TARGET = 1_000
DEFAULT_WEEK_COUNT = 5

STATUS_COUNTS = {
    "planned_sends": Status.PLANNED,
    "sent_count": Status.SENT,
    "failed_count": Status.FAILED,
    "suppressed_count": Status.SUPPRESSED,
    "displaced_count": Status.DISPLACED,
}


def build_even_calendar(
    targets: DataFrame, start_date: date, week_count: int = DEFAULT_WEEK_COUNT
) -> DataFrame:
    """Build a calendar with evenly distributed weekly targets that sum to each campaign's ``target_count``."""
    weeks = targets.withColumn(
        "week_num", F.explode(F.sequence(F.lit(1), F.lit(week_count).cast("long")))
    )
    week_start = F.date_add(
        F.lit(start_date), (7 * (F.col("week_num") - 1)).cast("int")
    )
    cumulative_target = F.expr(f"target_count * week_num div {week_count:d}")
    previous_cumulative_target = F.expr(
        f"target_count * (week_num - 1) div {week_count:d}"
    )
    return weeks.select(
        *WEEK_KEY,
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        (F.col("week_num") / week_count).alias("cumulative_target_pct"),
        cumulative_target.alias("cumulative_target_count"),
        (cumulative_target - previous_cumulative_target).alias("weekly_target_count"),
    )


def build_default_calendar(
    spark: SparkSession,
    campaign_id: str,
    start_date: date,
    target: int = DEFAULT_TARGET,
    week_count: int = DEFAULT_WEEK_COUNT,
) -> DataFrame:
    """Build the calendar for a single new campaign with a fixed target."""
    targets = spark.range(1, numPartitions=1).select(
        F.lit(campaign_id).alias("campaign_id"),
        F.lit(target).cast("long").alias("target_count"),
    )
    return build_even_calendar(targets, start_date, week_count)


def require_distinct_weeks(weeks: DataFrame) -> None:
    """Raise ``ValueError`` if a campaign week is duplicated, since the intended row would be ambiguous."""
    duplicate = find_duplicate_keys(weeks, WEEK_KEY).first()
    if duplicate:
        raise ValueError(
            f"week {duplicate.week_num} of {duplicate.campaign_id} is given {duplicate.dup_count} times"
        )


def weeks_containing(weeks: DataFrame, day: date) -> DataFrame:
    """Return the calendar weeks whose date range includes ``day``."""
    return weeks.where(
        F.lit(day).between(F.col("week_start_date"), F.col("week_end_date"))
    )


def campaign_schedule(weeks: DataFrame, campaign_id: str) -> list[Row]:
    """Collect one campaign's calendar in week order. The result is one row per week, regardless of data volume."""
    return sorted(
        weeks.where(F.col("campaign_id") == campaign_id).collect(),
        key=lambda week: week.week_num,
    )


def weekly_reserved(ledger: DataFrame) -> DataFrame:
    """Count planned and sent ledger rows per campaign week, including weeks missing from the calendar."""
    return ledger.groupBy(*WEEK_KEY).agg(
        F.count_if(is_reserved()).alias("reserved_or_sent")
    )


def week_totals(weeks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ledger row counts and a running total of reserved rows to every calendar week.

    Ledger rows with no matching calendar week are ignored.
    """
    counts = {
        name: F.count_if(has_status(status)) for name, status in STATUS_COUNTS.items()
    }
    counts |= {
        "ledger_rows": F.count("*"),
        "reserved_or_sent": F.count_if(is_reserved()),
    }
    totals = (
        ledger.where(all_present(*WEEK_KEY))
        .groupBy(*WEEK_KEY)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(F.when(is_reserved(), F.col("selected_rank"))).alias(
                "last_reserved_rank"
            ),
        )
    )
    joined = weeks.join(totals, WEEK_KEY, "left").fillna(0, list(counts))
    cumulative_window = Window.partitionBy("campaign_id").orderBy("week_num")
    return joined.withColumns(
        {
            "cumulative_reserved": F.sum("reserved_or_sent").over(cumulative_window),
            "weekly_room": F.col("weekly_target_count") - F.col("reserved_or_sent"),
        }
    )


def week_progress(weeks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each week's counts by status, remaining capacity and limiting cap (weekly or cumulative)."""
    weekly_remaining = F.col("weekly_room")
    cumulative_remaining = F.col("cumulative_target_count") - F.col(
        "cumulative_reserved"
    )
    return week_totals(weeks, ledger).select(
        *WEEK_KEY,
        *STATUS_COUNTS,
        "cumulative_reserved",
        F.least(weekly_remaining, cumulative_remaining).alias("remaining_capacity"),
        F.when(cumulative_remaining < weekly_remaining, "CUMULATIVE")
        .otherwise("WEEKLY")
        .alias("capacity_rule"),
    )


def pacing_report(weeks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute how many more patients can be selected in each calendar week.

    Unlike in ``week_totals``, all of a campaign's reserved rows count against the cumulative cap, including those in
    later or unknown weeks. This prevents a selection from exceeding the cap because of reservations in other weeks.
    """
    counts = weekly_reserved(ledger.where(is_reserved() & F.isnotnull("campaign_id")))
    reserved = F.zeroifnull("reserved_or_sent")
    usage = weeks.join(counts, WEEK_KEY, "full").select(
        *WEEK_KEY,
        "weekly_target_count",
        "cumulative_target_count",
        F.sum(reserved)
        .over(Window.partitionBy("campaign_id"))
        .alias("cumulative_reserved"),
        reserved.alias("week_reserved"),
    )
    return with_selection_limit(usage.where(F.isnotnull("weekly_target_count")))


def with_selection_limit(usage: DataFrame) -> DataFrame:
    """Add the remaining weekly and cumulative capacity, floored at zero, and their minimum as ``selection_limit``."""
    weekly = F.greatest(F.col("weekly_target_count") - F.col("week_reserved"), F.lit(0))
    cumulative = F.greatest(
        F.col("cumulative_target_count") - F.col("cumulative_reserved"), F.lit(0)
    )
    return usage.withColumns(
        {
            "weekly_remaining": weekly,
            "cumulative_remaining": cumulative,
            "selection_limit": F.least(weekly, cumulative),
        }
    )


class WeekState(NamedTuple):
    """Summary of one campaign week, used as input to patient selection."""

    in_calendar: bool
    selection_limit: int
    highest_rank: int
    ledger_rows: int


def compute_week_state(
    weeks: DataFrame, ledger: DataFrame, run: CampaignRun
) -> WeekState:
    """Compute the run's week state in a single aggregation. A week missing from the calendar has a limit of zero."""
    targets = weeks.where(in_week(run)).select(
        "weekly_target_count", "cumulative_target_count"
    )
    usage = (
        ledger.where(in_campaign(run))
        .unionByName(targets, allowMissingColumns=True)
        .agg(
            F.max("weekly_target_count").alias("weekly_target_count"),
            F.max("cumulative_target_count").alias("cumulative_target_count"),
            (F.count("weekly_target_count") > 0).alias("in_calendar"),
            F.count_if(is_reserved()).alias("cumulative_reserved"),
            F.count_if(is_reserved() & in_week(run)).alias("week_reserved"),
            F.zeroifnull(F.max(F.when(in_week(run), F.col("selected_rank")))).alias(
                "highest_rank"
            ),
            F.count_if(in_week(run)).alias("ledger_rows"),
        )
    )
    return WeekState(*with_selection_limit(usage).select(*WeekState._fields).first())
