"""Daily and weekly outreach, engagement and scheduling metrics, and deliverability reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.config import ACCEPTED_CODES, Event
from carepace.functions.dates import utc_date
from carepace.operators.skew import salted_lookup_join
from carepace.session import materialize
from carepace.sources.catalog import WEEK_KEY

DAY_KEY = ["campaign_id", "event_date"]
EVENT_COUNTS = {
    "sends": Event.SENT,
    "replies": Event.REPLY,
    "opt_outs": Event.OPT_OUT,
    "bookings": Event.SCHEDULED,
    "reschedules": Event.RESCHEDULED,
    "cancellations": Event.CANCELLED,
}


def count_daily_events(events: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count events per campaign and UTC day, in total and by type. A ``weight`` of -1 retracts an event."""
    counts_by_type = [
        F.sum(F.when(F.col("event_type") == event_type, weight).otherwise(0)).alias(
            name
        )
        for name, event_type in EVENT_COUNTS.items()
    ]
    by_day = events.groupBy("campaign_id", utc_date("event_ts").alias("event_date"))
    return by_day.agg(F.sum(F.lit(weight)).alias("event_count"), *counts_by_type)


def daily_outcome_report(events: DataFrame) -> DataFrame:
    """Return daily event counts with opt-out and booking rates per message sent that day."""
    return _with_rates(count_daily_events(events))


def weekly_outcome_report(events: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return event counts and rates for every week in the campaign calendar, including weeks with no events."""
    calendar_days = weeks.select(
        *WEEK_KEY, F.explode_outer(_week_date_sequence()).alias("event_date")
    )
    by_week = calendar_days.join(count_daily_events(events), DAY_KEY, "left").groupBy(
        *WEEK_KEY
    )
    return _with_rates(
        by_week.agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in EVENT_COUNTS))
    )


def deliverability_report(outcomes: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute the failure rate of events with a vendor status code by campaign, day and phone number validity."""
    is_failure = ~F.col("vendor_status_code").isin(*map(str, ACCEPTED_CODES))
    coded_events = outcomes.where(F.isnotnull("vendor_status_code")).select(
        "patient_id",
        "campaign_id",
        utc_date("event_ts").alias("event_date"),
        is_failure.alias("is_failure"),
    )
    counts = (
        salted_lookup_join(
            materialize(coded_events),
            universe.select("patient_id", "is_valid_phone"),
            ["patient_id"],
        )
        .groupBy(*DAY_KEY, "is_valid_phone")
        .agg(
            F.count("*").alias("coded_events"),
            F.count_if("is_failure").alias("failed_events"),
        )
    )
    return counts.withColumn(
        "failure_rate", F.col("failed_events") / F.col("coded_events")
    )


def _week_date_sequence() -> Column:
    start = F.col("week_start_date")
    end = F.col("week_end_date")
    return F.when(start <= end, F.sequence(start, end))


def _with_rates(counts: DataFrame) -> DataFrame:
    rates = {
        "opt_out_rate": F.try_divide("opt_outs", "sends"),
        "booking_rate": F.try_divide("bookings", "sends"),
    }
    return counts.withColumns(rates)
