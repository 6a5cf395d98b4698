"""Campaign performance reports: target attainment, booking conversion and current appointment state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.config import Event, Status
from carepace.functions.dates import hours_between
from carepace.functions.dispatch import has_status, is_one_of
from carepace.functions.priority import is_finite
from carepace.functions.text import all_present
from carepace.operators.asof import as_of_join
from carepace.operators.outcomes import filter_suppression_events
from carepace.operators.skew import salted_lookup_join
from carepace.session import materialize
from carepace.sources.catalog import PAIR_KEY


def campaign_scorecard(
    weeks: DataFrame, ledger: DataFrame, events: DataFrame
) -> DataFrame:
    """Summarize each campaign's performance against its final target.

    Counts patients messaged and displaced. Bookings and opt-outs are counted only for patients who were messaged.
    """
    dispatches = ledger.where(has_status(Status.SENT, Status.DISPLACED)).select(
        *PAIR_KEY, "send_status"
    )
    responses = filter_suppression_events(events).select(*PAIR_KEY, "event_type")
    patient_flags = (
        dispatches.unionByName(responses, allowMissingColumns=True)
        .where(all_present(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            F.bool_or(has_status(Status.SENT)).alias("sent"),
            F.bool_or(has_status(Status.DISPLACED)).alias("displaced"),
            F.bool_or(is_one_of("event_type", Event.SCHEDULED)).alias("booked"),
            F.bool_or(is_one_of("event_type", Event.OPT_OUT)).alias("opted_out"),
        )
    )
    counts = patient_flags.groupBy("campaign_id").agg(
        F.count_if("sent").alias("patients_sent"),
        F.count_if("displaced").alias("patients_displaced"),
        F.count_if(F.col("sent") & F.col("booked")).alias("patients_booked"),
        F.count_if(F.col("sent") & F.col("opted_out")).alias("patients_opted_out"),
    )
    targets = weeks.groupBy("campaign_id").agg(
        F.max_by("cumulative_target_count", "week_num").alias("target_count")
    )
    rates = {
        "attainment": F.try_divide("patients_sent", "target_count"),
        "booking_rate": F.try_divide("patients_booked", "patients_sent"),
    }
    return targets.join(counts, "campaign_id", "left").fillna(0).withColumns(rates)


def conversion_by_priority(
    ledger: DataFrame, events: DataFrame, band_width: int = 10
) -> DataFrame:
    """Count messages followed by a booking or opt-out, grouped by risk tier and score band at selection time."""

    def latest_event_ts(event_type: str):
        return F.max(F.when(F.col("event_type") == event_type, F.col("event_ts")))

    responses = filter_suppression_events(events).groupBy(*PAIR_KEY)
    latest = responses.agg(
        latest_event_ts(Event.SCHEDULED).alias("booked_ts"),
        latest_event_ts(Event.OPT_OUT).alias("opted_out_ts"),
    )
    score_band = F.try_multiply(
        F.floor(F.col("weighted_priority_score") / band_width), F.lit(band_width)
    )
    counts = (
        salted_lookup_join(ledger.where(has_status(Status.SENT)), latest, PAIR_KEY)
        .groupBy(
            "risk_tier",
            F.when(is_finite("weighted_priority_score"), score_band).alias(
                "score_band"
            ),
        )
        .agg(
            F.count("*").alias("sent_count"),
            F.count_if(F.col("booked_ts") >= F.col("dispatch_ts")).alias(
                "booked_count"
            ),
            F.count_if(F.col("opted_out_ts") >= F.col("dispatch_ts")).alias(
                "opted_out_count"
            ),
        )
    )
    return counts.withColumn(
        "booking_rate", F.col("booked_count") / F.col("sent_count")
    )


def booking_attribution(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Attribute each booking to the patient's latest preceding message across all campaigns, if any (last touch)."""
    bookings = events.where(F.col("event_type") == Event.SCHEDULED).select(
        "event_id", "patient_id", "event_ts"
    )
    messages = ledger.where(has_status(Status.SENT)).select(
        "patient_id", "dispatch_ts", "dispatch_id", "campaign_id"
    )
    return as_of_join(
        materialize(bookings), messages, "patient_id", "event_ts", "dispatch_ts"
    ).select(
        *bookings.columns,
        "dispatch_id",
        F.col("campaign_id").alias("credited_campaign_id"),
        hours_between("dispatch_ts", "event_ts").alias("hours_to_booking"),
    )


def appointment_current_state(facts: DataFrame) -> DataFrame:
    """Return the latest state of each appointment, with its first booking time and reschedule count."""
    fact_struct = F.struct(
        "event_ts",
        "outcome_id",
        "patient_id",
        "campaign_id",
        "event_type",
        "appointment_dt",
    )
    by_appointment = facts.where(F.isnotnull("appointment_id")).groupBy(
        "appointment_id"
    )
    states = by_appointment.agg(
        F.max(fact_struct).alias("last"),
        F.min(F.when(F.col("event_type") == Event.SCHEDULED, F.col("event_ts"))).alias(
            "first_booked_ts"
        ),
        F.count_if(F.col("event_type") == Event.RESCHEDULED).alias("reschedule_count"),
    )
    return states.select(
        "appointment_id",
        "last.patient_id",
        "last.campaign_id",
        F.col("last.event_type").alias("status"),
        F.col("last.event_ts").alias("status_ts"),
        "last.appointment_dt",
        "first_booked_ts",
        "reschedule_count",
    )
