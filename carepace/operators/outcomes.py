"""Outcome events: cleaning, deduplication of redeliveries, and patient-level flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepace.config import Event
from carepace.functions.text import all_present, clean_code, clean_text
from carepace.operators.relational import latest_by, newest_first
from carepace.sources import catalog

# These columns are the last tiebreakers between versions. Callers that need none of them can drop them before the
# shuffle without changing which version is kept.
DETAIL_COLUMNS = (
    "event_subtype",
    "vendor_status_code",
    "appointment_id",
    "appointment_dt",
)
_TIE_COLUMNS = ("patient_id", "campaign_id", "event_type", *DETAIL_COLUMNS)


def filter_valid_outcomes(raw: DataFrame) -> DataFrame:
    """Keep rows with an event id, a timestamp, a patient id and a non-blank event type."""
    return raw.where(
        all_present("event_id", "event_ts", "patient_id")
        & clean_text("event_type").isNotNull()
    )


def normalize_outcomes(raw: DataFrame) -> DataFrame:
    """Trim the descriptive fields, uppercase the event type and drop the payload. Key columns are unchanged."""
    trimmed = {
        name: clean_text(name)
        for name in ("event_subtype", "vendor_status_code", "appointment_id")
    }
    return raw.select(catalog.OUTCOMES.columns).withColumns(
        trimmed | {"event_type": clean_code("event_type")}
    )


def clean_outcomes(raw: DataFrame) -> DataFrame:
    """Filter and normalize outcomes. Filtering first prevents an invalid redelivery from replacing a valid version."""
    return normalize_outcomes(filter_valid_outcomes(raw))


def dedup_outcomes(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the most recently ingested version of each event within each ``by`` group."""
    return latest_by(cleaned, ["event_id", *by], _version_order(cleaned))


def curate_outcomes(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate outcomes to one row per event."""
    return dedup_outcomes(clean_outcomes(raw))


def curate_events(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate like ``curate_outcomes``, but drop the detail columns to reduce the shuffle size."""
    return dedup_outcomes(clean_outcomes(raw).drop(*DETAIL_COLUMNS))


def outcome_flags(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag whether each patient has ever opted out or booked in any campaign. Cancellations do not reset the flags."""
    return events.groupBy("patient_id", *by).agg(
        F.bool_or(F.col("event_type") == Event.OPT_OUT).alias("has_opted_out"),
        F.bool_or(F.col("event_type") == Event.SCHEDULED).alias("already_scheduled"),
    )


def filter_suppression_events(events: DataFrame) -> DataFrame:
    """Keep opt-outs and bookings, the only events that affect eligibility."""
    return events.where(F.col("event_type").isin(*Event.SUPPRESSING))


def appointment_events(outcomes: DataFrame) -> DataFrame:
    """Return booking, reschedule and cancellation events in the schema of the appointment fact table."""
    facts = outcomes.where(
        F.col("event_type").isin(*Event.APPOINTMENT)
    ).withColumnRenamed("event_id", "outcome_id")
    return facts.select(catalog.APPOINTMENTS.columns)


def compute_version_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the changelog produced by applying cleaned ``incoming`` rows to the ``existing`` versions.

    For each event whose latest version changes, emit the new version with ``sign`` 1 and the superseded version, if
    any, with ``sign`` -1. Summing the signs updates counts incrementally. Replayed rows produce no changes.
    """
    candidates = dedup_outcomes(incoming)
    previous = dedup_outcomes(existing.join(candidates, "event_id", "left_semi"))
    versions = previous.withColumn("sign", F.lit(-1)).unionByName(
        candidates.withColumn("sign", F.lit(1))
    )
    latest_sign = F.first("sign").over(
        Window.partitionBy("event_id").orderBy(*_version_order(incoming), "sign")
    )
    return (
        versions.withColumn("_winner", latest_sign)
        .where(F.col("_winner") == 1)
        .drop("_winner")
    )


def new_versions(changes: DataFrame) -> DataFrame:
    """Return the new versions (``sign`` 1) from the output of ``compute_version_changes``."""
    return changes.where(F.col("sign") == 1).drop("sign")


def is_too_late(window_start: Column) -> Column:
    """Check whether a cleaned event predates the lookback window. Opt-outs are exempt: they must always be honoured."""
    return (F.col("event_ts") < window_start) & (F.col("event_type") != Event.OPT_OUT)


def _version_order(versions: DataFrame) -> list[Column]:
    return newest_first(
        ["_ingested_at", "event_ts"],
        [name for name in _TIE_COLUMNS if name in versions.columns],
    )
