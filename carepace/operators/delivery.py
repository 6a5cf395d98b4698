"""Send-time processing of planned dispatches: final suppression checks, outbox messages and vendor responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.config import Status
from carepace.functions.contact import (
    DEFAULT_SUPPRESSION_REASON,
    contact_suppression_reason,
    is_true,
)
from carepace.functions.dates import instant
from carepace.functions.dispatch import is_accepted, is_planned
from carepace.operators.relational import bloom_prefilter
from carepace.operators.skew import salted_lookup_join
from carepace.sources.catalog import DISPATCH_KEY, PAIR_KEY

# The programme only sends SMS reminders.
CHANNEL = "sms"
MESSAGE_TYPE = "reminder"


def recheck_suppressions(dispatches: DataFrame, universe: DataFrame) -> DataFrame:
    """Suppress planned dispatches whose patient is no longer known to be eligible, and record the reason."""
    eligibility = universe.select(
        "patient_id", "is_eligible", contact_suppression_reason().alias("objection")
    )
    should_suppress = is_planned() & ~is_true("is_eligible")
    joined = salted_lookup_join(dispatches, eligibility, ["patient_id"])
    reason = F.coalesce("objection", F.lit(DEFAULT_SUPPRESSION_REASON))
    return with_status(
        joined, should_suppress, F.lit(Status.SUPPRESSED), reason
    ).select(dispatches.columns)


def apply_suppressions(dispatches: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Mark planned dispatches as suppressed if the patient is on the send-time suppression list, otherwise as sent."""
    return finalize_planned_dispatches(
        salted_lookup_join(
            dispatches, deduplicate_suppressions(suppressions), ["patient_id"]
        )
    ).select(dispatches.columns)


def suppress_listed(dispatches: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Suppress planned dispatches for patients on the send-time suppression list, leaving other rows unchanged."""
    joined = salted_lookup_join(
        dispatches, deduplicate_suppressions(suppressions), ["patient_id"]
    )
    should_suppress = is_planned() & is_true("is_listed")
    return with_status(
        joined, should_suppress, F.lit(Status.SUPPRESSED), F.col("listed_reason")
    ).select(dispatches.columns)


def deduplicate_suppressions(suppressions: DataFrame) -> DataFrame:
    """Return one row per patient, with ``is_listed`` and the minimum suppression reason as ``listed_reason``."""
    reason = F.min("suppression_reason").alias("listed_reason")
    return suppressions.groupBy("patient_id").agg(
        F.lit(True).alias("is_listed"), reason
    )


def finalize_planned_dispatches(joined: DataFrame) -> DataFrame:
    """Set the final status of planned dispatches already left-joined to the ``deduplicate_suppressions`` output."""
    status = F.when(F.col("is_listed"), Status.SUPPRESSED).otherwise(Status.SENT)
    return with_status(joined, is_planned(), status, F.col("listed_reason"))


def build_outbox(dispatches: DataFrame, run_time: datetime) -> DataFrame:
    """Build one message per planned dispatch. The envelope includes ``dispatch_id`` as an idempotency key."""
    payload = F.struct(
        "campaign_id",
        "patient_id",
        F.lit(CHANNEL).alias("channel"),
        F.lit(MESSAGE_TYPE).alias("message_type"),
    )
    envelope = [
        "dispatch_id",
        "week_num",
        "dispatch_ts",
        instant(run_time).alias("released_ts"),
    ]
    return dispatches.where(is_planned()).select(*envelope, payload.alias("payload"))


def aggregate_send_results(responses: DataFrame) -> DataFrame:
    """Aggregate responses to one status per dispatch id: sent if any attempt was accepted, otherwise failed."""
    return (
        responses.where(F.isnotnull("dispatch_id"))
        .groupBy("dispatch_id")
        .agg(_send_status(F.bool_or(is_accepted())))
    )


def aggregate_message_results(
    messages: DataFrame, responses: DataFrame, cutoff: datetime
) -> DataFrame:
    """Aggregate ``responses`` keyed by campaign and patient, rather than by id, to one status per matched message.

    Only responses after the message's ``released_ts`` and at or before ``cutoff`` are included.
    """
    releases = messages.groupBy(*PAIR_KEY).agg(
        F.collect_set(F.struct("week_num", "released_ts")).alias("releases")
    )
    candidates = bloom_prefilter(
        responses.where(F.col("response_ts") <= instant(cutoff)), messages, PAIR_KEY
    )
    joined = salted_lookup_join(
        candidates, releases, PAIR_KEY, "inner", skewed_like=responses
    ).select("*", F.inline("releases"))
    after_release = joined.where(F.col("response_ts") > F.col("released_ts"))
    return after_release.groupBy(*DISPATCH_KEY).agg(
        _send_status(F.bool_or(is_accepted()))
    )


def classify_send_results(dispatches: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the status, attempt count and first acceptance time of each dispatch that has a response."""
    attempts = responses.groupBy("dispatch_id", "response_ts").agg(
        F.bool_or(is_accepted()).alias("accepted")
    )
    results = attempts.groupBy("dispatch_id").agg(
        _send_status(F.bool_or("accepted")),
        F.count("response_ts").alias("attempts"),
        F.min(F.when(F.col("accepted"), F.col("response_ts"))).alias("accepted_ts"),
    )
    messages = dispatches.select("dispatch_id", "campaign_id", "patient_id")
    return salted_lookup_join(messages, results, ["dispatch_id"], "inner").distinct()


def merge_send_results(
    dispatches: DataFrame, results: DataFrame, message_results: DataFrame | None = None
) -> DataFrame:
    """Update planned dispatches with the results of ``aggregate_send_results`` and ``aggregate_message_results``.

    A matched dispatch becomes sent if either result is an acceptance, otherwise failed. Only planned rows change.
    """
    joined = salted_lookup_join(dispatches, results, ["dispatch_id"])
    status = F.col("status")
    if message_results is not None:
        message_statuses = message_results.withColumnRenamed("status", "message_status")
        joined = salted_lookup_join(
            joined, message_statuses, DISPATCH_KEY, skewed_like=dispatches
        )
        status = F.when(status == Status.SENT, status).otherwise(
            F.coalesce("message_status", status)
        )
    return with_status(joined, is_planned() & status.isNotNull(), status).select(
        dispatches.columns
    )


def with_status(
    df: DataFrame, condition: Column, status: Column, reason: Column | None = None
) -> DataFrame:
    """Set the send status, and optionally the suppression reason, on rows matching ``condition``."""
    updates = {"send_status": status} | (
        {} if reason is None else {"suppression_reason": reason}
    )
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def _send_status(accepted: Column) -> Column:
    return F.when(accepted, Status.SENT).otherwise(Status.FAILED).alias("status")
