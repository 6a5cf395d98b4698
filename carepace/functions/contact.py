"""Column expressions for SMS eligibility and suppression reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepace.config import Policy

# An E.164 number: a plus sign and 8 to 15 ASCII digits with no leading zero. ``$`` would allow a trailing newline.
E164_PATTERN = r"^\+[1-9][0-9]{7,14}\z"

# Fallback reason for an ineligible patient when ``contact_suppression_reason`` is null.
DEFAULT_SUPPRESSION_REASON = "INELIGIBLE"


def is_true(column: str) -> Column:
    """Check that a boolean column is true, returning false for null."""
    return F.col(column).eqNullSafe(True)


def is_false(column: str) -> Column:
    """Check that a boolean column is false, returning false for null."""
    return F.col(column).eqNullSafe(False)


def is_valid_phone(column: str = "phone_e164") -> Column:
    """Check that a phone number is in E.164 format, returning false for null."""
    return F.coalesce(F.col(column).rlike(E164_PATTERN), F.lit(False))


def is_eligible(policy: Policy) -> Column:
    """Check the eligibility of a universe row. The result is null if no rule fails but an input is null."""
    is_suppressed = F.col("has_opted_out") | F.col("already_scheduled")
    is_contactable = (
        F.col("consent_sms") & ~F.col("do_not_contact") & F.col("is_valid_phone")
    )
    return is_contactable & ~is_suppressed & F.col("risk_tier").isin(*policy.tiers)


def contact_suppression_reason() -> Column:
    """Return the highest-priority contact suppression reason for a universe row, or null if none applies."""
    return (
        F.when(F.col("has_opted_out"), "OPT_OUT_RECEIVED_PRE_SEND")
        .when(F.col("already_scheduled"), "ALREADY_SCHEDULED")
        .when(F.col("do_not_contact"), "DO_NOT_CONTACT")
        .when(~is_true("consent_sms"), "NO_CONSENT")
        .when(~F.col("is_valid_phone"), "INVALID_PHONE")
    )
