"""Data quality rules for curated events, the universe and scores. A ``HALT`` violation means a faulty Silver build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.functions.contact import is_false, is_true, is_valid_phone
from carepace.functions.text import any_missing, clean_code
from carepace.quality.bronze import OUTCOME_KEYS
from carepace.quality.checks import Check, RowRule, Severity, UniqueRule

_PERMISSION_FIELDS = ("patient_id", "risk_tier", "consent_sms", "do_not_contact")
_QUEUE_FIELDS = ("patient_id", "risk_tier", "risk_tier_rank", "weighted_priority_score")

# Events missing a required field, or whose type is blank or not trimmed and uppercased.
outcomes_not_normalized = RowRule(
    lambda: any_missing(*OUTCOME_KEYS)
    | ~clean_code("event_type").eqNullSafe(F.col("event_type")),
    OUTCOME_KEYS,
)

outcome_duplicates = UniqueRule(("event_id",), "duplicate_count")

universe_duplicates = UniqueRule(("patient_id",))

# Patients with a missing tier or contact permissions, including all who appear only in the arrivals feed.
universe_missing_fields = RowRule(
    lambda: any_missing(*_PERMISSION_FIELDS, "is_valid_phone"),
    (*_PERMISSION_FIELDS, "phone_e164", "is_valid_phone"),
)

# Patients marked eligible without consent, contact permission or a valid phone number. The number is revalidated.
eligible_uncontactable = RowRule(
    lambda: F.col("is_eligible")
    & ~(is_true("consent_sms") & is_false("do_not_contact") & is_valid_phone()),
    (
        "patient_id",
        "risk_tier",
        "is_eligible",
        "consent_sms",
        "do_not_contact",
        "phone_e164",
    ),
)

# Patients marked eligible who have opted out or booked.
eligible_suppressed = RowRule(
    lambda: F.col("is_eligible")
    & (F.col("has_opted_out") | F.col("already_scheduled")),
    ("patient_id", "is_eligible", "has_opted_out", "already_scheduled"),
)

# Scored patients missing a field used to sort the queue.
score_missing_fields = RowRule(lambda: any_missing(*_QUEUE_FIELDS), _QUEUE_FIELDS)


def silver_checks(
    outcomes: DataFrame, universe: DataFrame, scored: DataFrame
) -> list[Check]:
    return [
        Check(
            "dq_outcomes_not_normalized",
            Severity.HALT,
            outcomes,
            outcomes_not_normalized,
        ),
        Check("dq_outcome_duplicates", Severity.HALT, outcomes, outcome_duplicates),
        Check("dq_universe_duplicates", Severity.HALT, universe, universe_duplicates),
        Check(
            "dq_eligible_uncontactable", Severity.HALT, universe, eligible_uncontactable
        ),
        Check("dq_eligible_suppressed", Severity.HALT, universe, eligible_suppressed),
        Check(
            "dq_universe_missing_fields",
            Severity.WARN,
            universe,
            universe_missing_fields,
        ),
        Check("dq_score_missing_fields", Severity.WARN, scored, score_missing_fields),
    ]
