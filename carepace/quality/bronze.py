"""Data quality rules for the raw feeds. None halts a run, because Silver is designed to handle all these issues."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepace.functions.contact import is_valid_phone
from carepace.functions.text import any_missing
from carepace.quality.checks import Check, RowRule, Severity, UniqueRule
from carepace.sources.feeds import Feeds

INTAKE_KEYS = ("intake_batch_id", "intake_ts", "patient_id")
ARRIVAL_KEYS = ("arrival_batch_id", "arrival_ts", "patient_id")
OUTCOME_KEYS = ("event_id", "event_ts", "patient_id", "event_type")

# Duplicate snapshots for the same patient, timestamp and source system.
intake_duplicates = UniqueRule(("patient_id", "intake_ts", "source_system"))

intake_missing_keys = RowRule(
    lambda: any_missing(*INTAKE_KEYS), (*INTAKE_KEYS, "source_system")
)

# Snapshots with SMS consent but no valid phone number.
consent_without_phone = RowRule(
    lambda: F.col("consent_sms") & ~is_valid_phone(),
    ("patient_id", "consent_sms", "phone_e164"),
)

vip_duplicates = UniqueRule(("patient_id", "arrival_ts"))

# Arrivals missing a timestamp or patient ID never grant VIP status. Audit only; not part of the quality gate.
vip_missing_keys = RowRule(
    lambda: any_missing(*ARRIVAL_KEYS), (*ARRIVAL_KEYS, "_ingested_at")
)

# Blank event types are covered by the Silver rules.
outcome_missing_keys = RowRule(lambda: any_missing(*OUTCOME_KEYS), OUTCOME_KEYS)


def bronze_checks(feeds: Feeds) -> list[Check]:
    return [
        Check("dq_intake_duplicates", Severity.WARN, feeds.intake, intake_duplicates),
        Check(
            "dq_intake_missing_keys",
            Severity.QUARANTINE,
            feeds.intake,
            intake_missing_keys,
        ),
        Check(
            "dq_consent_without_phone",
            Severity.WARN,
            feeds.intake,
            consent_without_phone,
        ),
        Check("dq_vip_duplicates", Severity.WARN, feeds.vip, vip_duplicates),
        Check(
            "dq_outcome_missing_keys",
            Severity.QUARANTINE,
            feeds.outcomes,
            outcome_missing_keys,
        ),
    ]
