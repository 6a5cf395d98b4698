"""Pseudonymized and aggregated dispatch and appointment facts for reporting that must not reveal patient identities."""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.config import Event, Status
from carepace.functions.dates import week_start
from carepace.functions.privacy import pseudonymize

log = logging.getLogger(__name__)

PSEUDONYM_SECRET_SETTING = "spark.carepace.pseudonym.secret"

# Small-cell suppression: patient counts below this threshold are masked, as is usual for published health statistics.
MIN_REPORTABLE_GROUP_SIZE = 11


def get_pseudonym_secret(spark: SparkSession) -> bytes:
    """Return the secret from ``spark.carepace.pseudonym.secret``, a key named so that Spark redacts it in logs.

    If unset, a random secret is generated for the session. This is equally secure, but extracts from different
    sessions cannot be joined.
    """
    if not spark.conf.get(PSEUDONYM_SECRET_SETTING, None):
        log.warning(
            "%s is not set; pseudonyms will hold for this session only",
            PSEUDONYM_SECRET_SETTING,
        )
        spark.conf.set(PSEUDONYM_SECRET_SETTING, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_SECRET_SETTING).encode()


def reporting_extract(
    ledger: DataFrame, appointments: DataFrame, secret: bytes
) -> DataFrame:
    """Return one row per fact, replacing identifiers with keyed pseudonyms so messages still join to bookings.

    Output columns are an explicit allowlist that excludes tier, score, rank, suppression reason and appointment slot.
    Timestamps are truncated to the week, and unknown statuses, which could contain free text, are mapped to
    ``OTHER``. The rows are pseudonymous, not anonymous: for a wide audience use ``reporting_summary``.
    """
    spark = ledger.sparkSession
    return _union_facts(ledger, appointments).select(
        "fact_type",
        pseudonymize(spark, "fact_id", "fact", secret).alias("fact_key"),
        pseudonymize(spark, "patient_id", "patient", secret).alias("patient_key"),
        pseudonymize(spark, "appointment_id", "appointment", secret).alias(
            "appointment_key"
        ),
        "campaign_id",
        "week_start",
        "status",
    )


def reporting_summary(
    ledger: DataFrame,
    appointments: DataFrame,
    min_group_size: int = MIN_REPORTABLE_GROUP_SIZE,
) -> DataFrame:
    """Count distinct patients by fact type, campaign, week and status, without patient-level identifiers.

    Groups smaller than ``min_group_size`` keep their row, but the count is set to null.
    """
    grouped = _union_facts(ledger, appointments).groupBy(
        "fact_type", "campaign_id", "week_start", "status"
    )
    counts = grouped.agg(F.count_distinct("patient_id").alias("patients"))
    is_masked = F.col("patients") < min_group_size
    return counts.withColumns(
        {"patients": F.when(~is_masked, F.col("patients")), "is_masked": is_masked}
    )


def _union_facts(ledger: DataFrame, appointments: DataFrame) -> DataFrame:
    def build_columns(
        fact_type: str,
        id_col: str,
        ts_col: str,
        status_col: str,
        known_statuses: tuple[str, ...],
    ) -> list[Column]:
        return [
            F.lit(fact_type).alias("fact_type"),
            F.col(id_col).alias("fact_id"),
            F.col("patient_id"),
            F.col("campaign_id"),
            week_start(ts_col).alias("week_start"),
            F.when(F.col(status_col).isin(*known_statuses), F.col(status_col))
            .otherwise("OTHER")
            .alias("status"),
        ]

    dispatches = ledger.select(
        *build_columns(
            "DISPATCH", "dispatch_id", "dispatch_ts", "send_status", Status.ALL
        )
    )
    appointment_cols = build_columns(
        "APPOINTMENT", "outcome_id", "event_ts", "event_type", Event.APPOINTMENT
    )
    return dispatches.unionByName(
        appointments.select(*appointment_cols, "appointment_id"),
        allowMissingColumns=True,
    )
