"""Validation of the JSON payloads of intake rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Top-level fields required to determine eligibility, mapped to their expected JSON types.
REQUIRED_FIELDS = {
    "patient_id": "STRING",
    "risk_tier": "STRING",
    "consent_sms": "BOOLEAN",
    "do_not_contact": "BOOLEAN",
    "phone_e164": "STRING",
}
INVALID_VERDICTS = ("MALFORMED", "INCOMPLETE")


def validate_payloads(intake: DataFrame) -> DataFrame:
    """Add a ``verdict`` for each payload and, if incomplete, list its missing or mistyped fields in ``bad_fields``.

    The payload is parsed once, as a variant. Unlike a struct schema, this preserves the source types, so a phone
    number sent as a JSON number is flagged instead of being silently cast to a string.
    """

    def field_name_if_invalid(name: str, expected_type: str) -> Column:
        actual_type = F.schema_of_variant(
            F.variant_get("_document", f"$.{name}", "variant")
        )
        return F.when(~actual_type.eqNullSafe(expected_type), name)

    parsed = intake.withColumn("_document", F.try_parse_json("payload_json"))
    is_object = F.isnotnull("_document") & F.col("payload_json").rlike(r"^\s*\{")
    bad_fields = F.concat_ws(
        ",", *(field_name_if_invalid(*field) for field in REQUIRED_FIELDS.items())
    )
    validated = parsed.withColumn("_bad", F.when(is_object, bad_fields))
    verdict = (
        F.when(F.isnull("payload_json"), "NO_PAYLOAD")
        .when(F.isnull("_bad"), "MALFORMED")
        .when(F.col("_bad") != "", "INCOMPLETE")
        .otherwise("VALID")
    )
    return validated.select(
        *intake.columns,
        verdict.alias("verdict"),
        F.nullif("_bad", F.lit("")).alias("bad_fields"),
    )


def mark_unverified_consent_ineligible(
    universe: DataFrame, validated: DataFrame
) -> DataFrame:
    """Mark patients ineligible if any snapshot at their latest ``intake_ts`` in ``validated`` is invalid.

    A rejected snapshot may have withdrawn consent, so the previous valid snapshot cannot be relied on.
    """
    is_invalid = F.col("verdict").isin(*INVALID_VERDICTS)
    latest_status = validated.groupBy("patient_id").agg(
        (F.max(F.when(is_invalid, F.col("intake_ts"))) == F.max("intake_ts")).alias(
            "is_doubted"
        )
    )
    flagged = universe.join(latest_status.where("is_doubted"), "patient_id", "left")
    return flagged.withColumn(
        "is_eligible", F.col("is_eligible") & F.isnull("is_doubted")
    ).drop("is_doubted")
