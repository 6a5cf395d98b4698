"""Table names, schemas and layouts. Schemas are explicit because inference would read phone numbers as numeric."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE, TIME = DateType(), TimestampType()

# Join keys at the campaign-week, campaign-patient and campaign-week-patient grains.
WEEK_KEY = ["campaign_id", "week_num"]
PAIR_KEY = ["campaign_id", "patient_id"]
DISPATCH_KEY = ["campaign_id", "week_num", "patient_id"]


def schema(
    base: StructType | None = None, without: tuple[str, ...] = (), **columns: DataType
) -> StructType:
    """Build a schema from ``base``, dropping the fields in ``without`` and appending ``columns``."""
    base_fields = [field for field in base or [] if field.name not in without]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's location, schema and storage layout.

    ``day_of`` names a timestamp column to partition by UTC date, and ``split_by`` a column to partition by value.
    ``cluster_by`` is the sort order within files, which enables row group skipping. ``keyed_by`` names the lookup key
    used by streaming jobs.
    """

    layer: str
    name: str
    schema: StructType
    day_of: str | None = None
    cluster_by: tuple[str, ...] = ()
    split_by: str | None = None
    keyed_by: str | None = None
    format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def day_column(self) -> str | None:
        return self.day_of and self.day_of.removesuffix("_ts") + "_date"


INTAKE_FEED = schema(
    intake_batch_id=TEXT,
    intake_ts=TIME,
    patient_id=TEXT,
    source_system=TEXT,
    risk_tier=TEXT,
    risk_score_raw=DOUBLE,
    consent_sms=FLAG,
    do_not_contact=FLAG,
    phone_e164=TEXT,
    last_pcp_visit_dt=DATE,
    chronic_condition_count=LONG,
    no_show_count_12m=LONG,
    preferred_language=TEXT,
    payload_json=TEXT,
    _ingested_at=TIME,
)
VIP_FEED = schema(
    arrival_batch_id=TEXT,
    arrival_ts=TIME,
    patient_id=TEXT,
    risk_tier=TEXT,
    vip_reason=TEXT,
    payload_json=TEXT,
    _ingested_at=TIME,
)
OUTCOME_FEED = schema(
    event_id=TEXT,
    event_ts=TIME,
    patient_id=TEXT,
    campaign_id=TEXT,
    event_type=TEXT,
    event_subtype=TEXT,
    vendor_status_code=TEXT,
    appointment_id=TEXT,
    appointment_dt=TIME,
    event_payload_json=TEXT,
    _ingested_at=TIME,
)
LANDING_LINES = schema(
    file_name=TEXT, line_no=LONG, feed=TEXT, landed_at=TIME, line_text=TEXT
)
VENDOR_RESPONSES = schema(
    dispatch_id=TEXT, response_ts=TIME, status_code=LONG, response_body=TEXT
)
PATIENT_RESPONSES = schema(
    campaign_id=TEXT, patient_id=TEXT, response_ts=TIME, status_code=LONG
)
LATE_SUPPRESSIONS = schema(patient_id=TEXT, suppression_reason=TEXT)

# Bronze: raw, append-only feeds. ``_source_file`` is null for rows that did not come from a landed file.
INTAKE = TableSpec(
    "bronze",
    "patient_api_intake",
    schema(INTAKE_FEED, _source_file=TEXT),
    "intake_ts",
    ("risk_tier", "patient_id"),
)
VIP_ARRIVALS = TableSpec(
    "bronze",
    "vip_arrivals",
    schema(VIP_FEED, _source_file=TEXT),
    "arrival_ts",
    ("patient_id",),
)
RAW_OUTCOMES = TableSpec(
    "bronze",
    "outreach_outcomes_raw",
    schema(OUTCOME_FEED, _source_file=TEXT),
    "event_ts",
    ("campaign_id", "patient_id"),
)
SCREENED_INTAKE = TableSpec(
    "bronze",
    "screened_intake",
    schema(INTAKE_FEED, verdict=TEXT, bad_fields=TEXT, disposition=TEXT),
    split_by="disposition",
)

# Silver: cleaned events and patient-level tables, all of which can be rebuilt from Bronze.
OUTCOMES = TableSpec(
    "silver",
    "outreach_outcomes",
    schema(OUTCOME_FEED, without=("event_payload_json",)),
    "event_ts",
    ("campaign_id", "patient_id"),
)
LATE_OUTCOMES = TableSpec("silver", "late_outcomes", OUTCOMES.schema)
LATE_WINDOWS = TableSpec(
    "silver", "late_windows", schema(run_time=TIME, last_run=TIME, window_start=TIME)
)
UNIVERSE = TableSpec(
    "silver",
    "patient_universe",
    schema(
        patient_id=TEXT,
        snapshot_ts=TIME,
        risk_tier=TEXT,
        risk_score_raw=DOUBLE,
        consent_sms=FLAG,
        do_not_contact=FLAG,
        phone_e164=TEXT,
        last_pcp_visit_dt=DATE,
        chronic_condition_count=LONG,
        no_show_count_12m=LONG,
        preferred_language=TEXT,
        is_vip_arrival=FLAG,
        vip_reason=TEXT,
        is_valid_phone=FLAG,
        days_since_pcp_visit=LONG,
        has_opted_out=FLAG,
        already_scheduled=FLAG,
        is_eligible=FLAG,
    ),
)
SCORES = TableSpec(
    "silver",
    "patient_priority_scored",
    schema(
        scored_ts=TIME,
        patient_id=TEXT,
        risk_tier=TEXT,
        is_eligible=FLAG,
        risk_tier_rank=LONG,
        risk_score_raw=DOUBLE,
        days_since_pcp_visit=LONG,
        chronic_condition_count=LONG,
        no_show_count_12m=LONG,
        weighted_priority_score=DOUBLE,
    ),
)
LATEST_INTAKE = TableSpec(
    "silver",
    "newest_intake",
    schema(INTAKE_FEED, without=("intake_batch_id", "source_system", "payload_json")),
)
LATEST_ARRIVALS = TableSpec(
    "silver",
    "newest_arrivals",
    schema(VIP_FEED, without=("arrival_batch_id", "payload_json")),
)

# Gold: the campaign calendar, the dispatch ledger and the appointment facts. The ledger cannot be rebuilt.
WEEKS = TableSpec(
    "gold",
    "dim_campaign_week",
    schema(
        campaign_id=TEXT,
        week_num=LONG,
        week_start_date=DATE,
        week_end_date=DATE,
        cumulative_target_pct=DOUBLE,
        cumulative_target_count=LONG,
        weekly_target_count=LONG,
    ),
)
LEDGER = TableSpec(
    "gold",
    "fact_campaign_dispatch",
    schema(
        dispatch_id=TEXT,
        campaign_id=TEXT,
        week_num=LONG,
        dispatch_ts=TIME,
        patient_id=TEXT,
        risk_tier=TEXT,
        weighted_priority_score=DOUBLE,
        selected_rank=LONG,
        send_status=TEXT,
        suppression_reason=TEXT,
    ),
    "dispatch_ts",
    ("campaign_id", "week_num", "risk_tier"),
)
CANDIDATES = TableSpec("gold", "dispatch_candidates_current", LEDGER.schema)
FLOOR_CHOICES = TableSpec(
    "gold", "tier_floor_choices", schema(dispatch_id=TEXT, by_floor=FLAG)
)
APPOINTMENTS = TableSpec(
    "gold",
    "fact_appointment_outcome",
    schema(
        outcome_id=TEXT,
        campaign_id=TEXT,
        patient_id=TEXT,
        event_ts=TIME,
        event_type=TEXT,
        appointment_id=TEXT,
        appointment_dt=TIME,
    ),
    "event_ts",
    ("campaign_id", "patient_id"),
)
BOOKING_MODEL = TableSpec(
    "gold", "booking_model", schema(term=TEXT, coefficient=DOUBLE)
)
BOOKING_MODEL_QUALITY = TableSpec(
    "gold",
    "booking_model_quality",
    schema(
        trained_before=TIME,
        training_examples=LONG,
        held_out_examples=LONG,
        roc_auc=DOUBLE,
        brier_score=DOUBLE,
    ),
)

BRONZE = (INTAKE, VIP_ARRIVALS, RAW_OUTCOMES)
SILVER = (OUTCOMES, UNIVERSE, SCORES)
GOLD = (WEEKS, LEDGER, APPOINTMENTS)

# Outbound tables sent to the vendor. They contain no phone numbers or clinical data.
OUTBOX = TableSpec(
    "outbound",
    "outbox",
    schema(
        dispatch_id=TEXT,
        week_num=LONG,
        dispatch_ts=TIME,
        released_ts=TIME,
        payload=schema(
            campaign_id=TEXT, patient_id=TEXT, channel=TEXT, message_type=TEXT
        ),
    ),
    "dispatch_ts",
    format="json",
)
WITHDRAWALS = TableSpec(
    "outbound",
    "withdrawals",
    schema(
        dispatch_id=TEXT,
        campaign_id=TEXT,
        week_num=LONG,
        patient_id=TEXT,
        dispatch_ts=TIME,
        withdrawn_ts=TIME,
    ),
    "dispatch_ts",
    format="json",
)

# Tracks the migration of another system's tables: written once at the start and once on completion.
TAKE_OVER = TableSpec("state", "take_over", schema(table_name=TEXT))

# Data quality gate results.
FINDINGS = TableSpec(
    "quality",
    "findings",
    schema(
        layer=TEXT,
        checked_at=TIME,
        rule=TEXT,
        severity=TEXT,
        violations=LONG,
        halts=FLAG,
    ),
)
VIOLATIONS = TableSpec(
    "quality",
    "violations",
    schema(
        layer=TEXT,
        checked_at=TIME,
        rule=TEXT,
        severity=TEXT,
        campaign_id=TEXT,
        record=TEXT,
    ),
)
BLOCKED_CAMPAIGNS = TableSpec(
    "quality", "blocked_campaigns", schema(campaign_id=TEXT, rules=ArrayType(TEXT))
)
QUARANTINED_INTAKE = TableSpec("quality", "quarantined_intake", INTAKE_FEED)
QUARANTINED_OUTCOMES = TableSpec("quality", "quarantined_outcomes", OUTCOME_FEED)
