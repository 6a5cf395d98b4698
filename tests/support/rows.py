"""Row factories with valid defaults, so each test specifies only the relevant fields.

All patients, phone numbers and clinical values in these tests are synthetic.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from carepace import CampaignRun, Feeds
from carepace.sources import catalog

CAMPAIGN = "CAMPAIGN_A"
PHONE = "+99955501234"

SCHEMAS = {
    "patient_api_intake": catalog.INTAKE_FEED,
    "vip_arrivals": catalog.VIP_FEED,
    "outreach_outcomes_raw": catalog.OUTCOME_FEED,
    "landing_lines": catalog.LANDING_LINES,
    "dim_campaign_week": catalog.WEEKS.schema,
    "campaign_week_updates": catalog.WEEKS.schema,
    "fact_campaign_dispatch": catalog.LEDGER.schema,
    "fact_appointment_outcome": catalog.APPOINTMENTS.schema,
    "vendor_responses": catalog.VENDOR_RESPONSES,
    "late_suppressions": catalog.LATE_SUPPRESSIONS,
    "later_landing_lines": catalog.LANDING_LINES,
    "later_vendor_responses": catalog.PATIENT_RESPONSES,
}


def october(day: int, hour: int = 8) -> datetime:
    return datetime(2026, 10, day, hour, tzinfo=UTC)


def make_campaign_run(week_num: int = 1) -> CampaignRun:
    return CampaignRun(CAMPAIGN, week_num, october(5) + timedelta(weeks=week_num - 1))


def snapshot(patient: str | None, day: int = 1, **values) -> dict:
    """Build an intake row, defaulting to a contactable patient in the HIGH risk tier."""
    return {
        "intake_batch_id": "batch",
        "intake_ts": october(day),
        "patient_id": patient,
        "source_system": "CHARTS",
        "risk_tier": "HIGH",
        "risk_score_raw": 50.0,
        "consent_sms": True,
        "do_not_contact": False,
        "phone_e164": PHONE,
        "_ingested_at": october(day, 9),
    } | values


def arrival(patient: str | None, day: int = 1, **values) -> dict:
    return {
        "arrival_ts": october(day),
        "patient_id": patient,
        "risk_tier": "VIP",
        "_ingested_at": october(day, 9),
    } | values


def event(
    event_id: str | None,
    patient: str | None,
    kind: str | None,
    day: int = 1,
    loaded: int = 0,
    **values,
) -> dict:
    """Build a raw outcome row. ``loaded`` is the ingestion day and defaults to the event day."""
    return {
        "event_id": event_id,
        "event_ts": october(day),
        "patient_id": patient,
        "campaign_id": CAMPAIGN,
        "event_type": kind,
        "_ingested_at": october(loaded or day, 9),
    } | values


def week(
    week_num: int,
    weekly_target: int,
    cumulative_target: int,
    campaign_id: str = CAMPAIGN,
) -> dict:
    start_date = date(2026, 10, 5) + timedelta(weeks=week_num - 1)
    return {
        "campaign_id": campaign_id,
        "week_num": week_num,
        "week_start_date": start_date,
        "week_end_date": start_date + timedelta(days=6),
        "cumulative_target_pct": week_num / 5,
        "cumulative_target_count": cumulative_target,
        "weekly_target_count": weekly_target,
    }


def dispatch(
    patient: str | None,
    status: str | None,
    rank: int | None = 1,
    week_num: int | None = 1,
    **values,
) -> dict:
    return {
        "dispatch_id": f"{patient}-{week_num}",
        "campaign_id": CAMPAIGN,
        "week_num": week_num,
        "dispatch_ts": october(5),
        "patient_id": patient,
        "risk_tier": "HIGH",
        "weighted_priority_score": 50.0,
        "selected_rank": rank,
        "send_status": status,
    } | values


def score(patient: str, priority_score: float, tier: str = "HIGH", **values) -> dict:
    return {
        "scored_ts": october(5),
        "patient_id": patient,
        "risk_tier": tier,
        "is_eligible": True,
        "risk_tier_rank": {"VIP": 1, "HIGH": 2}.get(tier, 9),
        "weighted_priority_score": float(priority_score),
    } | values


def response(dispatch_id: str | None, status_code: int | None, day: int = 6) -> dict:
    return {
        "dispatch_id": dispatch_id,
        "response_ts": october(day),
        "status_code": status_code,
    }


def to_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, spec_or_schema: catalog.TableSpec | StructType, rows
) -> DataFrame:
    """Create a DataFrame from row dictionaries, filling missing columns with null."""
    schema = (
        spec_or_schema.schema
        if isinstance(spec_or_schema, catalog.TableSpec)
        else spec_or_schema
    )
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def make_feeds(spark: SparkSession, intake=(), vip=(), outcomes=()) -> Feeds:
    schemas = (catalog.INTAKE_FEED, catalog.VIP_FEED, catalog.OUTCOME_FEED)
    return Feeds(
        *(
            make_df(spark, schema, rows)
            for schema, rows in zip(schemas, (intake, vip, outcomes))
        )
    )


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
