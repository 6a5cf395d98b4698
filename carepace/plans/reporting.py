"""Publish reports on running campaigns from the warehouse's Silver and Gold tables."""

from __future__ import annotations

from functools import partial

from carepace.reports import activity, performance, protected
from carepace.session import run_concurrently
from carepace.sources import catalog
from carepace.sources.catalog import DATE, DOUBLE, LONG, TEXT, TableSpec, schema
from carepace.sources.warehouse import Warehouse

_ACTIVITY_FIELDS = dict.fromkeys(activity.EVENT_COUNTS, LONG) | {
    "opt_out_rate": DOUBLE,
    "booking_rate": DOUBLE,
}

DAILY_REPORT = TableSpec(
    "reports",
    "daily_outcomes",
    schema(campaign_id=TEXT, event_date=DATE, event_count=LONG, **_ACTIVITY_FIELDS),
)
WEEKLY_REPORT = TableSpec(
    "reports",
    "weekly_outcomes",
    schema(campaign_id=TEXT, week_num=LONG, **_ACTIVITY_FIELDS),
)
SCORECARD = TableSpec(
    "reports",
    "campaign_scorecard",
    schema(
        campaign_id=TEXT,
        target_count=LONG,
        patients_sent=LONG,
        patients_displaced=LONG,
        patients_booked=LONG,
        patients_opted_out=LONG,
        attainment=DOUBLE,
        booking_rate=DOUBLE,
    ),
)
EXTRACT = TableSpec(
    "reports",
    "protected_extract",
    schema(
        fact_type=TEXT,
        fact_key=TEXT,
        patient_key=TEXT,
        appointment_key=TEXT,
        campaign_id=TEXT,
        week_start=DATE,
        status=TEXT,
    ),
)


def publish_reports(warehouse: Warehouse, secret: bytes) -> None:
    """Overwrite the daily and weekly reports, the scorecard and the extract without reprocessing the feeds."""
    if not warehouse[catalog.OUTCOMES].exists():
        raise FileNotFoundError(
            f"{warehouse.root} has no curated outcomes to report on"
        )
    events, weeks, ledger, appointments = (
        warehouse[spec].read() for spec in (catalog.OUTCOMES, *catalog.GOLD)
    )
    reports = [
        (DAILY_REPORT, activity.daily_outcome_report(events)),
        (WEEKLY_REPORT, activity.weekly_outcome_report(events, weeks)),
        (SCORECARD, performance.campaign_scorecard(weeks, ledger, events)),
        (EXTRACT, protected.reporting_extract(ledger, appointments, secret)),
    ]
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse[spec].replace, rows) for spec, rows in reports),
    )
