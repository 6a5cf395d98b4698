"""Predicates on ledger rows and vendor responses. They never return null, so they are safe to negate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepace.config import ACCEPTED_CODES, CampaignRun, Status


def is_one_of(column: str, *values: object) -> Column:
    """Check whether the column is non-null and equals one of the values."""
    return F.isnotnull(column) & F.col(column).isin(*values)


def has_status(*statuses: str) -> Column:
    """Check whether the ledger row has one of the given statuses."""
    return is_one_of("send_status", *statuses)


def is_planned() -> Column:
    """Check whether the row is pending dispatch."""
    return has_status(Status.PLANNED)


def is_reserved() -> Column:
    """Check whether the row consumes capacity. Planned rows count too, so a rerun cannot double-book a slot."""
    return has_status(*Status.RESERVED)


def in_campaign(run: CampaignRun) -> Column:
    """Check whether the row belongs to the run's campaign."""
    return is_one_of("campaign_id", run.campaign_id)


def in_week(run: CampaignRun) -> Column:
    """Check whether the row belongs to the run's campaign week."""
    return in_campaign(run) & is_one_of("week_num", run.week)


def is_accepted() -> Column:
    """Check whether the vendor accepted the message. A timeout has no status code and counts as a failure."""
    return is_one_of("status_code", *ACCEPTED_CODES)
