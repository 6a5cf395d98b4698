"""Domain constants, targeting policy and run configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction


class Tier:
    """Risk tiers targeted by the default policy."""

    VIP = "VIP"
    HIGH = "HIGH"


class Status:
    """Send statuses of a ledger row. All except ``PLANNED`` are terminal."""

    PLANNED = "PLANNED"
    SENT = "SENT"
    FAILED = "FAILED"
    SUPPRESSED = "SUPPRESSED"
    DISPLACED = "DISPLACED"

    ALL = (PLANNED, SENT, FAILED, SUPPRESSED, DISPLACED)
    RESERVED = (PLANNED, SENT)


class Event:
    """Outcome event types recognised by the pipeline. The feed may contain others."""

    SENT = "SENT"
    REPLY = "REPLY"
    OPT_OUT = "OPT_OUT"
    SCHEDULED = "SCHEDULED"
    RESCHEDULED = "RESCHEDULED"
    CANCELLED = "CANCELLED"

    SUPPRESSING = (OPT_OUT, SCHEDULED)
    APPOINTMENT = (SCHEDULED, RESCHEDULED, CANCELLED)


# HTTP status codes indicating that the vendor accepted a message.
ACCEPTED_CODES = (200, 202)


@dataclass(frozen=True)
class ScoreTerm:
    """One term of the priority score: ``weight * min(column, cap)``."""

    name: str
    column: str
    weight: float
    cap: int | None = None


@dataclass(frozen=True)
class Policy:
    """Patient eligibility and prioritisation rules."""

    # Contactable tiers in priority order, and the fallback rank for all other tiers.
    tiers: tuple[str, ...] = (Tier.VIP, Tier.HIGH)
    other_tier_rank: int = 9
    # Priority score weights and caps, in summation order.
    score_terms: tuple[ScoreTerm, ...] = (
        ScoreTerm("risk", "risk_score_raw", 0.45),
        ScoreTerm("days", "days_since_pcp_visit", 0.20, cap=365),
        ScoreTerm("chronic", "chronic_condition_count", 0.20, cap=10),
        ScoreTerm("no_shows", "no_show_count_12m", 0.15, cap=8),
    )
    # Ledger statuses that prevent a patient from being selected again in the same campaign.
    blocking_statuses: tuple[str, ...] = (Status.PLANNED, Status.SENT, Status.DISPLACED)


DEFAULT_POLICY = Policy()


@dataclass(frozen=True)
class CampaignRun:
    """Run parameters for one campaign week. The run time is explicit so that runs are reproducible."""

    campaign_id: str
    week: int
    run_time: datetime
    policy: Policy = DEFAULT_POLICY

    def __post_init__(self) -> None:
        require_time_zone(self.run_time)


DEFAULT_LOOKBACK = timedelta(days=7)


@dataclass(frozen=True)
class LateArrivalWindow:
    """Defines late-arriving events: loaded after ``last_run``, with an event time more than ``look_back`` before this run."""

    last_run: datetime
    look_back: timedelta = DEFAULT_LOOKBACK

    def __post_init__(self) -> None:
        require_time_zone(self.last_run)


@dataclass(frozen=True)
class Safeguards:
    """Optional safeguards for a scheduled run. All are disabled by default."""

    # Exclude intake rows with a malformed or incomplete payload from Silver.
    reject_payloads: bool = False
    # Exclude late-arriving events from Silver, so that reports for closed days do not change.
    late_window: LateArrivalWindow | None = None
    # Before selection, suppress planned rows whose patient is no longer eligible.
    recheck: bool = False
    # Reserve this fraction of the week's available slots for the HIGH tier.
    tier_floor: Fraction | None = None


NO_SAFEGUARDS = Safeguards()


def require_time_zone(timestamp: datetime) -> datetime:
    """Reject a naive datetime, since its interpretation would depend on the host's time zone."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp.isoformat()} has no time zone")
    return timestamp


def utc_day(timestamp: datetime) -> date:
    """Return the UTC date of a timezone-aware datetime."""
    return require_time_zone(timestamp).astimezone(UTC).date()
