"""Default campaign and run timestamps for the built-in queries."""

from __future__ import annotations

from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import DataFrame

from carepace.config import (
    DEFAULT_POLICY,
    CampaignRun,
    LateArrivalWindow,
    Policy,
    Safeguards,
    utc_day,
)
from carepace.operators.patients import (
    build_patient_profiles,
    patient_universe,
    score_patients,
)
from carepace.sources.dataset import Dataset

CAMPAIGN_ID = "CAMPAIGN_A"

LAUNCH_TIME = datetime(2026, 10, 5, 8, tzinfo=UTC)
LAST_RUN_TIME = datetime(2026, 10, 19, 8, tzinfo=UTC)
RUN_TIME = datetime(2026, 10, 21, 8, tzinfo=UTC)
NEXT_RUN_TIME = datetime(2026, 10, 26, 8, tzinfo=UTC)

FIRST_WEEK = CampaignRun(CAMPAIGN_ID, 1, LAUNCH_TIME)
THIS_WEEK = CampaignRun(CAMPAIGN_ID, 3, RUN_TIME)
NEXT_WEEK = CampaignRun(CAMPAIGN_ID, 4, RUN_TIME)

# Scheduled runs through the end of the campaign: two per remaining week.
COMING_RUNS = tuple(
    CampaignRun(CAMPAIGN_ID, week, datetime(2026, month, day, 8, tzinfo=UTC))
    for week, month, day in [
        (3, 10, 21),
        (3, 10, 23),
        (4, 10, 26),
        (4, 10, 29),
        (5, 11, 2),
        (5, 11, 5),
    ]
)

HIGH_TIER_MIN_SHARE = Fraction(1, 4)
ALL_SAFEGUARDS = Safeguards(
    reject_payloads=True,
    late_window=LateArrivalWindow(LAST_RUN_TIME),
    recheck=True,
    tier_floor=HIGH_TIER_MIN_SHARE,
)


def load_universe(
    dataset: Dataset, run_time: datetime = RUN_TIME, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the patient universe directly from the dataset's feeds, for queries without a stored Silver layer."""
    return patient_universe(dataset.feeds(), utc_day(run_time), policy)


def load_profiles(dataset: Dataset) -> DataFrame:
    """Build patient profiles. Use instead of ``load_universe`` when outcome flags and eligibility are not needed."""
    return build_patient_profiles(dataset.feeds(), utc_day(RUN_TIME))


def load_scores(
    dataset: Dataset, run_time: datetime = RUN_TIME, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Score the patients returned by ``load_universe``."""
    return score_patients(load_universe(dataset, run_time, policy), run_time, policy)
