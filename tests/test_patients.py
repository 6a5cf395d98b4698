"""Unit tests for event curation, eligibility and scoring rules."""

from __future__ import annotations

from datetime import date

import pytest

from carepace import Policy, ScoreTerm
from carepace.operators.history import universe_history
from carepace.operators.outcomes import DETAIL_COLUMNS, curate_events, curate_outcomes
from carepace.operators.patients import patient_universe, with_priority
from carepace.sources import catalog
from carepace.sources.dataset import Dataset
from tests.support.compare import assert_same_rows, collect_records, values
from tests.support.rows import arrival, event, make_feeds, make_df, october, snapshot

TODAY = date(2026, 10, 21)

# One patient per case: (input feed rows, expected column values in the patient universe).
CASES = {
    "withdrew before an arrival": (
        [snapshot("", 1), snapshot("", 2, consent_sms=False), arrival("", 3)],
        {"risk_tier": "VIP", "is_eligible": False, "snapshot_ts": october(3)},
    ),
    "old consent loaded late": (
        [
            snapshot("", 1, _ingested_at=october(9)),
            snapshot("", 2, consent_sms=False, intake_batch_id=None),
        ],
        {"is_eligible": False},
    ),
    "arrived at the time of a snapshot": (
        [snapshot("", 1), arrival("", 1, risk_tier="low")],
        {"risk_tier": "VIP"},
    ),
    "reassessed after an arrival": (
        [arrival("", 1), snapshot("", 2)],
        {"risk_tier": "HIGH", "is_vip_arrival": True},
    ),
    "known only as an arrival": (
        [arrival("", 1)],
        {"is_eligible": False, "weighted_priority_score": 73.0},
    ),
    "consent unknown": ([snapshot("", consent_sms=None)], {"is_eligible": None}),
    "booked and cancelled": (
        [snapshot(""), event("a", "", "SCHEDULED", 2), event("b", "", "CANCELLED", 3)],
        {"already_scheduled": True, "is_eligible": False},
    ),
    "only rescheduled": (
        [snapshot(""), event("c", "", "RESCHEDULED")],
        {"is_eligible": True},
    ),
    "opted out elsewhere": (
        [snapshot(""), event("d", "", "\topt_out\xa0", campaign_id=None)],
        {"is_eligible": False},
    ),
    "opt-out corrected": (
        [snapshot(""), event("e", "", "OPT_OUT"), event("e", "", "REPLY", loaded=2)],
        {"has_opted_out": False},
    ),
    "tier in lower case": (
        [snapshot("", risk_tier="high")],
        {"risk_tier_rank": 2, "is_eligible": True},
    ),
    "tier with a blank": (
        [snapshot("", risk_tier=" HIGH")],
        {"risk_tier_rank": 9, "is_eligible": False},
    ),
    "risk not a number": (
        [snapshot("", risk_score_raw=float("nan"))],
        {"weighted_priority_score": 73.0},
    ),
    "visit ahead": (
        [snapshot("", risk_score_raw=None, last_pcp_visit_dt=date(2026, 10, 31))],
        {"weighted_priority_score": -2.0},
    ),
}


@pytest.fixture(scope="module")
def universe(spark) -> dict[str, dict]:
    rows = [
        row | {"patient_id": case}
        for case, (input_rows, _) in CASES.items()
        for row in input_rows
    ]
    feeds = make_feeds(
        spark,
        *(
            [row for row in rows if ts_col in row]
            for ts_col in ("intake_ts", "arrival_ts", "event_ts")
        ),
    )
    return {
        row["patient_id"]: row
        for row in collect_records(with_priority(patient_universe(feeds, TODAY)))
    }


@pytest.mark.parametrize("case", CASES)
def test_patient_universe_row_matches_expected(universe, case):
    expected = CASES[case][1]
    assert {column: universe[case][column] for column in expected} == expected


def test_deduplication_keeps_latest_valid_event_version(spark):
    raw_events = [
        event("moved back", "P", "SENT", day=5),
        event("moved back", "P", "REPLY", day=2, loaded=6),
        event("broken again", "P", "SENT"),
        event("broken again", "P", " ", loaded=6),
        event("tied", "P", "SENT", campaign_id=None),
        event("tied", "P", "UNDELIVERED", campaign_id="Z"),
    ]
    curated_df = curate_outcomes(make_df(spark, catalog.OUTCOME_FEED, raw_events))
    expected = [
        ("broken again", "SENT"),
        ("moved back", "REPLY"),
        ("tied", "UNDELIVERED"),
    ]
    assert values(curated_df, "event_id", "event_type") == expected


def test_curation_selects_same_versions_without_detail_columns(spark, folders):
    raw_df = Dataset(spark, folders["awkward"]).raw_outcomes()
    assert_same_rows(
        curate_events(raw_df.repartition(7)),
        curate_outcomes(raw_df).drop(*DETAIL_COLUMNS),
    )


def test_universe_history_matches_point_in_time_snapshots(spark, folders):
    feeds = Dataset(spark, folders["awkward"]).feeds()
    timestamps = [october(5), october(14), october(5)]
    history_df = universe_history(feeds, timestamps)
    for as_of_ts in set(timestamps):
        expected_df = patient_universe(feeds.loaded_by(as_of_ts), as_of_ts.date())
        assert_same_rows(
            history_df.where(history_df.as_of == as_of_ts).drop("as_of"), expected_df
        )


def test_custom_policy_overrides_tiers_and_weights(spark):
    policy = Policy(
        tiers=("LOW", "HIGH"),
        score_terms=(ScoreTerm("risk", "risk_score_raw", 2, cap=30),),
    )
    feeds = make_feeds(
        spark, [snapshot(tier, risk_tier=tier) for tier in ("VIP", "HIGH", "LOW")]
    )
    scored_df = with_priority(patient_universe(feeds, TODAY, policy), policy)
    assert values(
        scored_df,
        "risk_tier_rank",
        "patient_id",
        "is_eligible",
        "weighted_priority_score",
    ) == [
        (1, "LOW", True, 60.0),
        (2, "HIGH", True, 60.0),
        (9, "VIP", False, 60.0),
    ]
