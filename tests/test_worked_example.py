"""Hand-calculated worked example covering eligibility through backfill for 13 synthetic patients."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from carepace.operators.pacing import pacing_report, build_default_calendar
from carepace.operators.patients import patient_universe, score_patients
from carepace.operators.selection import rank_queue
from carepace.operators.vacancies import LedgerDraft, backfill_until_full
from carepace.quality.silver import universe_missing_fields
from carepace.reports.population import eligibility_funnel
from carepace.sources import catalog
from tests.support.compare import collect_records, values
from tests.support.rows import (
    CAMPAIGN,
    arrival,
    dispatch,
    event,
    make_feeds,
    make_df,
    october,
    make_campaign_run,
    score,
    snapshot,
    week,
)

FIELDS = (
    "risk_tier",
    "risk_score_raw",
    "last_pcp_visit_dt",
    "chronic_condition_count",
    "no_show_count_12m",
)
PILOT = {
    "P001": ("VIP", 95.0, date(2026, 6, 7), 4, 1),
    "P002": ("HIGH", 88.0, date(2026, 3, 9), 3, 2),
    "P003": ("HIGH", 80.0, date(2026, 9, 20), 6, 1),
    "P004": ("VIP", 92.0, date(2026, 9, 4), 5, 0),
    "P005": ("HIGH", 75.0, date(2025, 9, 1), 7, 3),
    "P006": ("HIGH", 70.0, date(2026, 5, 15), 2, 0),
    "P007": ("HIGH", 85.0, date(2026, 1, 10), 5, 2),
    "P008": ("HIGH", 72.0, date(2026, 8, 5), 1, 4),
    "P009": ("HIGH", 77.0, date(2026, 4, 30), 3, 2),
    "P010": ("HIGH", 90.0, date(2026, 2, 12), 6, 1),
    "P011": ("HIGH", 93.0, date(2026, 1, 22), 8, 2),
    "P012": ("HIGH", 90.0, date(2025, 10, 1), 7, 3),
}
INELIGIBILITY_OVERRIDES = {
    "P006": {"phone_e164": "99955501234"},
    "P007": {"do_not_contact": True},
    "P009": {"consent_sms": False},
}
INTAKE = [
    snapshot(
        patient_id,
        5,
        **dict(zip(FIELDS, attrs)),
        **INELIGIBILITY_OVERRIDES.get(patient_id, {}),
    )
    for patient_id, attrs in PILOT.items()
]
EVENTS = [
    event("1", "P001", "SENT", 6),
    event("2", "P002", "SENT", 6),
    event("3", "P010", "OPT_OUT", 7),
    event("4", "P011", "SCHEDULED", 7),
    event("5", "P004", "OPT_OUT", 14),
]


def get_ranked_queue(universe_df) -> list[tuple[str, float]]:
    queue_df = rank_queue(score_patients(universe_df, october(5)))
    rounded_df = queue_df.withColumn("score", F.round("weighted_priority_score", 2))
    return [
        row[1:] for row in values(rounded_df, "selected_rank", "patient_id", "score")
    ]


def test_eligibility_and_ranking_on_launch_day(spark):
    universe_df = patient_universe(make_feeds(spark, INTAKE), date(2026, 10, 5))
    assert tuple(eligibility_funnel(universe_df).first()) == (12, 9, 1, 1, 1, 0, 0)
    expected_ids = [
        "P001",
        "P004",
        "P012",
        "P005",
        "P011",
        "P010",
        "P002",
        "P008",
        "P003",
    ]
    assert get_ranked_queue(universe_df) == list(
        zip(expected_ids, [67.7, 48.6, 115.35, 108.6, 94.95, 88.85, 82.5, 45.4, 40.35])
    )


def test_eligibility_and_ranking_after_two_weeks_of_events(spark):
    universe_df = patient_universe(
        make_feeds(spark, INTAKE, [arrival("P013", 13)], EVENTS), date(2026, 10, 19)
    )
    assert tuple(eligibility_funnel(universe_df).first()) == (13, 6, 1, 1, 2, 2, 1)
    expected_ids = ["P001", "P012", "P005", "P002", "P008", "P003"]
    assert get_ranked_queue(universe_df) == list(
        zip(expected_ids, [70.5, 115.35, 108.6, 85.3, 48.2, 43.15])
    )
    assert values(universe_missing_fields(universe_df), "patient_id") == ["P013"]


def test_eligibility_and_ranking_after_new_patient_intake(spark):
    new_patient = snapshot("P013", 5, **dict(zip(FIELDS, ("VIP", 99.0, None, 6, 1))))
    universe_df = patient_universe(
        make_feeds(spark, [*INTAKE, new_patient], [], EVENTS[:4]), date(2026, 10, 5)
    )
    assert tuple(eligibility_funnel(universe_df).first()) == (13, 8, 1, 1, 1, 1, 1)
    assert get_ranked_queue(universe_df)[:4] == [
        ("P013", 118.9),
        ("P001", 67.7),
        ("P004", 48.6),
        ("P012", 115.35),
    ]

    days_since_visit = {
        "P001": 120,
        "P002": 210,
        "P003": 14,
        "P004": 30,
        "P005": 365,
        "P008": 60,
        "P012": 365,
        "P013": 365,
    }
    days_override_col = F.map_from_arrays(
        F.lit(list(days_since_visit)), F.lit(list(days_since_visit.values()))
    )[F.col("patient_id")]
    expected_ids = ["P013", "P001", "P004", "P012", "P005", "P002", "P008", "P003"]
    expected_scores = [118.9, 67.7, 48.4, 115.35, 108.6, 82.5, 45.2, 40.15]
    assert get_ranked_queue(
        universe_df.withColumn("days_since_pcp_visit", days_override_col)
    ) == list(zip(expected_ids, expected_scores))


def test_default_calendar_allocates_200_per_week(spark):
    calendar_df = build_default_calendar(spark, CAMPAIGN, date(2026, 10, 5))
    assert collect_records(calendar_df) == [
        week(week_number, 200, 200 * week_number) for week_number in range(1, 6)
    ]


@pytest.mark.parametrize(
    ("reserved_in", "expected"), [(2, (20, 220, 20)), (1, (200, 220, 200))]
)
def test_week_two_remaining_capacity_after_180_reservations(
    spark, reserved_in, expected
):
    ledger_df = make_df(
        spark,
        catalog.LEDGER,
        [dispatch(f"P{rank}", "SENT", rank, reserved_in) for rank in range(180)],
    )
    report_df = pacing_report(
        make_df(spark, catalog.WEEKS, [week(2, 200, 400)]), ledger_df
    )
    assert values(
        report_df, "weekly_remaining", "cumulative_remaining", "selection_limit"
    ) == [expected]


def test_late_opt_out_is_backfilled_with_next_ranked_patient(spark):
    ranked_ids = ["P013", "P004", "P012", "P005", "P008"]
    scores_df = make_df(
        spark,
        catalog.SCORES,
        [score(patient_id, -index) for index, patient_id in enumerate(ranked_ids)],
    )
    ledger_df = make_df(
        spark,
        catalog.LEDGER,
        [
            dispatch(patient_id, "PLANNED", rank)
            for rank, patient_id in enumerate(ranked_ids[:4], 1)
        ],
    )
    opt_out = {"patient_id": "P004", "suppression_reason": "OPT_OUT_RECEIVED_PRE_SEND"}
    weeks_df = make_df(spark, catalog.WEEKS, [week(1, 4, 4)])
    suppressions_df = make_df(spark, catalog.LATE_SUPPRESSIONS, [opt_out])

    resolved_df = backfill_until_full(
        LedgerDraft.open(ledger_df),
        scores_df,
        weeks_df,
        suppressions_df,
        make_campaign_run(1),
    ).rows
    assert values(
        resolved_df, "selected_rank", "patient_id", "send_status", "suppression_reason"
    ) == [
        (1, "P013", "SENT", None),
        (2, "P004", "SUPPRESSED", "OPT_OUT_RECEIVED_PRE_SEND"),
        (3, "P012", "SENT", None),
        (4, "P005", "SENT", None),
        (5, "P008", "SENT", None),
    ]
