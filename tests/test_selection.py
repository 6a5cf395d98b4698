"""Tests for patient selection within the weekly and cumulative caps, backfill and VIP displacement."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from carepace.operators.selection import (
    new_dispatches,
    plan_campaign,
    plan_week,
    select_with_tier_floor,
)
from carepace.operators.vacancies import (
    LedgerDraft,
    backfill,
    backfill_until_full,
    displace_for_vips,
)
from carepace.sources import catalog
from tests.support.compare import assert_same_rows, collect_records, values
from tests.support.rows import (
    CAMPAIGN,
    dispatch,
    make_df,
    make_campaign_run,
    score,
    week,
)


def make_ranked_scores(spark, patient_ids):
    """Build scores that rank the patients in the given order. IDs starting with V get the VIP tier."""
    rows = [
        score(patient_id, -rank, "VIP" if patient_id.startswith("V") else "HIGH")
        for rank, patient_id in enumerate(patient_ids)
    ]
    return make_df(spark, catalog.SCORES, rows)


def make_ledger_df(spark, *rows):
    return make_df(spark, catalog.LEDGER, rows)


def make_weeks_df(spark, *rows):
    return make_df(spark, catalog.WEEKS, rows)


def test_plan_week_excludes_patients_already_in_campaign_unless_failed_or_suppressed(
    spark,
):
    statuses = {
        "a": "SENT",
        "b": "PLANNED",
        "c": "DISPLACED",
        "d": "FAILED",
        "e": "SUPPRESSED",
    }
    ledger_df = make_ledger_df(
        spark,
        *(dispatch(*row) for row in statuses.items()),
        dispatch("f", "SENT", campaign_id="other"),
    )
    selected_df = plan_week(
        make_ranked_scores(spark, "abcdefg"),
        ledger_df,
        make_weeks_df(spark, week(2, 9, 5)),
        make_campaign_run(2),
    )
    assert values(selected_df, "selected_rank", "patient_id") == [
        (1, "d"),
        (2, "e"),
        (3, "f"),
    ]


def test_plan_week_is_empty_for_week_outside_calendar(spark):
    assert plan_week(
        make_ranked_scores(spark, "ab"),
        make_ledger_df(spark),
        make_weeks_df(spark, week(1, 9, 9)),
        make_campaign_run(6),
    ).isEmpty()


def test_dispatch_ids_are_deterministic_and_do_not_collide_with_existing_rows(spark):
    scores_df = make_ranked_scores(spark, "ab")
    weeks_df = make_weeks_df(spark, week(1, 2, 2))
    planned_df = plan_week(
        scores_df, make_ledger_df(spark), weeks_df, make_campaign_run(1)
    )
    assert_same_rows(
        plan_week(
            scores_df.repartition(3),
            make_ledger_df(spark),
            weeks_df,
            make_campaign_run(1),
        ),
        planned_df,
    )

    failed_df = make_ledger_df(
        spark, *(row | {"send_status": "FAILED"} for row in collect_records(planned_df))
    )
    replanned_df = plan_week(scores_df, failed_df, weeks_df, make_campaign_run(1))
    assert (
        len({*values(planned_df, "dispatch_id"), *values(replanned_df, "dispatch_id")})
        == 4
    )
    assert new_dispatches(replanned_df, failed_df, make_campaign_run(1)).isEmpty()


@settings(max_examples=4, deadline=None, database=None)
@example(caps=[(3, 3), (4, 2), (0, 9), (4, 6)], pool=9)
@given(
    caps=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 10)), max_size=4),
    pool=st.integers(0, 10),
)
def test_plan_campaign_matches_weekly_planning_and_respects_both_caps(
    spark, caps, pool
):
    scores_df = make_ranked_scores(spark, [f"P{i}" for i in range(pool)])
    weeks_df = make_weeks_df(
        spark,
        *(week(week_num, *week_caps) for week_num, week_caps in enumerate(caps, 1)),
    )
    ledger_rows: list[dict] = []
    for week_num, (weekly_cap, cumulative_cap) in enumerate(caps, 1):
        selected = collect_records(
            plan_week(
                scores_df,
                make_ledger_df(spark, *ledger_rows),
                weeks_df,
                make_campaign_run(week_num),
            )
        )
        assert len(selected) == max(
            0,
            min(weekly_cap, cumulative_cap - len(ledger_rows), pool - len(ledger_rows)),
        )
        ledger_rows += selected
    assert len({row["patient_id"] for row in ledger_rows}) == len(ledger_rows)
    campaign_plan_df = plan_campaign(scores_df, weeks_df, CAMPAIGN)
    assert_same_rows(
        campaign_plan_df,
        make_ledger_df(spark, *ledger_rows).select(campaign_plan_df.columns),
    )


@pytest.mark.parametrize(
    ("waiting", "chosen", "by_floor"),
    [
        ("V1 V2 V3 V4 V5 a b c", "V1 V2 V3 a b", ["a", "b"]),
        ("V1 V2 V3 V4 V5 a", "V1 V2 V3 V4 a", ["a"]),
        ("V1 a b c d e", "V1 a b c d", []),
    ],
)
def test_tier_floor_reserves_slots_only_as_needed(spark, waiting, chosen, by_floor):
    weeks_df = make_weeks_df(spark, week(1, 5, 5))
    result_df = select_with_tier_floor(
        make_ranked_scores(spark, waiting.split()),
        make_ledger_df(spark),
        weeks_df,
        make_campaign_run(1),
        Fraction(1, 4),
    )
    assert values(result_df, "selected_rank", "patient_id") == list(
        enumerate(chosen.split(), 1)
    )
    assert values(result_df.where("by_floor"), "patient_id") == by_floor


def test_backfill_skips_patient_who_vacated_the_slot(spark):
    scores_df = make_ranked_scores(spark, "abcd")
    weeks_df = make_weeks_df(spark, week(1, 2, 2))
    draft = LedgerDraft.open(
        make_ledger_df(spark, dispatch("a", "FAILED", 1), dispatch("b", "SENT", 2))
    )
    backfilled = backfill(draft, scores_df, weeks_df, make_campaign_run(1))
    assert values(backfilled.working, "patient_id", "selected_rank", "send_status") == [
        ("c", 3, "PLANNED")
    ]
    assert_same_rows(
        backfill(backfilled, scores_df, weeks_df, make_campaign_run(1)).rows,
        backfilled.rows,
    )


@pytest.mark.parametrize(
    ("vips", "displaced"),
    [
        (1, []),
        (2, ["unscored"]),
        (3, ["twice", "unscored"]),
        (9, ["best", "twice", "twice", "unscored"]),
    ],
)
def test_vips_fill_open_slots_before_displacing_lowest_scores(spark, vips, displaced):
    ledger_df = make_ledger_df(
        spark,
        dispatch("sent", "SENT", 1, weighted_priority_score=0.0),
        dispatch("V now", "PLANNED", 2, weighted_priority_score=0.0),
        dispatch(
            "vip then", "PLANNED", 3, weighted_priority_score=0.0, risk_tier="VIP"
        ),
        dispatch("best", "PLANNED", 4, weighted_priority_score=90.0),
        *[dispatch("twice", "PLANNED", 5, weighted_priority_score=10.0)] * 2,
        dispatch("unscored", "PLANNED", 6, weighted_priority_score=None),
    )
    scores_df = make_ranked_scores(
        spark, ["V now", *(f"V{i}" for i in range(vips)), "not a vip"]
    )
    result_df = displace_for_vips(
        LedgerDraft.open(ledger_df),
        scores_df,
        make_weeks_df(spark, week(1, 8, 8)),
        make_campaign_run(1),
    ).rows
    assert (
        values(result_df.where("send_status = 'DISPLACED'"), "patient_id") == displaced
    )
    expected_vips = [(f"V{i}", 7 + i) for i in range(1 + len(displaced))]
    assert (
        values(result_df.where("added_in > 0"), "patient_id", "selected_rank")
        == expected_vips
    )


def test_displacement_is_noop_for_week_outside_calendar(spark):
    draft = LedgerDraft.open(make_ledger_df(spark, dispatch("a", "PLANNED")))
    assert_same_rows(
        displace_for_vips(
            draft,
            make_ranked_scores(spark, "V"),
            make_weeks_df(spark),
            make_campaign_run(1),
        ).rows,
        draft.rows,
    )


@settings(max_examples=3, deadline=None, database=None)
@example(slots=1, listed=[True] * 70 + [False, False])
@example(slots=3, listed=[True] * 10)
@given(slots=st.integers(0, 6), listed=st.lists(st.booleans(), min_size=5, max_size=40))
def test_backfill_until_full_matches_iterative_backfill(spark, slots, listed):
    expected, open_slots, iteration = [], slots, 0
    while batch := listed[len(expected) :][:open_slots]:
        iteration += 1
        expected += [
            ("SUPPRESSED" if is_suppressed else "SENT", iteration)
            for is_suppressed in batch
        ]
        open_slots = sum(batch)

    patient_ids = [f"P{i}" for i in range(len(listed))]
    suppressions = [
        {"patient_id": patient_id}
        for patient_id, is_suppressed in zip(patient_ids, listed)
        if is_suppressed
    ]
    draft = backfill_until_full(
        LedgerDraft.open(make_ledger_df(spark)),
        make_ranked_scores(spark, patient_ids),
        make_weeks_df(spark, week(1, slots, 99)),
        make_df(spark, catalog.LATE_SUPPRESSIONS, suppressions),
        make_campaign_run(1),
    )
    assert values(
        draft.rows, "selected_rank", "patient_id", "send_status", "added_in"
    ) == [(i + 1, patient_ids[i], *outcome) for i, outcome in enumerate(expected)]
