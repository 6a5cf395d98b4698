"""Query tests on small inputs with hand-computed results, focusing on ties, nulls and boundary values."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from carepace.queries import all_queries
from tests.support.compare import values
from tests.support.rows import (
    CAMPAIGN,
    arrival,
    dispatch,
    event,
    october,
    response,
    snapshot,
    week,
    write_dataset,
)

TABLE_NAMES = {
    "intake": "patient_api_intake",
    "vip": "vip_arrivals",
    "events": "outreach_outcomes_raw",
    "weeks": "dim_campaign_week",
    "ledger": "fact_campaign_dispatch",
    "facts": "fact_appointment_outcome",
    "responses": "vendor_responses",
}
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def expect(spark, tmp_path):
    """Run a query on the given tables and assert that the named columns match the expected rows, ignoring order."""

    def assert_query_result(
        query_name: str, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        data_dir = write_dataset(
            tmp_path / query_name,
            {TABLE_NAMES[alias]: rows for alias, rows in tables.items()},
        )
        assert Counter(
            values(all_queries()[query_name](spark, data_dir), *columns.split())
        ) == Counter(expected)

    return assert_query_result


def test_open_campaigns_select_patients_independently(expect):
    ledger = [
        dispatch("a", "DISPLACED"),
        dispatch("b", "FAILED", week_num=4),
        dispatch(None, "SENT"),
    ]
    expect(
        "plan_open_campaigns",
        "campaign_id selected_rank patient_id",
        [
            (CAMPAIGN, 1, "z"),
            (CAMPAIGN, 2, "b"),
            ("B", 1, "z"),
            ("B", 2, "a"),
            ("B", 3, "b"),
            ("B", 4, "c"),
        ],
        intake=[
            *map(snapshot, "cba"),
            snapshot("z", risk_tier="VIP", risk_score_raw=0.0),
        ],
        weeks=[
            week(4, 9, 3),
            week(4, 9, 9, "B"),
            week(4, 0, 9, "FULL"),
            week(3, 9, 9, "OVER"),
        ],
        ledger=ledger,
    )


def test_recheck_returns_highest_priority_suppression_reason(expect):
    violations = {"do_not_contact": True, "consent_sms": None, "phone_e164": None}
    reasons = [
        "OPT_OUT_RECEIVED_PRE_SEND",
        "ALREADY_SCHEDULED",
        "DO_NOT_CONTACT",
        "NO_CONSENT",
        "INVALID_PHONE",
    ]
    expect(
        "recheck_suppressions",
        "patient_id send_status suppression_reason",
        [(patient, "SUPPRESSED", reason) for patient, reason in zip("abcde", reasons)]
        + [(patient, "SUPPRESSED", "INELIGIBLE") for patient in ("f", "unknown", None)]
        + [("g", "PLANNED", None)],
        intake=[
            *(snapshot(patient, **violations) for patient in "abc"),
            snapshot("d", consent_sms=None, phone_e164=None),
            snapshot("e", phone_e164=None, risk_tier="LOW"),
            snapshot("f", do_not_contact=None),
            snapshot("g"),
        ],
        events=[
            event("1", "a", "SCHEDULED"),
            event("2", "a", "OPT_OUT"),
            event("3", "b", "SCHEDULED"),
        ],
        ledger=[
            *(
                dispatch(patient, "PLANNED")
                for patient in [*"abcdefg", "unknown", None]
            ),
            dispatch("a", "SENT"),
        ],
    )


def test_any_accepted_response_marks_message_sent(expect):
    attempts = [
        ("a-1", 500, 6),
        ("a-1", 202, 7),
        ("a-1", 200, 8),
        ("a-1", 500, 8),
        ("b-1", 201, 6),
        ("b-1", None, 7),
    ]
    expect(
        "classify_send_results",
        "patient_id status attempts accepted_ts",
        [("a", "SENT", 3, october(7)), ("b", "FAILED", 2, None)],
        ledger=[
            *[dispatch("a", "SUPPRESSED")] * 2,
            dispatch("b", "PLANNED"),
            dispatch("c", "SENT", dispatch_id=None),
        ],
        responses=[
            *(response(*attempt) for attempt in attempts),
            response(None, 200),
            response("unknown", 200),
        ],
    )


def test_reserved_counts_and_limiting_capacity_rule(expect):
    ledger = [
        dispatch("a", status)
        for status in ("SENT", "SENT", "PLANNED", "FAILED", "sent", None)
    ]
    ledger += [
        dispatch("b", "SUPPRESSED", week_num=2),
        dispatch("c", "SENT", week_num=None),
    ]
    expect(
        "weekly_reserved",
        "week_num reserved_or_sent",
        [(1, 3), (2, 0), (None, 1)],
        ledger=ledger,
    )
    expect(
        "week_progress",
        "week_num planned_sends sent_count failed_count suppressed_count remaining_capacity capacity_rule",
        [
            (1, 1, 2, 1, 0, -1, "WEEKLY"),
            (2, 0, 0, 0, 1, 1, "CUMULATIVE"),
            (3, 0, 0, 0, 0, 2, "WEEKLY"),
        ],
        ledger=ledger,
        weeks=[week(1, 2, 2), week(2, 2, 4), week(3, 2, 5)],
    )


def test_consent_is_evaluated_as_of_dispatch_time(expect):
    expect(
        "consent_at_dispatch_audit",
        "patient_id finding",
        [
            ("a", "OPTED_OUT"),
            ("b", "NO_INTAKE"),
            ("c", "DO_NOT_CONTACT"),
            ("d", "NO_CONSENT"),
        ]
        + [("e", "INVALID_PHONE")] * 2,
        ledger=[
            *(dispatch(patient, "SENT") for patient in [*"abcdeef", None]),
            dispatch("g", "PLANNED"),
        ],
        intake=[
            snapshot("b", intake_ts=october(5) + ONE_MICROSECOND),
            snapshot("c", do_not_contact=None, consent_sms=False),
            snapshot("d", 5),
            snapshot("d", 5, consent_sms=None, _ingested_at=october(20)),
            snapshot("e", phone_e164="0"),
            snapshot("f"),
            snapshot("f", 6, consent_sms=False),
        ],
        events=[
            event("1", "a", "OPT_OUT", 5, campaign_id="B"),
            event("2", "f", "OPT_OUT", event_ts=october(5) + ONE_MICROSECOND),
        ],
    )


def test_tied_ranks_share_cumulative_capacity_and_nulls_sort_last(expect):
    week_two_rows = [
        ("a", "SENT", 1),
        ("b", "PLANNED", 1),
        ("c", "FAILED", 3),
        ("d", "SENT", None),
    ]
    expect(
        "dispatch_audit",
        "patient_id cumulative_capacity_used remaining_capacity_after_selection is_backfill_candidate selection_basis",
        [
            ("v", 1, 1, True, "VIP_PRIORITY"),
            ("a", 3, 0, False, "RANKED"),
            ("b", 3, 0, False, "RANKED"),
            ("c", 3, 0, True, "BACKFILL"),
            ("d", 4, -1, False, "RANKED"),
        ],
        weeks=[week(1, 2, 2), week(2, 2, 4)],
        ledger=[dispatch("v", "SENT", 9, risk_tier="VIP"), dispatch("x", "SENT", 1, 0)]
        + [dispatch(*row, 2) for row in week_two_rows],
    )


def test_replacements_rank_strictly_after_suppressed_dispatch(expect):
    suppressed = [
        dispatch(patient, "SUPPRESSED", rank)
        for patient, rank in [("a", 2), ("a", 2), ("b", 7), ("c", None)]
    ]
    reserved = [
        dispatch(patient, "SENT", rank)
        for patient, rank in zip("uyxxzw", [2, 4, 4, 4, 7, None])
    ]
    ledger = [
        *suppressed,
        *reserved,
        dispatch("f", "FAILED", 3),
        dispatch("g", "SENT", 9, week_num=2),
    ]
    expect(
        "replacement_counts",
        "patient_id replacement_count",
        [("a", 4), ("b", 0), ("c", 0)],
        ledger=ledger,
    )
    pairs = [("a", "x", 4), ("b", None, None), ("c", None, None)]
    expect(
        "replacement_pairs",
        "patient_id replacement_patient_id replacement_rank",
        pairs,
        ledger=ledger,
    )


def test_reconciliation_deduplicates_events_but_not_ledger_rows(expect):
    expect(
        "reconcile_sends_with_events",
        "patient_id ledger_sent event_sent mismatch",
        [
            ("b", 2, 1, "COUNT_DIFFERS"),
            ("c", 1, 0, "NO_EVENT"),
            ("d", 0, 1, "NOT_IN_LEDGER"),
        ],
        ledger=[
            *(dispatch(patient, "SENT") for patient in [*"abbc", None]),
            dispatch("d", "PLANNED"),
        ],
        events=[
            *(event(patient, patient, " sent") for patient in "aabd"),
            event("c", "c", "SENT", campaign_id=None),
        ],
    )


def test_eligibility_changes_apply_ingestion_cutoff_to_baseline_only(expect):
    expect(
        "eligibility_changes",
        "patient_id change_type earlier_tier current_tier",
        [
            ("new", "ENTERED", None, "HIGH"),
            ("gone", "LEFT", "HIGH", "HIGH"),
            ("risen", "RETIERED", "HIGH", "VIP"),
        ],
        intake=[
            *map(snapshot, ["gone", "risen"]),
            snapshot("edge", _ingested_at=october(5)),
            snapshot("new", _ingested_at=october(5) + ONE_MICROSECOND),
            snapshot(
                "gone",
                9,
                consent_sms=None,
                _ingested_at=datetime(9999, 12, 31, 12, tzinfo=UTC),
            ),
        ],
        vip=[arrival("risen", 9), arrival("unreachable", 9)],
    )


def test_events_are_aggregated_by_utc_date_and_calendar_week(expect):
    events = [
        event("1", "a", "REPLY", 4),
        event("1", "a", "sent", 11, loaded=12),
        *(
            event(event_id, "a", "SCHEDULED", event_ts=october(12, 0) - ONE_MICROSECOND)
            for event_id in "23"
        ),
        event("4", "a", "OPT_OUT", event_ts=october(12, 0)),
        event("5", "a", "DELIVERED", 12, campaign_id=None),
    ]
    sunday = date(2026, 10, 11)
    monday = date(2026, 10, 12)
    expect(
        "daily_outcome_report",
        "campaign_id event_date event_count sends opt_outs opt_out_rate booking_rate",
        [
            (CAMPAIGN, sunday, 3, 1, 0, 0, 2),
            (CAMPAIGN, monday, 1, 0, 1, None, None),
            (None, monday, 1, 0, 0, None, None),
        ],
        events=events,
    )
    expect(
        "weekly_outcome_report",
        "week_num sends replies opt_outs bookings booking_rate",
        [(1, 1, 0, 0, 2, 2), (2, 0, 0, 1, 0, None), (3, 0, 0, 0, 0, None)],
        events=events,
        weeks=[week(week_num, 1, 9) for week_num in (1, 2, 3)],
    )


def test_only_status_codes_200_and_202_count_as_delivered(expect):
    codes = [
        ("a", " 202 "),
        ("a", "0200"),
        ("a", ""),
        ("b", "timeout"),
        ("unknown", "200"),
    ]
    expect(
        "deliverability_report",
        "is_valid_phone coded_events failed_events failure_rate",
        [(True, 2, 1, 0.5), (False, 1, 1, 1), (None, 1, 0, 0)],
        intake=[snapshot("a"), snapshot("b", phone_e164=None)],
        events=[
            event(code, patient, "SENT", vendor_status_code=code)
            for patient, code in codes * 2
        ],
    )


def test_scorecard_counts_distinct_messaged_patients(expect):
    expect(
        "campaign_scorecard",
        "campaign_id target_count patients_sent patients_displaced patients_booked patients_opted_out attainment",
        [(CAMPAIGN, 4, 2, 1, 1, 0, 0.5), ("B", 0, 0, 0, 0, 0, None)],
        weeks=[week(1, 9, 9), week(2, 9, 4), week(1, 0, 0, "B")],
        ledger=[
            *(dispatch(patient, "SENT") for patient in ["a", "a", "b", None]),
            dispatch("c", "DISPLACED"),
        ],
        events=[
            *(event(n, p, "SCHEDULED") for n, p in zip("123", "aac")),
            event("4", "b", "OPT_OUT", campaign_id="B"),
        ],
    )


def test_conversion_is_grouped_by_score_band_at_selection(expect):
    scores = {"a": 19.99, "b": 10.0, "c": -0.5, "d": float("nan"), "e": None}
    expect(
        "conversion_by_priority",
        "score_band sent_count booked_count opted_out_count booking_rate",
        [(10, 2, 1, 0, 0.5), (-10, 1, 0, 1, 0), (None, 2, 0, 0, 0)],
        ledger=[
            dispatch(patient, "SENT", weighted_priority_score=score)
            for patient, score in scores.items()
        ],
        events=[
            event("1", "a", "SCHEDULED", 5),
            event("2", "b", "SCHEDULED", 4),
            event("3", "c", "OPT_OUT", 9),
        ],
    )


def test_last_touch_booking_attribution_breaks_ties_by_smallest_id(expect):
    tied = [
        dispatch("a", "SENT", dispatch_id=key, campaign_id=campaign)
        for key, campaign in ["yB", "xD", "xC"]
    ]
    expect(
        "booking_attribution",
        "event_id dispatch_id credited_campaign_id hours_to_booking",
        [("before", None, None, None), ("at", "x", "C", 0), ("after", "x", "C", 48)],
        ledger=[
            *tied,
            dispatch("a", "SENT", dispatch_id=None),
            dispatch("a", "FAILED", dispatch_ts=october(6)),
        ],
        events=[
            event(event_id, "a", "SCHEDULED", day)
            for event_id, day in [("before", 4), ("at", 5), ("after", 7)]
        ],
    )


def test_appointment_state_reflects_latest_fact(expect):
    updates = [
        ("2", "RESCHEDULED", 3, "A"),
        ("10", "RESCHEDULED", 4, "A"),
        ("9", "CANCELLED", 4, "A"),
    ]
    updates += [("5", "CANCELLED", 2, "a"), ("6", "SCHEDULED", 2, None)]
    expect(
        "appointment_current_state",
        "appointment_id status status_ts appointment_dt first_booked_ts reschedule_count",
        [
            ("A", "CANCELLED", october(4), None, october(1), 2),
            ("a", "CANCELLED", october(2), None, None, 0),
        ],
        facts=[
            event(
                None,
                "p",
                "SCHEDULED",
                outcome_id="1",
                appointment_id="A",
                appointment_dt=october(20),
            )
        ],
        events=[
            event(event_id, "p", status, day, appointment_id=appt_id)
            for event_id, status, day, appt_id in updates
        ],
    )


def test_groups_of_fewer_than_eleven_patients_are_masked(expect):
    expect(
        "protected_reporting_summary",
        "week_start status patients is_masked",
        [
            (date(2026, 10, 5), "SENT", 11, False),
            (date(2026, 10, 5), "OTHER", None, True),
        ],
        ledger=[
            dispatch(str(i), "SENT", dispatch_ts=october(5 + i % 7)) for i in range(11)
        ]
        + [dispatch(str(i % 10), "free text") for i in range(20)],
    )


def test_row_is_late_when_ingestion_lag_exceeds_24_hours(expect):
    expect(
        "feed_freshness",
        "feed load_date row_count late_count max_lag_hours days_since_previous_load",
        [
            ("intake", date(2026, 10, 2), 2, 1, 25, None),
            ("intake", date(2026, 10, 5), 1, 0, None, 3),
            ("vip", date(2026, 10, 1), 1, 0, -24, None),
        ],
        intake=[
            *(snapshot("a", _ingested_at=october(2, hour)) for hour in (8, 9)),
            snapshot(None, 5, intake_ts=None),
        ],
        vip=[arrival("a", 2, _ingested_at=october(1))],
    )


def test_union_keeps_one_row_per_patient_per_feed(expect):
    expect(
        "union_feeds",
        "patient_id feed snapshot_ts risk_tier consent_sms",
        [
            ("a", "intake", october(3), "LOW", True),
            ("a", "vip", october(2), "VIP", None),
        ],
        intake=[
            snapshot("a", 3, risk_tier="low"),
            snapshot("a", 1, _ingested_at=october(9)),
            snapshot(None),
        ],
        vip=[arrival("a", 1), arrival("a", 2)],
    )


def test_payload_validation_reports_verdict_and_invalid_fields(expect):
    # All payloads, including the malformed ones, are synthetic test data.
    contact = '"consent_sms": true, "do_not_contact": false'
    cases = [
        (None, "NO_PAYLOAD", None),
        *(
            (payload, "MALFORMED", None)
            for payload in ("", "null", "[{}]", '{"patient_id":')
        ),
        (
            f'{{"phone_e164": 9, "Patient_id": "a", "risk_tier": "", {contact}}}',
            "INCOMPLETE",
            "patient_id,phone_e164",
        ),
        (
            f'{{"phone_e164": "", "patient_id": "a", "risk_tier": null, {contact}}}',
            "INCOMPLETE",
            "risk_tier",
        ),
        (
            f' {{"phone_e164": "", "patient_id": "a", "risk_tier": "", {contact}, "more": 1}}',
            "VALID",
            None,
        ),
    ]
    expect(
        "validate_intake_payloads",
        "patient_id verdict bad_fields",
        [(str(i), *case[1:]) for i, case in enumerate(cases)],
        intake=[snapshot(str(i), payload_json=case[0]) for i, case in enumerate(cases)],
    )


def test_detects_duplicate_dispatch_ids_and_missing_vip_keys(expect):
    ids = [
        ("a", "x"),
        ("b", "x"),
        ("b", "x"),
        (None, ""),
        (None, ""),
        ("c", "X"),
        ("d", None),
        ("e", None),
    ]
    ledger = [
        dispatch(patient, "SENT", dispatch_id=dispatch_id)
        for patient, dispatch_id in ids
    ]
    expect(
        "dq_dispatch_id_duplicates",
        "dispatch_id dup_count patient_count",
        [("x", 3, 2), ("", 2, 0)],
        ledger=ledger,
    )
    vip = [
        arrival("a", arrival_batch_id="", risk_tier=None),
        arrival("b"),
        arrival(None, arrival_ts=None),
    ]
    expect(
        "dq_vip_missing_keys",
        "patient_id arrival_ts",
        [("b", october(1)), (None, None)],
        vip=vip,
    )


def test_each_patient_gets_first_matching_selection_decision(expect):
    expect(
        "explain_selection",
        "patient_id decision queue_position ineligible_reason evidence_event_id",
        [
            ("a", "ALREADY_SENT", None, "ALREADY_SCHEDULED", "1"),
            ("b", "DISPLACED", None, None, None),
            ("c", "INELIGIBLE", None, "OPT_OUT_RECEIVED_PRE_SEND", "10"),
            ("d", "CHOSEN", 1, None, None),
            ("e", "WAITING", 2, None, None),
        ],
        intake=list(map(snapshot, "abcde")),
        events=[event("1", "a", "SCHEDULED"), event("2", "c", "SCHEDULED")]
        + [event(event_id, "c", "OPT_OUT", 3) for event_id in ("9", "10")],
        ledger=[
            dispatch("a", "PLANNED"),
            dispatch("a", "SENT"),
            dispatch("b", "DISPLACED"),
            dispatch("d", "FAILED"),
        ],
        weeks=[week(4, 1, 9)],
    )


def test_recurring_state_starts_new_validity_period(expect):
    states = [
        (2, "HIGH", True),
        (4, "VIP", True),
        (5, "HIGH", None),
        (6, "HIGH", True),
        (8, "HIGH", False),
    ]
    end_times = [*(october(day) for day, _, _ in states[1:]), None]
    expect(
        "patient_state_history",
        "patient_id valid_from valid_to risk_tier is_eligible",
        [
            ("a", october(day), valid_to, *state)
            for (day, *state), valid_to in zip(states, end_times)
        ]
        + [
            ("b", october(3), None, "HIGH", False),
            ("c", october(1), None, "VIP", False),
        ],
        intake=[*(snapshot("a", day) for day in (2, 3, 6)), snapshot("b", 3)]
        + [snapshot("a", 4, risk_tier="LOW"), snapshot("a", 5, consent_sms=None)],
        vip=[arrival("a", 4), arrival("c")],
        events=[
            *(
                event(patient, patient, "OPT_OUT", day)
                for patient, day in [("a", 8), ("b", 1), ("unknown", 1)]
            ),
            event("corrected", "a", "SCHEDULED", 7),
            event("corrected", "a", "REPLY", 7, loaded=9),
        ],
    )
