"""Small random tables generated from low-cardinality values, so ties, nulls, duplicates and boundary cases are common.

All data is synthetic, including the deliberately malformed phone numbers, payloads and CSV lines.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests.support.rows import (
    CAMPAIGN,
    PHONE,
    arrival,
    dispatch,
    event,
    october,
    response,
    snapshot,
    week,
)

NAN, INFINITY = float("nan"), float("inf")
PATIENTS = [f"P{number:03d}" for number in range(260)] + [
    "",
    " P001",
    "p001",
    "Pé",
    "PＡ",
    "P\U0001f600",
]
CAMPAIGNS = [CAMPAIGN, "B", "C", "D", "campaign_a", "", None]
PHONES = [
    None,
    "",
    PHONE[1:],
    f"{PHONE}\n",
    f" {PHONE}",
    "+0995550123",
    "+9995550",
    "+９９９５５５０１２３",
]
TIERS = ["VIP", "VIP", "vip", "high", " HIGH", "LOW", "", None]
EVENT_TYPES = [
    "OPT_OUT",
    "\topt_out",
    "SCHEDULED",
    " Scheduled\xa0",
    "RESCHEDULED",
    "CANCELLED",
    "reply　",
    " ",
    "",
    None,
]
STATUSES = ["PLANNED", "PLANNED", "SENT", "SENT", "FAILED", "SUPPRESSED", "DISPLACED"]
PAYLOADS = [
    '{"patient_id":"P","risk_tier":"","consent_sms":true,"do_not_contact":false,"phone_e164":"+9","extra":[1]}',
    ' {"patient_id":7,"risk_tier":null,"consent_sms":"true","do_not_contact":0,"Phone_e164":"+9"}',
    '{"nested":{"patient_id":"P"},"risk_tier":["HIGH"],"consent_sms":false}',
    *['{"patient_id":"P', "{}", "[{}]", "null", '"text"', "", None],
]
LINES = {
    "intake": [
        "b,2026-10-20T08:00:00Z,{patient},CHARTS,high,91.5,true,false,+99955501234,2026-01-31,3,-1,es",
        ',,{patient},"a, ""b""",,,,,,,,,',
        "b,2026-02-30T08:00:00Z,{patient},,,,,,,,,,",
        "b,,{patient},,,,maybe,,,,,,",
        "b,,{patient},,,,,,,,1.5,,",
    ],
    "vip": [
        'b,2026-10-20T09:00:00Z,{patient},vip," lives alone, ""très"" frail \\ "',
        "b,soon,{patient},,",
        ",,,,",
    ],
    "outcomes": [
        "L{patient},2026-10-20T23:59:59Z,{patient},B, opt_out ,,200,,",
        "E1,2026-10-20T00:00:00Z,{patient},,SCHEDULED,,,A1,2026-11-01T10:00:00Z",
        "E2,2026-10-20T00:00:00Z,{patient},,SCHEDULED,,,A1,next week",
    ],
}

# Cutoff timestamps used by the built-in queries. TIMES adds the values one microsecond before and after each.
_TIME_BOUNDARIES = [
    october(1, 0),
    october(5, 0),
    october(5),
    october(12),
    october(14),
    october(19),
    october(20, 0),
]
TIMES = [
    cutoff + timedelta(microseconds=offset)
    for cutoff in _TIME_BOUNDARIES
    for offset in (-1, 0, 1)
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *alternatives):
        return default if self.random() < 0.9 else self.choice(alternatives)

    def patient(self):
        return self.mostly(self.choice(PATIENTS), "P000", "P000", "unknown", None)

    def time(self):
        return self.choice(TIMES)

    def with_variants(self, make_row, count: int) -> list[dict]:
        """Generate rows, add exact duplicates and near-duplicates with one column regenerated, then shuffle."""
        rows = [make_row() for _ in range(count)]
        rows += self.sample(rows, count // 10)
        for row in self.sample(rows, count // 2):
            column = self.choice(list(row))
            rows.append(row | {column: make_row()[column]})
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    ledger = _generate_valid_campaign(rng) + rng.with_variants(
        lambda: _generate_invalid_dispatch(rng), 150
    )
    dispatch_ids = [row["dispatch_id"] for row in ledger] + ["unknown", None]
    revised_weeks = [week(3, 40, 75), week(4, 5, 77), week(6, 9, 200)]
    return {
        "patient_api_intake": rng.with_variants(lambda: _generate_snapshot(rng), 500),
        "vip_arrivals": rng.with_variants(lambda: _generate_arrival(rng), 130),
        "outreach_outcomes_raw": rng.with_variants(
            lambda: _generate_event(rng, ledger), 400
        )
        + _generate_bookings(rng, ledger),
        "landing_lines": _generate_landing_lines(rng),
        "dim_campaign_week": _generate_calendar(rng),
        "campaign_week_updates": [
            *revised_weeks,
            week(1, 0, 0, "B"),
            week(1, 2, 2, "E"),
        ],
        "fact_campaign_dispatch": ledger,
        "fact_appointment_outcome": [
            _generate_appointment_fact(rng, number) for number in range(280, 320)
        ],
        "vendor_responses": rng.with_variants(
            lambda: _generate_response(rng, dispatch_ids), 200
        ),
        "late_suppressions": rng.with_variants(lambda: _generate_suppression(rng), 200),
    }


def _generate_response(rng: _RandomDataGenerator, dispatch_ids: list) -> dict:
    return response(
        rng.choice(dispatch_ids),
        rng.choice([200, 202, 201, 500, 500, None]),
        rng.randint(20, 21),
    )


def _generate_suppression(rng: _RandomDataGenerator) -> dict:
    return {
        "patient_id": rng.patient(),
        "suppression_reason": rng.choice(["NO_CONSENT", "away", "", None]),
    }


def _generate_snapshot(rng: _RandomDataGenerator) -> dict:
    return snapshot(
        rng.patient(),
        intake_batch_id=rng.mostly("batch", None, ""),
        intake_ts=rng.mostly(rng.time(), None),
        source_system=rng.mostly("CHARTS", "charts", None),
        risk_tier=rng.choice(["HIGH"] * 12 + TIERS),
        risk_score_raw=rng.mostly(
            rng.choice([10.0, 29.3, 80.0]), NAN, None, INFINITY, -5.0
        ),
        consent_sms=rng.mostly(True, False, None),
        do_not_contact=rng.mostly(False, True, None),
        phone_e164=rng.mostly(PHONE, *PHONES),
        last_pcp_visit_dt=rng.choice(
            [None, date(1970, 1, 1), date(2026, 9, 1), date(2027, 1, 1)]
        ),
        chronic_condition_count=rng.choice([None, -2, 3, 40]),
        no_show_count_12m=rng.choice([None, 0, 9]),
        preferred_language=rng.choice(["en", "es", None]),
        payload_json=rng.choice(PAYLOADS),
        _ingested_at=rng.time(),
    )


def _generate_arrival(rng: _RandomDataGenerator) -> dict:
    return arrival(
        rng.patient(),
        arrival_ts=rng.mostly(rng.time(), None),
        risk_tier=rng.choice(TIERS),
        vip_reason=rng.choice(["fall", "Fall", "", None]),
        _ingested_at=rng.time(),
    )


def _generate_event(rng: _RandomDataGenerator, ledger: list[dict]) -> dict:
    dispatch_row = rng.choice(ledger)
    return event(
        rng.mostly(f"E{rng.randrange(300)}", "E0", "", None),
        rng.choice([dispatch_row["patient_id"], rng.patient()]),
        rng.choice(["SENT"] * 8 + EVENT_TYPES),
        event_ts=rng.mostly(rng.time(), None),
        campaign_id=rng.choice([dispatch_row["campaign_id"], rng.choice(CAMPAIGNS)]),
        event_subtype=rng.choice([" Stop ", "stop", "\n", None]),
        vendor_status_code=rng.choice(
            ["200", " 202\t", "500", "0200", "timeout", "", None]
        ),
        appointment_id=rng.choice(["A1", " A1", "a1", "A2", "A3", "\xa0", None]),
        appointment_dt=rng.choice([october(28), october(29), None]),
        _ingested_at=rng.time(),
    )


def _generate_bookings(rng: _RandomDataGenerator, ledger: list[dict]) -> list[dict]:
    """Generate bookings for a third of the sent messages, so the training data contains both classes."""
    sent_rows = [row for row in ledger if row["send_status"] == "SENT"]
    return [
        event(
            f"B{index}",
            row["patient_id"],
            "SCHEDULED",
            event_ts=rng.time(),
            campaign_id=row["campaign_id"],
        )
        for index, row in enumerate(rng.sample(sent_rows, len(sent_rows) // 3))
    ]


def _generate_appointment_fact(rng: _RandomDataGenerator, number: int) -> dict:
    return {
        "outcome_id": f"E{number}",
        "campaign_id": rng.choice(CAMPAIGNS),
        "patient_id": rng.choice(PATIENTS),
        "event_ts": rng.time(),
        "event_type": rng.choice(["SCHEDULED", "RESCHEDULED", "CANCELLED", None]),
        "appointment_id": rng.choice(["A1", "A4", "A5", "", None]),
    }


def _generate_calendar(rng: _RandomDataGenerator) -> list[dict]:
    weeks = [
        week(week_num, 24 if week_num == 3 else 16, 18 * week_num)
        for week_num in range(1, 6)
    ]
    for campaign_id in ("B", "C", "D", ""):
        weeks += [
            week(n, rng.choice([0, 3, 9, 500]), rng.choice([4, 45, 500]), campaign_id)
            for n in (1, 3, 4, 5)
        ]
    overlapping_week = week(4, 7, 500, "C") | {"week_num": 9}
    inverted_range_week = week(2, 7, 500, "D") | {"week_end_date": date(2026, 10, 1)}
    return [*weeks, overlapping_week, inverted_range_week]


def _generate_valid_campaign(rng: _RandomDataGenerator) -> list[dict]:
    """Generate dispatches for the main campaign that pass every blocking rule, so its messages are released."""
    return [
        dispatch(
            patient,
            rng.choice(STATUSES + ["PLANNED"] * 3 * (week_num == 3)),
            rng.mostly(2 * index, 2, None),
            week_num,
            dispatch_ts=rng.time(),
            risk_tier=rng.choice(["HIGH", "HIGH", "HIGH", "VIP"]),
            weighted_priority_score=rng.choice([40.0, 40.0, 95.5, None]),
        )
        for week_num, size in ((1, 16), (2, 16), (3, 22))
        for index, patient in enumerate(rng.sample(PATIENTS, size))
    ]


def _generate_invalid_dispatch(rng: _RandomDataGenerator) -> dict:
    return dispatch(
        rng.patient(),
        rng.mostly(rng.choice(STATUSES), "sent", None),
        rng.mostly(rng.randint(1, 12), None, 0, -3, 2**40),
        rng.mostly(rng.randint(1, 4), None, 7),
        dispatch_id=rng.mostly(f"D{rng.randrange(120)}", None),
        campaign_id=rng.choice(CAMPAIGNS[1:]),
        dispatch_ts=rng.time(),
        risk_tier=rng.mostly("HIGH", *TIERS),
        weighted_priority_score=rng.mostly(
            rng.choice([9.99, 10.0, 73.0]), -0.5, NAN, -INFINITY, None
        ),
        suppression_reason=rng.mostly(None, "left over"),
    )


def _generate_landing_lines(rng: _RandomDataGenerator) -> list[dict]:
    lines = []
    for index, feed in enumerate([*LINES, *LINES, *LINES, "other"]):
        templates = LINES.get(feed, LINES["vip"])
        texts = [
            rng.mostly(rng.choice(templates), "", "END", templates[0] + ",spare")
            for _ in range(12)
        ]
        file_metadata = {
            "file_name": f"{feed} {index}/ü.csv",
            "feed": feed,
            "landed_at": october(21, index % 8),
        }
        for line_no, text in enumerate(texts, 1):
            lines.append(
                file_metadata
                | {
                    "line_no": line_no,
                    "line_text": text.format(patient=rng.choice(PATIENTS)),
                }
            )
    return lines + rng.sample(lines, 30)
