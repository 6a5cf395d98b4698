"""Tests for successive runs on one warehouse: the outbox must stay consistent with the ledger and the latest data."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from carepace import CampaignRun, Dataset, Warehouse, cli
from carepace.config import LateArrivalWindow, Safeguards
from carepace.plans import campaign, reporting, sending, silver
from carepace.queries.defaults import COMING_RUNS
from carepace.queries.runs import successive_weekly_runs
from carepace.sources import catalog
from tests.support.compare import collect_records, run_sql, values
from tests.support.faults import stopping_before_write_to
from tests.support.rows import (
    CAMPAIGN,
    dispatch,
    event,
    make_df,
    october,
    snapshot,
    week,
    write_dataset,
)

RESERVED = ("PLANNED", "SENT")


def compute_reference_universe(data_dir: str, run: CampaignRun) -> dict[str, dict]:
    """Return patients by ID in queue order, using files landed by the run time. Ineligible ones have a ``reason``."""
    run_time_sql = f"TIMESTAMPTZ '{run.run_time}'"
    patients = run_sql(
        data_dir,
        f"WITH arrived AS (FROM (FROM landing_lines UNION FROM later_landing_lines) WHERE landed_at <= {run_time_sql}) "
        "FROM (WITH landing_lines AS (FROM arrived), "
        "intake_rows AS (FROM patient_api_intake UNION ALL FROM {{land_intake_files}}), "
        "vip_rows AS (FROM vip_arrivals UNION ALL FROM {{land_vip_files}}), "
        "outcome_rows AS (FROM outreach_outcomes_raw UNION ALL FROM {{land_outcome_files}}), "
        f"universe AS MATERIALIZED (SELECT *, {run_time_sql} AS scored_ts "
        "FROM {{universe_of_feeds}}), "
        "ledger AS (SELECT patient_id, 'PLANNED' AS send_status, NULL::VARCHAR AS suppression_reason FROM universe) "
        "SELECT patient_id, risk_tier, risk_tier_rank, weighted_priority_score, suppression_reason AS reason "
        "FROM {{scores_of_universe}} JOIN {{ledger_after_recheck}} USING (patient_id)) "
        "ORDER BY risk_tier_rank, weighted_priority_score DESC, patient_id",
    )
    return {patient["patient_id"]: patient for patient in collect_records(patients)}


def compute_reference_ledger(data_dir: str) -> list[dict]:
    """Compute the expected ledger after all runs, row by row in plain Python. Assumes the campaign is never blocked."""

    def read_campaign_rows(source: str) -> list[dict]:
        return collect_records(
            run_sql(data_dir, f"FROM {source} WHERE campaign_id = '{CAMPAIGN}'")
        )

    ledger = read_campaign_rows("fact_campaign_dispatch")
    later_responses = read_campaign_rows("later_vendor_responses")
    codes_by_dispatch_id = defaultdict(list)
    for response in collect_records(
        run_sql(data_dir, "FROM vendor_responses WHERE dispatch_id IS NOT NULL")
    ):
        codes_by_dispatch_id[response["dispatch_id"]].append(response["status_code"])

    def filter_ledger(*statuses: str, week_num: int | None = None) -> list[dict]:
        week_rows = [row for row in ledger if week_num in (None, row["week_num"])]
        return [
            row for row in week_rows if not statuses or row["send_status"] in statuses
        ]

    def update_send_status(
        row: dict, run_num: int, run: CampaignRun, patients: dict
    ) -> None:
        patient_id = row["patient_id"]
        released_ts = row.get("released_ts", run.run_time)
        responses = [
            r
            for r in later_responses
            if r["patient_id"] == patient_id
            and released_ts < r["response_ts"] <= run.run_time
        ]
        if status_codes := codes_by_dispatch_id[row.get("dispatch_id")] + [
            response["status_code"] for response in responses
        ]:
            row["send_status"] = "SENT" if {200, 202} & set(status_codes) else "FAILED"
        elif reason := patients.get(row["patient_id"], {"reason": "INELIGIBLE"})[
            "reason"
        ]:
            withdrawn_in_run = run_num if "released_ts" in row else None
            row.update(
                send_status="SUPPRESSED",
                suppression_reason=reason,
                withdrawn_in_run=withdrawn_in_run,
            )

    def fill_slots(
        run_num: int,
        run: CampaignRun,
        caps: dict,
        queue: list[dict],
        displaceable: list[dict],
    ) -> None:
        week_rows = filter_ledger(week_num=run.week)
        excluded_ids = {
            row["patient_id"]
            for row in week_rows + filter_ledger(*RESERVED, "DISPLACED")
        }
        weekly_remaining = caps["weekly_target_count"] - len(
            filter_ledger(*RESERVED, week_num=run.week)
        )
        open_slots = max(
            0,
            min(
                weekly_remaining,
                caps["cumulative_target_count"] - len(filter_ledger(*RESERVED)),
            ),
        )
        selected = [
            patient for patient in queue if patient["patient_id"] not in excluded_ids
        ][: open_slots + len(displaceable)]
        for row in displaceable[: max(0, len(selected) - open_slots)]:
            row["send_status"] = "DISPLACED"
        dispatch_fields = {
            "week_num": run.week,
            "dispatch_ts": run.run_time,
            "send_status": "PLANNED",
            "added_in_run": run_num,
        }
        max_rank = max((row["selected_rank"] or 0 for row in week_rows), default=0)
        ledger.extend(
            patient | dispatch_fields | {"selected_rank": rank}
            for rank, patient in enumerate(selected, max_rank + 1)
        )

    for run_num, run in enumerate(COMING_RUNS, 1):
        patients = compute_reference_universe(data_dir, run)
        calendar = read_campaign_rows(
            "dim_campaign_week" if run_num == 1 else "{{upsert_campaign_weeks}}"
        )
        (caps,) = (row for row in calendar if row["week_num"] == run.week)
        for row in filter_ledger("PLANNED"):
            update_send_status(row, run_num, run, patients)

        queue = [patient for patient in patients.values() if not patient["reason"]]
        unreleased = [
            row
            for row in filter_ledger("PLANNED", week_num=run.week)
            if "released_ts" not in row
        ]
        displaceable = [
            r
            for r in unreleased
            if "VIP" not in (r["risk_tier"], patients[r["patient_id"]]["risk_tier"])
        ]
        displaceable.sort(
            key=lambda row: (-row["weighted_priority_score"], row["patient_id"]),
            reverse=True,
        )
        fill_slots(
            run_num,
            run,
            caps,
            [patient for patient in queue if patient["risk_tier"] == "VIP"],
            displaceable,
        )
        fill_slots(run_num, run, caps, queue, [])
        for row in filter_ledger("PLANNED", week_num=run.week):
            row.setdefault("released_ts", run.run_time)
            row.setdefault("released_in_run", run_num)
    return ledger


def list_warehouse_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*"))


def test_successive_runs_match_reference_respect_caps_and_are_idempotent(
    spark, folders, warehouse
):
    data_dir = folders["sf0.001"]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/step-*"))
    result = collect_records(
        successive_weekly_runs(spark, data_dir, location=warehouse.root)
    )
    expected = Counter(
        tuple(map(row.get, result[0])) for row in compute_reference_ledger(data_dir)
    )
    assert Counter(tuple(row.values()) for row in result) == expected
    assert (
        set(checkpoint_dir.glob("*/step-*")) == checkpoints_before
    ), "no copy of patient data is left behind"

    messages = collect_records(
        sending.read_ledger_with_messages(warehouse).where(
            f"campaign_id = '{CAMPAIGN}'"
        )
    )
    assert {row["message_state"] for row in messages} <= {
        None,
        "LIVE",
        "SENT",
        "FAILED",
        "WITHDRAWN",
    }
    live_or_sent_by_week = Counter(
        r["week_num"]
        for r in messages
        if r["message_state"] == "LIVE" or r["send_status"] == "SENT"
    )
    for caps in collect_records(
        warehouse[catalog.WEEKS].read().where(f"campaign_id = '{CAMPAIGN}'")
    ):
        assert live_or_sent_by_week[caps["week_num"]] <= caps["weekly_target_count"]
        assert (
            sum(
                live_or_sent_by_week[week_num]
                for week_num in range(caps["week_num"] + 1)
            )
            <= caps["cumulative_target_count"]
        )

    dataset = Dataset(spark, data_dir)
    last_run = COMING_RUNS[-1]
    files_before = list_warehouse_files(warehouse)
    feedback = sending.SendFeedback(
        dataset.vendor_responses(), dataset.later_vendor_responses()
    )
    landed_records = dataset.records_landed_by(last_run.run_time)
    assert campaign.run_campaign(
        warehouse, last_run, landed_records, dataset.week_updates(), feedback=feedback
    )
    assert list_warehouse_files(warehouse) == files_before


def test_cli_applies_midweek_updates(spark, warehouse, tmp_path):
    def run_cli(command: str, day: int, *extra_args: str) -> list[tuple]:
        week_args = (
            [] if command == "recheck" else ["--campaign", CAMPAIGN, "--week", "1"]
        )
        assert not cli.main(
            [
                command,
                "--warehouse",
                warehouse.root,
                "--run-time",
                str(october(day)),
                *week_args,
                *extra_args,
            ]
        )
        return values(
            sending.read_ledger_with_messages(warehouse), "patient_id", "message_state"
        )

    def write_landing_file(relative_path: str, *lines: str) -> None:
        (tmp_path / "landing" / relative_path).parent.mkdir(parents=True)
        (tmp_path / "landing" / relative_path).write_text("\n".join(["header", *lines]))

    # The patients and the truncated payload are synthetic test data.
    intake = [
        *map(snapshot, "abcdyz"),
        *(snapshot(patient_id, risk_tier="VIP") for patient_id in "uvw"),
    ]
    tables = {
        "patient_api_intake": [
            *intake,
            snapshot("a", 2, payload_json='{"consent_sms": fa'),
        ],
        "dim_campaign_week": [week(1, 3, 9)],
        "late_suppressions": [{"patient_id": "b"}, {"patient_id": "z"}],
    }
    legacy_dir = write_dataset(tmp_path / "old", tables)
    released = run_cli(
        "run",
        5,
        "--take-over",
        legacy_dir,
        "--reject-payloads",
        "--recheck",
        "--high-tier-floor",
        "1/3",
    )
    assert released == [("b", "LIVE"), ("u", "LIVE"), ("v", "LIVE")]

    write_landing_file(
        "outcomes/1.csv",
        *(
            f"{patient_id},2026-10-06T00:00:00Z,{patient_id},{CAMPAIGN},OPT_OUT,,,,"
            for patient_id in "uw"
        ),
    )
    write_landing_file(
        "vip/1.csv",
        *(f"batch,2026-10-06T00:00:00Z,{patient_id},VIP," for patient_id in "yz"),
    )
    update_args = [
        "--landing",
        f"{tmp_path}/landing",
        "--responses",
        f"{legacy_dir}/vendor_responses.parquet",
        "--reject-payloads",
    ]
    assert run_cli("send-cycle", 7, *update_args) == [
        ("b", "LIVE"),
        ("u", "WITHDRAWN"),
        ("v", "LIVE"),
        ("y", "LIVE"),
    ]

    recheck_args = [
        *update_args,
        "--suppressions",
        f"{legacy_dir}/late_suppressions.parquet",
    ]
    rechecked = run_cli("recheck", 8, *recheck_args)
    files_before = list_warehouse_files(warehouse)
    assert rechecked == [
        ("b", "WITHDRAWN"),
        ("c", "LIVE"),
        ("u", "WITHDRAWN"),
        ("v", "LIVE"),
        ("y", "LIVE"),
    ]
    assert (
        run_cli("recheck", 8, *recheck_args) == rechecked
        and list_warehouse_files(warehouse) == files_before
    )

    for _ in range(2):
        assert cli.main(["publish", "--warehouse", warehouse.root]) == 0
    assert values(
        warehouse[reporting.WEEKLY_REPORT].read(), "week_num", "opt_outs"
    ) == [(1, 2)]
    assert warehouse[reporting.EXTRACT].read().count() == 5
    assert all(
        "reports" in path.parts
        for path in list_warehouse_files(warehouse) - files_before
    )


def test_take_over_is_atomic(spark, folders, warehouse):
    run_args = [
        "run",
        "--warehouse",
        warehouse.root,
        "--campaign",
        CAMPAIGN,
        "--week",
        "3",
        "--run-time",
        str(october(21)),
    ]
    bronze_args = [*run_args, "--stop-after", "bronze_load"]
    take_over_args = [*bronze_args, "--take-over", folders["awkward"]]
    with stopping_before_write_to(catalog.LEDGER.name):
        cli.main(take_over_args)
    with pytest.raises(SystemExit, match="unfinished"):
        cli.main(run_args)
    assert [
        cli.main(args) for args in (take_over_args, bronze_args, take_over_args)
    ] == [0, 0, 0]
    assert (
        warehouse[catalog.LEDGER].read().count()
        == Dataset(spark, folders["awkward"]).ledger().count()
    )


def test_take_over_raises_if_warehouse_is_in_use(spark, warehouse):
    warehouse[catalog.LEDGER].create()
    with pytest.raises(campaign.WarehouseStateError, match="already in use"):
        campaign.take_over(
            warehouse,
            {
                catalog.LEDGER.name: make_df(
                    spark, catalog.LEDGER, [dispatch("a", "SENT")]
                )
            },
        )


def test_subsequent_runs_do_not_reclassify_late_arrivals(spark, warehouse):
    events = [
        event("old", "P", "SENT", 1),
        event("late", "P", "SENT", 1, loaded=10),
        event("timely", "P", "SENT", 6),
    ]
    warehouse[catalog.RAW_OUTCOMES].replace(
        make_df(spark, catalog.RAW_OUTCOMES, events)
    )
    for run_day, last_run_day in [(12, 5), (15, 5), (19, 15)]:
        silver.build_silver(
            warehouse,
            october(run_day),
            safeguards=Safeguards(late_window=LateArrivalWindow(october(last_run_day))),
        )
        assert values(warehouse[catalog.OUTCOMES].read(), "event_id") == [
            "old",
            "timely",
        ]
        assert values(warehouse[catalog.LATE_OUTCOMES].read(), "event_id") == ["late"]
