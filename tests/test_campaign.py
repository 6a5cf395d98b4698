"""End-to-end tests on a persistent warehouse: crash recovery, halted runs, consecutive weeks and the CLI."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from carepace import Dataset, Warehouse, cli
from carepace.operators import patients
from carepace.operators.pacing import build_default_calendar
from carepace.plans import campaign, sending
from carepace.queries.defaults import FIRST_WEEK, THIS_WEEK, load_universe
from carepace.queries.runs import replay_campaign_weeks
from carepace.sources import catalog
from tests.support.compare import assert_same_rows, collect_records, run_sql, values
from tests.support.faults import stopping_before_write_to
from tests.support.rows import (
    CAMPAIGN,
    dispatch,
    make_df,
    response,
    snapshot,
    week,
    write_dataset,
)

REPLAY_COLUMNS = [
    "week_num",
    "selected_rank",
    "dispatch_ts",
    "patient_id",
    "risk_tier",
    "weighted_priority_score",
]


def test_run_recovers_from_crash_at_every_stage(spark, folders, tmp_path):
    dataset = Dataset(spark, folders["awkward"])

    def attempt_run() -> bool:
        run_warehouse = Warehouse(
            spark, str(tmp_path), dataset.initial_rows(*catalog.BRONZE, *catalog.GOLD)
        )
        return campaign.run_campaign(
            run_warehouse, THIS_WEEK, dataset.landed_records(), dataset.week_updates()
        )

    for spec in (
        catalog.RAW_OUTCOMES,
        catalog.FINDINGS,
        *catalog.SILVER,
        *catalog.GOLD,
        catalog.OUTBOX,
    ):
        with stopping_before_write_to(spec.name):
            attempt_run()
    assert attempt_run()

    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(
        warehouse[catalog.LEDGER].read(),
        run_sql(dataset.folder, "{{ledger_after_run}}"),
    )
    assert_same_rows(
        campaign.pending_messages(warehouse, THIS_WEEK),
        run_sql(dataset.folder, "{{campaign_run}}"),
    )
    assert warehouse[catalog.FINDINGS].read().count() == 19
    assert {
        warehouse[spec].version()
        for spec in (*catalog.BRONZE, *catalog.SILVER, *catalog.GOLD)
    } == {1}


def test_launch_is_idempotent(spark, folders):
    warehouse = Dataset(spark, folders["awkward"]).working_copy(*catalog.BRONZE)
    calendar_df = build_default_calendar(
        spark, CAMPAIGN, FIRST_WEEK.run_time.date(), target=50
    )
    for _ in range(2):
        campaign.launch_campaign(warehouse, calendar_df, FIRST_WEEK)
        assert [warehouse[spec].version() for spec in catalog.GOLD] == [2, 2, 2]
    assert [
        warehouse[spec].read().count() for spec in (catalog.WEEKS, catalog.LEDGER)
    ] == [5, 10]
    assert_same_rows(
        warehouse[catalog.APPOINTMENTS].read(),
        run_sql(folders["awkward"], "{{appointment_events}}"),
    )


def test_silver_quality_failure_halts_run_before_gold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(patients, "is_eligible", lambda policy: F.lit(True))
    tables = {
        "patient_api_intake": [snapshot("a", consent_sms=False)],
        "dim_campaign_week": [week(3, 5, 5)],
    }
    warehouse = Dataset(spark, write_dataset(tmp_path, tables)).working_copy(
        *catalog.BRONZE, *catalog.GOLD
    )
    assert not campaign.run_campaign(warehouse, THIS_WEEK)
    assert values(warehouse[catalog.FINDINGS].read().where("halts"), "rule") == [
        "dq_eligible_uncontactable"
    ]
    assert (
        not warehouse[catalog.LEDGER].exists()
        and not warehouse[catalog.OUTBOX].exists()
    )


def test_send_cycle_updates_existing_ledger_to_match_draft(spark, folders):
    dataset = Dataset(spark, folders["sf0.001"])
    warehouse = dataset.working_copy(*catalog.GOLD)
    warehouse[catalog.LEDGER].create()
    original_files = set(warehouse[catalog.LEDGER].read().inputFiles())
    draft = sending.run_send_cycle(
        warehouse, load_universe(dataset), dataset.vendor_responses(), THIS_WEEK
    )
    assert_same_rows(warehouse[catalog.LEDGER].read(), draft.rows.drop("added_in"))
    assert original_files & set(
        warehouse[catalog.LEDGER].read().inputFiles()
    ), "days without planned rows are not rewritten"


def compute_reference_replay(data_dir: str) -> list[tuple]:
    """Compute the expected ledger, rebuilding each week's universe and queue in SQL and applying caps in Python."""
    ledger: list[tuple] = []
    calendar = run_sql(
        data_dir,
        f"FROM dim_campaign_week WHERE campaign_id = '{CAMPAIGN}' ORDER BY week_num",
    )
    for row in collect_records(calendar):
        run_time = datetime.combine(row["week_start_date"], campaign.WEEKLY_RUN_TIME)
        as_of_filter = f"WHERE _ingested_at <= TIMESTAMPTZ '{run_time}'"
        queue = run_sql(
            data_dir,
            f"WITH intake_rows AS (FROM patient_api_intake {as_of_filter}), vip_rows AS (FROM vip_arrivals {as_of_filter}), "
            f"outcome_rows AS (FROM outreach_outcomes_raw {as_of_filter}), "
            f"universe AS (SELECT *, TIMESTAMPTZ '{run_time}' AS scored_ts "
            "FROM {{universe_of_feeds}}), scores AS {{scores_of_universe}} FROM {{queue_of_scores}} ORDER BY place",
        )
        selected_ids = {entry[3] for entry in ledger}
        candidates = [
            tuple(patient.values())[:3]
            for patient in collect_records(queue)
            if patient["patient_id"] not in selected_ids
        ]
        slots = max(
            0,
            min(
                row["weekly_target_count"], row["cumulative_target_count"] - len(ledger)
            ),
        )
        ledger += [
            (row["week_num"], rank, run_time, *patient)
            for rank, patient in enumerate(candidates[:slots], 1)
        ]
    return ledger


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_replay_resumes_and_matches_reference(spark, folders, tables):
    warehouse = Dataset(spark, folders[tables]).working_copy(
        *catalog.BRONZE, catalog.WEEKS
    )
    for last_week in (2, None, None):
        campaign.replay_campaign(warehouse, CAMPAIGN, last_week=last_week)
    assert values(
        warehouse[catalog.LEDGER].read(), *REPLAY_COLUMNS
    ) == compute_reference_replay(folders[tables])


def test_replay_query_matches_reference(spark, folders):
    assert values(
        replay_campaign_weeks(spark, folders["sf0.001"]), *REPLAY_COLUMNS
    ) == compute_reference_replay(folders["sf0.001"])


def test_cli_runs_two_consecutive_weeks(spark, warehouse, tmp_path):
    def write_landing_file(name: str, *lines: str) -> None:
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(["header", *lines]))

    def run_cli(command: str, day: int, *extra_args: str) -> int:
        job_args = [
            "--warehouse",
            warehouse.root,
            "--campaign",
            "PILOT",
            "--run-time",
            f"2026-10-{day:02d}T08:00:00Z",
        ]
        landing_args = (
            [] if command == "send-cycle" else ["--landing", str(tmp_path / "landing")]
        )
        return cli.main([command, *job_args, *landing_args, *extra_args])

    # The patient records are synthetic.
    write_landing_file(
        "intake/1.csv",
        *(
            f"b,2026-10-01T00:00:00Z,P{n},,HIGH,{n},true,false,+99955501234,,,,"
            for n in range(9)
        ),
    )
    assert run_cli("launch", 5, "--target", "4", "--weeks", "2") == 0
    write_landing_file("outcomes/1.csv", "e,2026-10-07T00:00:00Z,P6,PILOT,opt_out,,,,")
    write_landing_file("vip/1.csv", "b,2026-10-08T00:00:00Z,P0,VIP,")
    assert run_cli("run", 12, "--week", "2") == 0

    selections = values(
        warehouse[catalog.LEDGER].read(), "week_num", "selected_rank", "patient_id"
    )
    assert selections == [(1, 1, "P8"), (1, 2, "P7"), (2, 1, "P0"), (2, 2, "P5")]
    assert values(sending.read_outbox(warehouse), "patient_id") == ["P0", "P5"]

    dispatch_ids = dict(
        values(sending.read_outbox(warehouse), "patient_id", "dispatch_id")
    )
    responses_df = make_df(
        spark,
        catalog.VENDOR_RESPONSES,
        [response(dispatch_ids["P0"], 202), response(dispatch_ids["P5"], 500)],
    )
    responses_df.write.parquet(str(tmp_path / "answers"))
    assert (
        run_cli(
            "send-cycle", 13, "--week", "2", "--responses", str(tmp_path / "answers")
        )
        == 0
    )
    second_week = values(
        warehouse[catalog.LEDGER].read().where("week_num = 2"),
        "patient_id",
        "send_status",
    )
    assert second_week == [("P0", "SENT"), ("P4", "PLANNED"), ("P5", "FAILED")]
    assert values(sending.read_outbox(warehouse), "patient_id") == ["P0", "P4", "P5"]


def test_cli_returns_halted_exit_code_for_blocked_campaign(spark, warehouse, tmp_path):
    tables = {
        "dim_campaign_week": [week(1, 1, 9)],
        "fact_campaign_dispatch": [dispatch(p, "PLANNED") for p in "ab"],
    }
    job_args = [
        "--warehouse",
        warehouse.root,
        "--campaign",
        CAMPAIGN,
        "--week",
        "1",
        "--run-time",
        "2026-10-05T08:00:00Z",
    ]
    assert (
        cli.main(
            ["run", *job_args, "--take-over", write_dataset(tmp_path / "old", tables)]
        )
        == cli.EXIT_HALTED
    )
    assert not warehouse[catalog.OUTBOX].exists()


def test_cli_writes_query_results(spark, folders, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "pacing_report",
                "--tables",
                folders["sf0.001"],
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql(folders["sf0.001"], "{{pacing_report}}"),
    )
