"""End-to-end campaign jobs: scheduled run, send-time recheck, launch, migration (take-over) and replay."""

from __future__ import annotations

import logging
from collections.abc import Generator, Iterator, Mapping
from datetime import UTC, datetime, time
from enum import StrEnum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.config import (
    NO_SAFEGUARDS,
    DEFAULT_POLICY,
    CampaignRun,
    Policy,
    Safeguards,
)
from carepace.functions.dates import instant
from carepace.functions.dispatch import in_campaign, in_week, is_planned
from carepace.operators.history import universe_history
from carepace.operators.pacing import campaign_schedule
from carepace.operators.patients import with_priority
from carepace.operators.selection import PATIENT_COLUMNS, plan_week
from carepace.plans import bronze, gates, gold, sending, silver
from carepace.plans.sending import SendFeedback
from carepace.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    materialize,
    run_concurrently,
    using_settings,
)
from carepace.sources import catalog
from carepace.sources.catalog import DISPATCH_KEY
from carepace.sources.inline import create_inline_table
from carepace.sources.landing import LandedFeed
from carepace.sources.warehouse import Warehouse, derive_stable_label, stored_job

log = logging.getLogger(__name__)

# The scheduled run takes place at this time on the first day of each campaign week.
WEEKLY_RUN_TIME = time(8, 0, tzinfo=UTC)

_TAKE_OVER_STARTED = "started"
_TAKE_OVER_COMPLETE = "complete"


class WarehouseStateError(RuntimeError):
    """Raised when the warehouse state does not allow the requested operation."""


class Step(StrEnum):
    """The steps of the scheduled run, in order."""

    BRONZE_LOAD = auto()
    BRONZE_GATE = auto()
    SILVER_BUILD = auto()
    SILVER_GATE = auto()
    LEDGER_APPEND = auto()
    GOLD_GATE = auto()
    OUTBOX = auto()


@stored_job
def run_campaign(
    warehouse: Warehouse,
    run: CampaignRun,
    landed: Mapping[LandedFeed, DataFrame] | None = None,
    week_updates: DataFrame | None = None,
    stop_after: Step = Step.OUTBOX,
    safeguards: Safeguards = NO_SAFEGUARDS,
    feedback: SendFeedback | None = None,
) -> bool:
    """Process landed records through all three layers and their quality gates, then release the week's messages.

    With ``feedback``, the run is a send cycle that can be repeated throughout the week: it records vendor responses,
    rechecks planned rows against the latest data, admits VIPs and backfills, instead of only appending candidates.

    Returns ``False`` if a gate halted the run before ``stop_after``. Rerunning with the same arguments is idempotent:
    completed builds and checks are skipped, and no file, ledger row or message is duplicated.
    """
    if feedback and safeguards.tier_floor is not None:
        raise ValueError(
            "a send cycle admits VIPs first, so it cannot keep a floor for another tier"
        )
    with using_settings(warehouse.spark, PARQUET_TIMESTAMP_SETTINGS):
        for step in _steps(
            warehouse, run, landed or {}, week_updates, safeguards, feedback
        ):
            log.info("%s week %d: finished %s", run.campaign_id, run.week, step)
            if step == stop_after:
                return True
    log.error(
        "%s week %d: halted by a quality gate; nothing was sent",
        run.campaign_id,
        run.week,
    )
    return False


def _steps(
    warehouse: Warehouse,
    run: CampaignRun,
    landed: Mapping[LandedFeed, DataFrame],
    week_updates: DataFrame | None,
    safeguards: Safeguards,
    feedback: SendFeedback | None,
) -> Iterator[Step]:
    """Run the pipeline, yielding each step after it succeeds."""
    if not (
        yield from _run_steps_to_silver(
            warehouse, run.run_time, landed, run.policy, safeguards
        )
    ):
        return

    gold.merge_calendar(warehouse, week_updates)
    _update_ledger(warehouse, run, safeguards, feedback)
    yield Step.LEDGER_APPEND
    outcomes = warehouse[catalog.OUTCOMES]
    gate_result, _ = run_concurrently(
        warehouse.spark,
        lambda: gates.run_gold_gate(warehouse, run.run_time, run.policy),
        lambda: gold.merge_appointments(
            warehouse, outcomes.read(), derive_stable_label(outcomes)
        ),
    )
    if not gate_result.blocked_campaigns().where(in_campaign(run)).isEmpty():
        return
    yield Step.GOLD_GATE

    sending.release_messages(
        warehouse, warehouse[catalog.LEDGER].read().where(in_week(run)), run.run_time
    )
    yield Step.OUTBOX


def _run_steps_to_silver(
    warehouse: Warehouse,
    run_time: datetime,
    landed: Mapping[LandedFeed, DataFrame],
    policy: Policy,
    safeguards: Safeguards,
) -> Generator[Step, None, bool]:
    """Load, validate and curate the feeds, yielding each completed step. Return whether the Gold layer may run."""
    require_no_open_take_over(warehouse)
    bronze.load_bronze(warehouse, landed)
    yield Step.BRONZE_LOAD
    gates.run_bronze_gate(warehouse, run_time)
    yield Step.BRONZE_GATE

    silver.build_silver(warehouse, run_time, policy, safeguards)
    yield Step.SILVER_BUILD
    if gates.run_silver_gate(warehouse, run_time).halts():
        return False
    yield Step.SILVER_GATE
    return True


def _update_ledger(
    warehouse: Warehouse,
    run: CampaignRun,
    safeguards: Safeguards,
    feedback: SendFeedback | None,
) -> None:
    if feedback:
        sending.advance_week(warehouse, feedback, run)
        return
    if safeguards.recheck:
        sending.recheck_ledger(
            warehouse, warehouse[catalog.UNIVERSE].read(), run.run_time
        )
    if safeguards.tier_floor is None:
        gold.plan_dispatches(warehouse, warehouse[catalog.SCORES].read(), run)
    else:
        gold.plan_with_tier_floor(
            warehouse, warehouse[catalog.SCORES].read(), run, safeguards.tier_floor
        )


def recheck_campaigns(
    warehouse: Warehouse,
    run_time: datetime,
    feedback: SendFeedback,
    landed: Mapping[LandedFeed, DataFrame] | None = None,
    policy: Policy = DEFAULT_POLICY,
    safeguards: Safeguards = NO_SAFEGUARDS,
) -> bool:
    """Recheck all campaigns' planned rows on the latest data, withdraw suppressed messages and release replacements.

    Returns ``False`` and leaves the ledger unchanged if the Silver gate halts. A campaign that violates a halting
    ledger rule still has its withdrawals recorded, but gets no new messages. The job is idempotent.
    """
    if Step.SILVER_GATE not in list(
        _run_steps_to_silver(warehouse, run_time, landed or {}, policy, safeguards)
    ):
        return False
    sending.advance_running_weeks(warehouse, feedback, run_time, policy)
    sending.release_due_messages(warehouse, run_time, policy)
    return True


def pending_messages(warehouse: Warehouse, run: CampaignRun) -> DataFrame:
    """Return the week's released messages whose ledger rows are still planned, with their ranks."""
    planned = warehouse[catalog.LEDGER].read().where(in_week(run) & is_planned())
    messages = sending.read_outbox(warehouse, around=planned).join(
        planned, ["dispatch_id", *DISPATCH_KEY]
    )
    return messages.select(
        "dispatch_id",
        "campaign_id",
        "patient_id",
        "selected_rank",
        "channel",
        "message_type",
    )


def create_layer_tables(warehouse: Warehouse) -> None:
    """Create any missing Bronze and Gold tables. Silver tables are created by their first build."""
    run_concurrently(
        warehouse.spark,
        *(warehouse[spec].create for spec in (*catalog.BRONZE, *catalog.GOLD)),
    )


def take_over(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Migrate another system's Bronze and Gold tables, keyed by name, into an unused warehouse (all or nothing).

    The ledger cannot be rebuilt, so other jobs are blocked until every table is written. Call this again to resume
    after an interruption; it is a no-op once the migration is complete.
    """
    checkpoint = warehouse[catalog.TAKE_OVER]
    if checkpoint.has(_TAKE_OVER_COMPLETE):
        return
    if not checkpoint.exists() and any(
        warehouse[spec].exists() for spec in (*catalog.BRONZE, *catalog.GOLD)
    ):
        raise WarehouseStateError(
            f"{warehouse.root} is already in use, so it cannot take over other tables"
        )
    table_names = create_inline_table(
        warehouse.spark, [[name] for name in tables], checkpoint.spec.schema
    )
    checkpoint.replace(table_names, _TAKE_OVER_STARTED)
    create_layer_tables(Warehouse(warehouse.spark, warehouse.root, tables))
    checkpoint.replace(table_names, _TAKE_OVER_COMPLETE)


def require_no_open_take_over(warehouse: Warehouse) -> None:
    if warehouse[catalog.TAKE_OVER].is_at(_TAKE_OVER_STARTED):
        raise WarehouseStateError(
            f"the take-over into {warehouse.root} is unfinished; start it again to complete it"
        )


def launch_campaign(
    warehouse: Warehouse, calendar: DataFrame, run: CampaignRun
) -> None:
    """Initialize all three layers, load the campaign calendar and plan its first week. No messages are released."""
    require_no_open_take_over(warehouse)
    create_layer_tables(warehouse)
    silver.build_silver(warehouse, run.run_time, run.policy)
    gold.build_gold(
        warehouse,
        warehouse[catalog.SCORES].read(),
        warehouse[catalog.OUTCOMES].read(),
        calendar,
        run,
    )


@stored_job
def replay_campaign(
    warehouse: Warehouse,
    campaign_id: str,
    policy: Policy = DEFAULT_POLICY,
    last_week: int | None = None,
) -> None:
    """Plan each week in order from the feed data as of its scheduled run time, and append it to the ledger.

    Eligible pools for all weeks are computed in a single pass over the feeds. Only selection runs week by week,
    because each week depends on the previous ones. A restart resumes after the last committed week.
    """
    ledger = warehouse[catalog.LEDGER]
    weeks = warehouse[catalog.WEEKS].read()
    runs = [
        CampaignRun(
            campaign_id,
            week.week_num,
            datetime.combine(week.week_start_date, WEEKLY_RUN_TIME),
            policy,
        )
        for week in campaign_schedule(weeks, campaign_id)
        if last_week is None or week.week_num <= last_week
    ]
    pending_runs = [run for run in runs if not ledger.has(derive_stable_label(run))]
    if not pending_runs:
        return
    history = with_priority(
        universe_history(
            warehouse.feeds(), [run.run_time for run in pending_runs], policy
        ),
        policy,
    )
    pools = materialize(
        history.where("is_eligible").select(
            "as_of", *PATIENT_COLUMNS, "risk_tier_rank", "is_eligible"
        )
    )
    for run in pending_runs:
        pool = pools.where(F.col("as_of") == instant(run.run_time))
        ledger.append(
            plan_week(pool, ledger.read(), weeks, run), derive_stable_label(run)
        )
