"""Jobs that update the Gold tables: the calendar, the ledger and the appointment facts."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from carepace.config import CampaignRun
from carepace.operators.outcomes import appointment_events
from carepace.operators.pacing import require_distinct_weeks, compute_week_state
from carepace.operators.relational import upsert
from carepace.operators.selection import (
    available_patients,
    fill_with_tier_floor,
    new_dispatches,
    plan_week,
    with_dispatch_columns,
)
from carepace.session import materialize
from carepace.sources import catalog
from carepace.sources.warehouse import Table, Warehouse, stored_job


def build_gold(
    warehouse: Warehouse,
    scored: DataFrame,
    outcomes: DataFrame,
    week_updates: DataFrame | None,
    run: CampaignRun,
) -> None:
    """Merge the calendar, plan the run's week against it, and merge the appointment facts."""
    merge_calendar(warehouse, week_updates)
    plan_dispatches(warehouse, scored, run)
    merge_appointments(warehouse, outcomes)


@stored_job
def merge_calendar(warehouse: Warehouse, week_updates: DataFrame | None) -> None:
    """Upsert weeks into the calendar. Existing weeks are never deleted."""
    if week_updates is None:
        warehouse[catalog.WEEKS].create()
        return
    require_distinct_weeks(week_updates)
    _upsert_changed_partitions(warehouse[catalog.WEEKS], week_updates, catalog.WEEK_KEY)


def refresh_candidates(
    warehouse: Warehouse, scored: DataFrame, run: CampaignRun
) -> DataFrame:
    """Overwrite the candidates table with this run's candidates and return them."""
    candidates = warehouse[catalog.CANDIDATES]
    candidates.replace(
        plan_week(
            scored,
            warehouse[catalog.LEDGER].read(),
            warehouse[catalog.WEEKS].read(),
            run,
        )
    )
    return candidates.read()


@stored_job
def plan_dispatches(warehouse: Warehouse, scored: DataFrame, run: CampaignRun) -> None:
    """Select candidates and append those not already in the ledger for this week. A rerun appends nothing."""
    ledger = warehouse[catalog.LEDGER]
    ledger.append_any(
        new_dispatches(refresh_candidates(warehouse, scored, run), ledger.read(), run)
    )


@stored_job
def plan_with_tier_floor(
    warehouse: Warehouse, scored: DataFrame, run: CampaignRun, share: Fraction
) -> None:
    """Fill the week's open slots, reserving ``share`` for the HIGH tier, and record the selections due to that floor."""
    ledger = warehouse[catalog.LEDGER]
    week_state = compute_week_state(warehouse[catalog.WEEKS].read(), ledger.read(), run)
    candidates = available_patients(scored, ledger.read(), run, new_to_week=True)
    selected = fill_with_tier_floor(
        candidates, week_state.selection_limit, share, run.policy
    )
    dispatches = materialize(
        with_dispatch_columns(selected, run, week_state, week_state.highest_rank)
    )
    if dispatches.isEmpty():
        ledger.create()
        return
    warehouse[catalog.CANDIDATES].replace(dispatches)
    warehouse[catalog.FLOOR_CHOICES].append(dispatches)
    ledger.append(dispatches)


@stored_job
def merge_appointments(
    warehouse: Warehouse, outcomes: DataFrame, label: str | None = None
) -> None:
    """Upsert curated bookings, reschedules and cancellations into the fact table. Facts are never deleted.

    ``label`` identifies the version of ``outcomes``. The merge is skipped if the table was last written from it.
    """
    facts = warehouse[catalog.APPOINTMENTS]
    if label is None or not facts.is_at(label):
        _upsert_changed_partitions(
            facts, materialize(appointment_events(outcomes)), ["outcome_id"], label
        )


def _upsert_changed_partitions(
    table: Table, source: DataFrame, keys: Sequence[str], label: str | None = None
) -> None:
    """Upsert into a table, rewriting only the affected date partitions. Skip the write if nothing changed."""
    target = table.read()
    if not table.exists():
        table.replace(upsert(target, source, keys), label)
        return
    changed_rows = materialize(source.select(target.columns).subtract(target))
    if changed_rows.isEmpty():
        return
    if table.spec.day_of:
        stale_rows = target.join(changed_rows, list(keys), "left_semi")
        table.rewrite_days(
            stale_rows, lambda rows: upsert(rows, changed_rows, keys), label
        )
    else:
        table.replace(upsert(target, changed_rows, keys), label)
