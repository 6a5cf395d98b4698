"""Send-time jobs that update the ledger's planned rows and keep the outbox in sync.

A message is released once and never deleted. After release its ledger row cannot be displaced, and suppressing the row
writes a withdrawal for the sender. Live messages therefore never outnumber the rows that count toward capacity.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.config import DEFAULT_POLICY, CampaignRun, Policy, Status, utc_day
from carepace.functions.dates import instant
from carepace.functions.dispatch import has_status, is_planned
from carepace.operators import delivery, vacancies
from carepace.operators.pacing import week_totals, weeks_containing
from carepace.operators.patients import with_priority
from carepace.operators.relational import bloom_prefilter
from carepace.operators.selection import PATIENT_COLUMNS
from carepace.operators.skew import salted_lookup_join
from carepace.operators.vacancies import LedgerDraft
from carepace.quality.checks import all_violations, blocked_campaigns
from carepace.quality.gold import halting_checks
from carepace.session import materialize
from carepace.sources import catalog
from carepace.sources.catalog import DISPATCH_KEY, WEEK_KEY
from carepace.sources.warehouse import Warehouse, derive_stable_label, stored_job

_CONTACT_FLAGS = (
    "has_opted_out",
    "already_scheduled",
    "do_not_contact",
    "consent_sms",
    "is_valid_phone",
)


@dataclass(frozen=True)
class SendFeedback:
    """Feedback received since the last message release.

    ``responses`` holds vendor responses keyed by dispatch ID; ``patient_responses`` is keyed by campaign and patient.
    ``suppressions`` lists patients whose suppression is not yet reflected in the feeds.
    """

    responses: DataFrame
    patient_responses: DataFrame | None = None
    suppressions: DataFrame | None = None


def recheck_ledger(
    warehouse: Warehouse, universe: DataFrame, run_time: datetime
) -> LedgerDraft:
    """Suppress every planned row, in any campaign, whose patient is no longer eligible."""
    return _withdraw_and_store(
        warehouse, _apply_eligibility_recheck(_open(warehouse), universe), run_time
    )


def record_responses(warehouse: Warehouse, responses: DataFrame) -> LedgerDraft:
    """Mark planned rows as sent or failed based on vendor responses."""
    draft = _open(warehouse)
    return _write_ledger_draft(
        warehouse, draft.revised(_apply_responses(draft.working, responses))
    )


def refill_week(
    warehouse: Warehouse, universe: DataFrame, run: CampaignRun
) -> LedgerDraft:
    """Recheck the eligibility of planned rows, then backfill the week's open slots."""
    patients = _prepare_send_time_universe(universe, run.policy)
    draft = vacancies.backfill(
        _apply_eligibility_recheck(_open(warehouse), patients),
        patients,
        warehouse[catalog.WEEKS].read(),
        run,
    )
    return _withdraw_and_store(warehouse, draft, run.run_time)


def admit_vips(
    warehouse: Warehouse, universe: DataFrame, run: CampaignRun
) -> LedgerDraft:
    """Admit available VIPs to the week. Displacements and admissions are committed in a single write."""
    patients = _prepare_send_time_universe(universe, run.policy)
    weeks = warehouse[catalog.WEEKS].read()
    draft = _open(warehouse)
    messages = read_outbox(warehouse, around=draft.working)
    return _write_ledger_draft(
        warehouse,
        vacancies.displace_for_vips(draft, patients, weeks, run, messages=messages),
    )


def backfill_week_until_full(
    warehouse: Warehouse, scored: DataFrame, suppressions: DataFrame, run: CampaignRun
) -> LedgerDraft:
    """Finalize the week against a send-time suppression list, replacing suppressed patients until the week is full."""
    weeks = warehouse[catalog.WEEKS].read()
    draft = vacancies.backfill_until_full(
        _open(warehouse), scored, weeks, suppressions, run
    )
    return _withdraw_and_store(warehouse, draft, run.run_time)


def run_send_cycle(
    warehouse: Warehouse, universe: DataFrame, responses: DataFrame, run: CampaignRun
) -> LedgerDraft:
    """Run a week's send cycle: (1) recheck, (2) admit VIPs, (3) backfill, (4) record responses, (5) backfill.

    The ledger is written once, at the end, so an interrupted cycle leaves it unchanged.
    """
    patients = _prepare_send_time_universe(universe, run.policy)
    weeks = warehouse[catalog.WEEKS].read()
    draft = _apply_eligibility_recheck(_open(warehouse), patients)
    messages = read_outbox(warehouse, around=draft.working)
    draft = vacancies.displace_for_vips(
        draft, patients, weeks, run, step=2, messages=messages
    )
    draft = vacancies.backfill(draft, patients, weeks, run, step=3)
    draft = draft.revised(_apply_responses(draft.working, responses))
    draft = vacancies.backfill(draft, patients, weeks, run, step=5)
    return _withdraw_and_store(warehouse, draft, run.run_time)


@stored_job
def advance_week(
    warehouse: Warehouse, feedback: SendFeedback, run: CampaignRun
) -> None:
    """Update all planned rows from the feedback and the universe table, then admit VIPs and backfill the week."""
    draft, patients, messages = _apply_feedback(
        warehouse, feedback, run.run_time, run.policy
    )
    weeks = warehouse[catalog.WEEKS].read()
    draft = vacancies.displace_for_vips(draft, patients, weeks, run, messages=messages)
    _withdraw_and_store(
        warehouse, vacancies.backfill(draft, patients, weeks, run), run.run_time
    )


@stored_job
def advance_running_weeks(
    warehouse: Warehouse, feedback: SendFeedback, run_time: datetime, policy: Policy
) -> None:
    """Update planned rows as in ``advance_week``, then backfill every campaign's running week without displacement."""
    draft, patients, _ = _apply_feedback(warehouse, feedback, run_time, policy)
    draft = vacancies.backfill_running_weeks(
        draft, patients, warehouse[catalog.WEEKS].read(), run_time, policy
    )
    _withdraw_and_store(warehouse, draft, run_time)


@stored_job
def release_due_messages(
    warehouse: Warehouse, run_time: datetime, policy: Policy = DEFAULT_POLICY
) -> None:
    """Record campaigns that violate a halting rule, and release messages for all other campaigns' running weeks."""
    ledger, weeks, blocked = (
        warehouse[spec]
        for spec in (catalog.LEDGER, catalog.WEEKS, catalog.BLOCKED_CAMPAIGNS)
    )
    checks = halting_checks(
        ledger.read(), materialize(week_totals(weeks.read(), ledger.read())), policy
    )
    blocked.replace(
        blocked_campaigns(all_violations(checks)),
        derive_stable_label(policy, ledger, weeks),
    )
    unblocked_weeks = weeks_containing(weeks.read(), utc_day(run_time)).join(
        blocked.read(), "campaign_id", "left_anti"
    )
    release_messages(
        warehouse,
        salted_lookup_join(ledger.read(), unblocked_weeks, WEEK_KEY, "left_semi"),
        run_time,
    )


@stored_job
def release_messages(
    warehouse: Warehouse, cleared: DataFrame, run_time: datetime
) -> None:
    """Add a message to the outbox for each planned row that has passed the final gate and has no message yet."""
    planned = cleared.where(is_planned())
    unreleased = planned.join(
        read_outbox(warehouse, around=planned), DISPATCH_KEY, "left_anti"
    )
    warehouse[catalog.OUTBOX].append_any(delivery.build_outbox(unreleased, run_time))


def read_outbox(warehouse: Warehouse, around: DataFrame | None = None) -> DataFrame:
    """Read released messages with flattened payloads, optionally pruned to the dispatch dates found in ``around``."""
    outbox = warehouse[catalog.OUTBOX]
    messages = (
        outbox.read() if around is None else outbox.read_days_of(around)
    ).select("*", "payload.*")
    return messages.select(
        "dispatch_id", *DISPATCH_KEY, "channel", "message_type", "released_ts"
    )


def read_ledger_with_messages(warehouse: Warehouse) -> DataFrame:
    """Read the ledger with ``released_ts``, ``withdrawn_ts`` and ``message_state`` (null for rows with no message).

    The state is ``LIVE`` if the message can still be sent, ``WITHDRAWN``, or the status from the vendor's response.
    """
    released = read_outbox(warehouse).select(*DISPATCH_KEY, "released_ts")
    withdrawn = (
        warehouse[catalog.WITHDRAWALS].read().select(*DISPATCH_KEY, "withdrawn_ts")
    )
    rows = salted_lookup_join(
        warehouse[catalog.LEDGER].read(),
        released.join(withdrawn, DISPATCH_KEY, "left"),
        DISPATCH_KEY,
    )
    state = (
        F.when(F.isnotnull("withdrawn_ts"), "WITHDRAWN")
        .when(is_planned(), "LIVE")
        .otherwise(F.col("send_status"))
    )
    return rows.withColumn("message_state", F.when(F.isnotnull("released_ts"), state))


def _apply_feedback(
    warehouse: Warehouse, feedback: SendFeedback, run_time: datetime, policy: Policy
) -> tuple[LedgerDraft, DataFrame, DataFrame]:
    """Apply vendor responses, the eligibility recheck and the suppression list to the ledger.

    Returns the updated draft, the candidate patients and the outbox messages for the planned rows' dispatch dates.
    """
    draft = _open(warehouse)
    patients = _prepare_send_time_universe(warehouse[catalog.UNIVERSE].read(), policy)
    messages = read_outbox(warehouse, around=draft.working)
    message_results = None
    if feedback.patient_responses is not None:
        message_results = delivery.aggregate_message_results(
            messages, feedback.patient_responses, run_time
        )
    draft = _apply_eligibility_recheck(
        draft.revised(
            _apply_responses(draft.working, feedback.responses, message_results)
        ),
        patients,
    )
    if feedback.suppressions is not None:
        draft = draft.revised(
            delivery.suppress_listed(draft.working, feedback.suppressions)
        )
        patients = patients.join(
            delivery.deduplicate_suppressions(feedback.suppressions),
            "patient_id",
            "left_anti",
        )
    return draft, patients, messages


def _prepare_send_time_universe(universe: DataFrame, policy: Policy) -> DataFrame:
    """Score patients and materialize the required columns once for reuse by all send-time steps."""
    patients = with_priority(universe, policy)
    return materialize(
        patients.select(
            *PATIENT_COLUMNS, "risk_tier_rank", "is_eligible", *_CONTACT_FLAGS
        )
    )


def _open(warehouse: Warehouse) -> LedgerDraft:
    return LedgerDraft.open(warehouse[catalog.LEDGER].read())


def _apply_eligibility_recheck(draft: LedgerDraft, universe: DataFrame) -> LedgerDraft:
    return draft.revised(delivery.recheck_suppressions(draft.working, universe))


def _apply_responses(
    dispatches: DataFrame,
    responses: DataFrame,
    message_results: DataFrame | None = None,
) -> DataFrame:
    filtered_responses = bloom_prefilter(responses, dispatches, ["dispatch_id"])
    return delivery.merge_send_results(
        dispatches, delivery.aggregate_send_results(filtered_responses), message_results
    )


def _withdraw_and_store(
    warehouse: Warehouse, draft: LedgerDraft, run_time: datetime
) -> LedgerDraft:
    """Write withdrawals before the ledger, so an interruption cannot leave a live message for a suppressed row."""
    if warehouse[catalog.OUTBOX].exists():
        withdrawals = warehouse[catalog.WITHDRAWALS]
        suppressed = draft.working.where(has_status(Status.SUPPRESSED))
        released = suppressed.join(
            read_outbox(warehouse, around=suppressed), DISPATCH_KEY, "left_semi"
        )
        new_withdrawals = released.join(
            withdrawals.read_days_of(suppressed), DISPATCH_KEY, "left_anti"
        )
        withdrawals.append_any(
            new_withdrawals.withColumn("withdrawn_ts", instant(run_time))
        )
    return _write_ledger_draft(warehouse, draft)


def _write_ledger_draft(warehouse: Warehouse, draft: LedgerDraft) -> LedgerDraft:
    """Replace the ledger's planned rows with the working set if it changed, rewriting only their date partitions."""
    ledger = warehouse[catalog.LEDGER]
    working = draft.working.select(catalog.LEDGER.columns)
    is_added = F.col("added_in") > 0
    if (
        not ledger.exists()
        or not draft.working.where(is_added | ~is_planned()).isEmpty()
    ):
        ledger.exchange_rows(
            draft.working.where(~is_added),
            lambda existing: existing.where(~is_planned()),
            working,
        )
    return draft
