"""Explain why each patient is included in or excluded from a week's selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.config import CampaignRun, Event, Status
from carepace.functions.contact import (
    DEFAULT_SUPPRESSION_REASON,
    contact_suppression_reason,
    is_true,
)
from carepace.functions.dispatch import has_status, in_campaign
from carepace.functions.priority import queue_order
from carepace.operators.outcomes import filter_suppression_events
from carepace.operators.pacing import compute_week_state
from carepace.operators.patients import with_priority
from carepace.operators.ranking import number_materialized_rows
from carepace.operators.selection import PATIENT_COLUMNS
from carepace.session import materialize

# Decision label for each ledger status that can block reselection, in order of precedence.
HOLD_DECISIONS = {
    Status.SENT: "ALREADY_SENT",
    Status.PLANNED: "ALREADY_PLANNED",
    Status.DISPLACED: "DISPLACED",
    Status.SUPPRESSED: "SUPPRESSED",
    Status.FAILED: "FAILED",
}


def explain_selection(
    universe: DataFrame,
    events: DataFrame,
    ledger: DataFrame,
    weeks: DataFrame,
    run: CampaignRun,
) -> DataFrame:
    """Return each patient's ``decision``: a ``HOLD_DECISIONS`` label, ``INELIGIBLE``, ``CHOSEN`` or ``WAITING``.

    The last two have a ``queue_position``. Ineligible patients get the suppression reason a recheck would assign. For
    an opt-out or booking, the ID of the earliest such curated event is included as evidence.
    """
    holds = ledger.where(
        in_campaign(run) & has_status(*run.policy.blocking_statuses)
    ).groupBy("patient_id")
    hold_label = F.coalesce(
        *(
            F.when(F.bool_or(has_status(status)), label)
            for status, label in HOLD_DECISIONS.items()
        )
    )
    evidence_event = F.min(
        F.struct(F.col("event_type") != Event.OPT_OUT, "event_ts", "event_id")
    )
    events_by_patient = filter_suppression_events(events).groupBy("patient_id")

    reason = F.when(
        ~is_true("is_eligible"),
        F.coalesce(contact_suppression_reason(), F.lit(DEFAULT_SUPPRESSION_REASON)),
    )
    patients = materialize(
        with_priority(universe, run.policy)
        .select(*PATIENT_COLUMNS, "risk_tier_rank", reason.alias("ineligible_reason"))
        .join(holds.agg(hold_label.alias("hold")), "patient_id", "left")
        .join(
            events_by_patient.agg(
                evidence_event["event_id"].alias("evidence_event_id")
            ),
            "patient_id",
            "left",
        )
    )
    is_candidate = F.isnull("hold") & F.isnull("ineligible_reason")
    queue = number_materialized_rows(
        patients.where(is_candidate), queue_order(), "queue_position"
    )

    limit = compute_week_state(weeks, ledger, run).selection_limit
    decision = (
        F.when(F.col("queue_position") <= limit, "CHOSEN")
        .when(is_candidate, "WAITING")
        .otherwise("INELIGIBLE")
    )
    return queue.unionByName(
        patients.where(~is_candidate), allowMissingColumns=True
    ).select(
        *PATIENT_COLUMNS,
        F.coalesce("hold", decision).alias("decision"),
        "queue_position",
        "ineligible_reason",
        "evidence_event_id",
    )
