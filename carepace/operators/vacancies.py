"""Backfill and VIP displacement operators that keep a planned week at capacity and in priority order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.config import CampaignRun, Policy, Status, Tier, utc_day
from carepace.functions.dispatch import has_status, in_week, is_one_of, is_planned
from carepace.operators.delivery import (
    apply_suppressions,
    deduplicate_suppressions,
    finalize_planned_dispatches,
    with_status,
)
from carepace.operators.pacing import (
    pacing_report,
    compute_week_state,
    weeks_containing,
)
from carepace.operators.ranking import top_n_rows
from carepace.operators.relational import latest_by
from carepace.operators.selection import (
    as_planned,
    available_patients,
    select_for_weeks,
    top_n_in_queue,
    with_dispatch_columns,
)
from carepace.operators.skew import salted_lookup_join
from carepace.session import materialize
from carepace.sources import catalog
from carepace.sources.catalog import WEEK_KEY


@dataclass(frozen=True)
class LedgerDraft:
    """A ledger with uncommitted changes.

    Only planned rows can change, and they are a small fraction of the ledger. Together with any added rows they form
    the ``working`` set, which is materialized after each change; the ``settled`` history is read but never copied.
    ``added_in`` records the step that added a row, and is 0 for existing rows.
    """

    settled: DataFrame
    working: DataFrame

    @classmethod
    def open(cls, ledger: DataFrame) -> LedgerDraft:
        rows = ledger.withColumn("added_in", F.lit(0).cast("long"))
        return cls(rows.where(~is_planned()), rows.where(is_planned()))

    @property
    def rows(self) -> DataFrame:
        """All ledger rows, including uncommitted changes."""
        return self.settled.unionByName(self.working)

    def revised(self, working: DataFrame) -> LedgerDraft:
        """Return a new draft with the working set replaced."""
        return LedgerDraft(
            self.settled, materialize(working.select(self.working.columns))
        )

    def extended(self, dispatches: DataFrame, step: int | Column) -> LedgerDraft:
        """Return a new draft with ``dispatches`` appended to the working set."""
        new_rows = dispatches.select(
            *catalog.LEDGER.columns, F.lit(step).cast("long").alias("added_in")
        )
        return LedgerDraft(
            self.settled, self.working.unionByName(materialize(new_rows))
        )


def backfill(
    draft: LedgerDraft,
    scored: DataFrame,
    weeks: DataFrame,
    run: CampaignRun,
    step: int = 1,
) -> LedgerDraft:
    """Fill the week's open slots with the next available patients, ranked after its existing rows."""
    week_state = compute_week_state(weeks, draft.rows, run)
    if not week_state.selection_limit:
        return draft
    candidates = available_patients(scored, draft.rows, run, new_to_week=True)
    selected = top_n_in_queue(candidates, week_state.selection_limit)
    return draft.extended(
        with_dispatch_columns(selected, run, week_state, week_state.highest_rank), step
    )


def backfill_running_weeks(
    draft: LedgerDraft,
    scored: DataFrame,
    weeks: DataFrame,
    run_time: datetime,
    policy: Policy,
) -> LedgerDraft:
    """Backfill all campaigns at once, each in its lowest-numbered week containing the UTC date of ``run_time``."""
    running_weeks = latest_by(
        weeks_containing(weeks, utc_day(run_time)), ["campaign_id"], [F.asc("week_num")]
    )
    week_lookup = running_weeks.select(
        "campaign_id", F.col("week_num").alias("running_week")
    )
    campaign_rows = materialize(
        salted_lookup_join(
            draft.rows.drop("dispatch_id", "suppression_reason"),
            week_lookup,
            ["campaign_id"],
            "inner",
        )
    )
    in_running_week = F.col("week_num").eqNullSafe(F.col("running_week"))
    rows_by_week = campaign_rows.where(in_running_week).groupBy(*WEEK_KEY)
    week_stats = rows_by_week.agg(
        F.max("selected_rank").alias("highest_rank"), F.count("*").alias("ledger_rows")
    )

    blocking_rows = campaign_rows.where(
        has_status(*policy.blocking_statuses) | in_running_week
    )
    selected = salted_lookup_join(
        select_for_weeks(
            scored, pacing_report(running_weeks, campaign_rows), blocking_rows
        ),
        week_stats,
        WEEK_KEY,
    )
    ranked = selected.withColumn(
        "selected_rank", F.col("selected_rank") + F.zeroifnull("highest_rank")
    )
    return draft.extended(
        as_planned(ranked, run_time, F.zeroifnull("ledger_rows")), step=1
    )


def displace_for_vips(
    draft: LedgerDraft,
    scored: DataFrame,
    weeks: DataFrame,
    run: CampaignRun,
    step: int = 1,
    messages: DataFrame | None = None,
) -> LedgerDraft:
    """Admit available VIPs, filling open slots first and then displacing the week's lowest-priority unsent patients.

    A row is protected from displacement if it has been sent, if it appears in the released ``messages`` (which may
    be in flight), or if its patient was a VIP at selection time or is one now.
    """
    week_state = compute_week_state(weeks, draft.rows, run)
    if not week_state.in_calendar:
        return draft
    is_vip = is_one_of("risk_tier", Tier.VIP)
    vip_candidates = materialize(
        available_patients(scored.where(is_vip), draft.rows, run, new_to_week=True)
    )
    slot_shortfall = vip_candidates.count() - week_state.selection_limit
    displaced_count = 0
    if slot_shortfall > 0:
        protected_patients = scored.where(is_vip).select("patient_id")
        if messages is not None:
            protected_patients = protected_patients.union(
                messages.where(in_week(run)).select("patient_id")
            ).distinct()
        draft, displaced_count = _displace_lowest(
            draft, protected_patients, run, slot_shortfall
        )
    admitted = top_n_in_queue(
        vip_candidates, week_state.selection_limit + displaced_count, stored=True
    )
    return draft.extended(
        with_dispatch_columns(admitted, run, week_state, week_state.highest_rank), step
    )


def _displace_lowest(
    draft: LedgerDraft, protected_patients: DataFrame, run: CampaignRun, limit: int
) -> tuple[LedgerDraft, int]:
    """Displace up to ``limit`` lowest-priority rows and return the updated draft and the number displaced.

    Rows have no reliable join key, so they are updated by row number instead of through a join.
    """
    is_planned_non_vip = in_week(run) & is_planned() & ~is_one_of("risk_tier", Tier.VIP)
    flagged = materialize(
        salted_lookup_join(
            draft.working.where(is_planned_non_vip),
            protected_patients.withColumn("is_safe", F.lit(True)),
            ["patient_id"],
        )
    )
    displaceable = flagged.where(F.isnull("is_safe"))
    displaceable_count = displaceable.count()
    if not displaceable_count:
        return draft, 0

    tie_breakers = [
        "patient_id",
        "selected_rank",
        "risk_tier",
        "suppression_reason",
        "dispatch_ts",
        "dispatch_id",
    ]
    sort_order = [
        F.asc_nulls_first("weighted_priority_score"),
        *map(F.desc_nulls_first, tie_breakers),
    ]
    ranked = top_n_rows(displaceable, sort_order, displaceable_count)
    updated = with_status(
        ranked, F.col("position") <= limit, F.lit(Status.DISPLACED)
    ).drop("position")
    week_rows = flagged.where("is_safe").unionByName(updated).drop("is_safe")
    return draft.revised(
        draft.working.where(~is_planned_non_vip).unionByName(week_rows)
    ), min(limit, displaceable_count)


def backfill_until_full(
    draft: LedgerDraft,
    scored: DataFrame,
    weeks: DataFrame,
    suppressions: DataFrame,
    run: CampaignRun,
) -> LedgerDraft:
    """Finalize the week against a suppression list, backfilling until it is full or no candidates remain.

    All backfill rounds are computed at once. With ``k`` open slots, the patient at queue position ``p > k``
    replaces the ``(p - k)``-th suppressed patient, but only if that patient was also selected.
    ``added_in`` is the backfill round that would have added the row.
    """
    finalized = apply_suppressions(draft.working.where(in_week(run)), suppressions)
    draft = draft.revised(draft.working.where(~in_week(run)).unionByName(finalized))
    week_state = compute_week_state(weeks, draft.rows, run)
    open_slots = week_state.selection_limit
    if not open_slots:
        return draft

    available = available_patients(scored, draft.rows, run, new_to_week=True)
    candidates = materialize(
        available.join(deduplicate_suppressions(suppressions), "patient_id", "left")
    )
    suppressed_count = candidates.where("is_listed").count()
    queue = top_n_in_queue(
        candidates, open_slots + suppressed_count, stored=True
    ).withColumn("replaces", F.col("position") - open_slots)
    dropouts = top_n_rows(
        queue.where("is_listed"), [F.asc("position")], suppressed_count, "dropout"
    )
    selected_dropouts = dropouts.where(F.col("replaces") < F.col("dropout")).select(
        "dropout", "replaces"
    )

    chains = _chain_lengths(selected_dropouts).withColumnRenamed("dropout", "replaces")
    selected = queue.join(chains, "replaces", "left").where(
        (F.col("replaces") <= 0) | F.isnotnull("length")
    )
    dispatches = finalize_planned_dispatches(
        with_dispatch_columns(selected, run, week_state, week_state.highest_rank)
    )
    return draft.extended(dispatches, F.zeroifnull("length") + 1)


def _chain_lengths(dropouts: DataFrame) -> DataFrame:
    """For each dropout (suppressed patient), count the consecutive dropouts in its slot, up to and including itself.

    Uses pointer jumping, so a chain of length ``n`` takes ``log2(n)`` iterations.
    """
    links = materialize(dropouts.withColumn("length", F.lit(1).cast("long")))
    while not links.where(F.col("replaces") > 0).isEmpty():
        predecessors = links.toDF("replaces", "earlier_replaces", "earlier_length")
        links = materialize(
            salted_lookup_join(links, predecessors, ["replaces"]).select(
                "dropout",
                F.coalesce("earlier_replaces", "replaces").alias("replaces"),
                (F.col("length") + F.zeroifnull("earlier_length")).alias("length"),
            )
        )
    return links.select("dropout", "length")
