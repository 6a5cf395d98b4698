"""Rank the priority queue and select patients from it within the weekly and cumulative caps."""

from __future__ import annotations

import math
from datetime import date, datetime
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.config import DEFAULT_POLICY, CampaignRun, Policy, Status, Tier
from carepace.functions.dates import instant
from carepace.functions.dispatch import has_status, in_campaign, in_week
from carepace.functions.priority import is_ranked_at_or_before, queue_order
from carepace.operators.pacing import (
    WeekState,
    campaign_schedule,
    pacing_report,
    compute_week_state,
    weeks_containing,
)
from carepace.operators.ranking import (
    top_n_rows,
    fits_in_heap,
    number_materialized_rows,
    running_total,
    explode_positions,
)
from carepace.operators.skew import salted_lookup_join
from carepace.session import materialize, run_concurrently
from carepace.sources import catalog
from carepace.sources.catalog import PAIR_KEY, WEEK_KEY

PATIENT_COLUMNS = ("patient_id", "risk_tier", "weighted_priority_score")

# The cutoff for a large selection is estimated from a sample containing about this many of the selected patients.
CUTOFF_SAMPLE_SIZE = 1_000


def eligible_pool(scored: DataFrame) -> DataFrame:
    """Return the eligible patients, with only the columns needed to order the queue."""
    return scored.where("is_eligible").select(*PATIENT_COLUMNS, "risk_tier_rank")


def rank_queue(scored: DataFrame) -> DataFrame:
    """Rank all eligible patients in queue order."""
    ranked = number_materialized_rows(
        materialize(eligible_pool(scored)), queue_order(), "selected_rank"
    )
    return ranked.select(*PATIENT_COLUMNS, "selected_rank")


def top_n_in_queue(pool: DataFrame, count: int, stored: bool = False) -> DataFrame:
    """Return the first ``count`` patients of ``pool`` in queue order, with a 1-based ``position``.

    For a large count, only patients up to a sampled cutoff, about 20% past the count, are sorted. The cutoff includes
    the patient id, so it works even when all scores tie. If it yields too few rows, the whole pool is sorted instead.
    This path scans the pool several times, so it materializes the pool first unless ``stored`` says it already is.
    """
    if fits_in_heap(count):
        return top_n_rows(pool, queue_order(), count)
    pool = pool if stored else materialize(pool)
    sample_size = math.ceil(1.2 * min(count, CUTOFF_SAMPLE_SIZE))
    sample = (
        pool.sample(min(1.0, CUTOFF_SAMPLE_SIZE / count), seed=0)
        .orderBy(*queue_order())
        .take(sample_size)
    )
    if (
        len(sample) == sample_size
        and (pruned := pool.where(is_ranked_at_or_before(sample[-1]))).count() >= count
    ):
        pool = pruned
    return number_materialized_rows(pool, queue_order()).where(
        F.col("position") <= count
    )


def available_patients(
    scored: DataFrame, ledger: DataFrame, run: CampaignRun, new_to_week: bool = False
) -> DataFrame:
    """Return eligible patients with no blocking dispatch in any week of the run's campaign.

    Failed and suppressed dispatches do not block a patient. With ``new_to_week``, they still exclude the patient from
    the same week, because the ledger accepts one row per patient and week and the slot would go unfilled.
    """
    is_blocking = in_campaign(run) & has_status(*run.policy.blocking_statuses)
    if new_to_week:
        is_blocking = is_blocking | in_week(run)
    blocked_ids = ledger.where(is_blocking).select("patient_id").distinct()
    return eligible_pool(scored).join(blocked_ids, "patient_id", "left_anti")


def with_dispatch_columns(
    selected: DataFrame, run: CampaignRun, week: WeekState, rank_offset: int = 0
) -> DataFrame:
    """Add the ledger columns for planned dispatches, ranking each patient at ``position`` plus ``rank_offset``."""
    week_cols = {
        "campaign_id": F.lit(run.campaign_id),
        "week_num": F.lit(run.week).cast("long"),
    }
    ranked = selected.withColumns(
        week_cols | {"selected_rank": F.col("position") + rank_offset}
    )
    return as_planned(ranked, run.run_time, F.lit(week.ledger_rows))


def as_planned(
    selected: DataFrame, run_time: datetime, ledger_row_count: Column
) -> DataFrame:
    """Add a dispatch id, timestamp and planned status to the patients selected for a campaign week.

    The id is a deterministic hash, so task retries and reruns reproduce it. It includes ``ledger_row_count``, the
    week's existing row count, which only increases, so it differs from the id of any earlier row for the same patient.
    """
    id_parts = [
        F.length("campaign_id"),
        *WEEK_KEY,
        F.unix_micros(instant(run_time)),
        ledger_row_count,
    ]
    return selected.withColumns(
        {
            "dispatch_id": F.md5(F.concat_ws(":", *id_parts, "patient_id")),
            "dispatch_ts": instant(run_time),
            "send_status": F.lit(Status.PLANNED),
            "suppression_reason": F.lit(None).cast("string"),
        }
    )


def plan_week(
    scored: DataFrame, ledger: DataFrame, weeks: DataFrame, run: CampaignRun
) -> DataFrame:
    """Return the run's candidates: the top available patients, as many as both caps allow, ranked from 1."""
    week = compute_week_state(weeks, ledger, run)
    selected = top_n_in_queue(
        available_patients(scored, ledger, run), week.selection_limit
    )
    return with_dispatch_columns(selected, run, week).select(catalog.LEDGER.columns)


def new_dispatches(
    candidates: DataFrame, ledger: DataFrame, run: CampaignRun
) -> DataFrame:
    """Return the candidates with no existing ledger row, of any status, in the run's week."""
    existing_ids = ledger.where(in_week(run)).select("patient_id").distinct()
    return candidates.join(existing_ids, "patient_id", "left_anti").select(
        candidates.columns
    )


def select_with_tier_floor(
    scored: DataFrame,
    ledger: DataFrame,
    weeks: DataFrame,
    run: CampaignRun,
    share: Fraction,
    tier: str = Tier.HIGH,
) -> DataFrame:
    """Select the week's patients using ``fill_with_tier_floor``, ranked from 1."""
    slots = compute_week_state(weeks, ledger, run).selection_limit
    return fill_with_tier_floor(
        available_patients(scored, ledger, run), slots, share, run.policy, tier
    ).select(
        F.lit(run.campaign_id).alias("campaign_id"),
        F.lit(run.week).cast("long").alias("week_num"),
        *PATIENT_COLUMNS,
        F.col("position").alias("selected_rank"),
        "by_floor",
    )


def fill_with_tier_floor(
    pool: DataFrame, slots: int, share: Fraction, policy: Policy, tier: str = Tier.HIGH
) -> DataFrame:
    """Fill the slots, reserving ``share`` of them for ``tier`` regardless of how many patients are in higher tiers.

    Reserved slots that the tier cannot fill return to the general queue. ``by_floor`` flags patients selected only
    because of the floor. The queue is ordered by tier first, so the tier counts alone determine each tier's quota.
    """
    if not 0 <= share <= 1 or tier not in policy.tiers:
        raise ValueError(
            "the floor must be a share between 0 and 1, for a tier that the policy contacts"
        )
    pool = materialize(pool)
    tier_counts = dict.fromkeys(policy.tiers, 0) | dict(
        pool.groupBy("risk_tier").count().collect()
    )
    base_quotas = _tier_quotas(tier_counts, slots, {})

    selections = []
    offset = 0
    position = F.col("position")
    for name, quota in _tier_quotas(
        tier_counts, slots, {tier: math.ceil(slots * share)}
    ).items():
        selected = top_n_in_queue(
            pool.where(F.col("risk_tier") == name), quota, stored=True
        )
        selections.append(
            selected.withColumns(
                {
                    "position": position + offset,
                    "by_floor": position > base_quotas[name],
                }
            )
        )
        offset += quota
    return reduce(DataFrame.unionByName, selections)


def _tier_quotas(
    tier_counts: dict[str, int], slots: int, floors: dict[str, int]
) -> dict[str, int]:
    """Allocate each tier its floor, capped at its patient count, then allocate the remaining slots in tier order."""
    quotas = {
        tier: min(floors.get(tier, 0), count) for tier, count in tier_counts.items()
    }
    for tier, count in tier_counts.items():
        quotas[tier] += min(count - quotas[tier], slots - sum(quotas.values()))
    return quotas


def plan_campaign(scored: DataFrame, weeks: DataFrame, campaign_id: str) -> DataFrame:
    """Allocate the current queue across all weeks of a campaign that has sent nothing yet, within both caps."""
    # Each week is assigned the next contiguous range of queue positions, up to its capacity.
    slots = 0
    assignments = [F.lit(None).cast("struct<week_num:bigint,selected_rank:bigint>")]
    for week in campaign_schedule(weeks, campaign_id):
        rank = (F.col("position") - slots).alias("selected_rank")
        slots += max(
            0, min(week.weekly_target_count, week.cumulative_target_count - slots)
        )
        assignments.append(
            F.when(
                F.col("position") <= slots,
                F.struct(F.lit(week.week_num).alias("week_num"), rank),
            )
        )

    assigned = top_n_in_queue(eligible_pool(scored), slots).withColumn(
        "place", F.coalesce(*assignments)
    )
    campaign_col = F.lit(campaign_id).alias("campaign_id")
    return assigned.select(
        campaign_col, "place.week_num", *PATIENT_COLUMNS, "place.selected_rank"
    )


def plan_open_campaigns(
    scored: DataFrame,
    ledger: DataFrame,
    weeks: DataFrame,
    day: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Select patients for every campaign week containing ``day``, each under its own caps and blocking dispatches."""
    limits = pacing_report(weeks_containing(weeks, day), ledger)
    return select_for_weeks(
        scored, limits, ledger.where(has_status(*policy.blocking_statuses))
    )


def select_for_weeks(
    scored: DataFrame, limits: DataFrame, holds: DataFrame
) -> DataFrame:
    """Select the top ``selection_limit`` patients for each week in ``limits``, excluding its campaign's ``holds``.

    This avoids a cross join of campaigns with the full queue. A campaign with ``k`` slots and ``h`` blocked patients
    needs only the first ``k + h`` positions, so only those are generated and the blocked ones are then removed.
    Cost scales with the output and the holds of campaigns with open slots; other holds are never joined to the queue.
    """
    pool, (week_depths, holds, max_depth) = run_concurrently(
        scored.sparkSession,
        partial(materialize, eligible_pool(scored)),
        partial(_compute_queue_depths, limits, holds),
    )
    queue = materialize(
        top_n_in_queue(pool, max_depth, stored=True).select(
            *PATIENT_COLUMNS, "position"
        )
    )
    blocked_positions = (
        salted_lookup_join(holds, queue, ["patient_id"], "inner")
        .select("campaign_id", "position")
        .distinct()
    )

    positions = explode_positions(week_depths, F.least("depth", F.lit(queue.count())))
    available_positions = positions.join(
        blocked_positions, ["campaign_id", "position"], "left_anti"
    )
    ranked = running_total(
        available_positions, WEEK_KEY, F.col("position"), F.lit(1), "selected_rank"
    )
    selected = materialize(
        ranked.where(F.col("selected_rank") <= F.col("selection_limit"))
    )
    return salted_lookup_join(selected, queue, ["position"]).select(
        *WEEK_KEY, *PATIENT_COLUMNS, "selected_rank"
    )


def _compute_queue_depths(
    limits: DataFrame, holds: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the required queue ``depth`` per week with open slots, those campaigns' holds, and the maximum depth."""
    limits = materialize(
        limits.where(F.col("selection_limit") > 0).select(*WEEK_KEY, "selection_limit")
    )
    holds = materialize(
        salted_lookup_join(
            holds.select(*PAIR_KEY).dropna(), limits, ["campaign_id"], "left_semi"
        )
    )
    hold_counts = holds.groupBy("campaign_id").agg(F.count("*").alias("holds"))
    depth = F.col("selection_limit") + F.zeroifnull("holds")
    week_depths = materialize(
        limits.join(hold_counts, "campaign_id", "left").select(
            *limits.columns, depth.alias("depth")
        )
    )
    return week_depths, holds, week_depths.agg(F.zeroifnull(F.max("depth"))).first()[0]
