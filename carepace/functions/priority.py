"""Column expressions for tier rank, priority score and queue sort order."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from carepace.config import Policy, ScoreTerm

# Sentinel date for patients with no recorded visit, which gives them the maximum recency score.
DEFAULT_LAST_VISIT_DATE = date(1900, 1, 1)


def days_since_visit(run_date: Column) -> Column:
    """Return the days from the last primary-care visit to the run date; negative for a future visit."""
    return F.datediff(
        run_date, F.coalesce("last_pcp_visit_dt", F.lit(DEFAULT_LAST_VISIT_DATE))
    ).cast("long")


def tier_rank(policy: Policy) -> Column:
    """Return the tier's 1-based position in the policy, or ``other_tier_rank`` if it is not listed."""
    position = F.array_position(F.lit(list(policy.tiers)), F.col("risk_tier"))
    return F.when(position > 0, position).otherwise(policy.other_tier_rank)


def score_input(term: ScoreTerm) -> Column:
    """Return the term's unweighted value, with nulls replaced by zero and any cap applied."""
    value = F.zeroifnull(term.column)
    return value if term.cap is None else F.least(value, F.lit(term.cap))


def priority_score(policy: Policy) -> Column:
    """Compute the weighted score. Terms are summed left to right, since floating-point addition order affects near-ties."""
    return reduce(
        operator.add,
        (score_input(term) * float(term.weight) for term in policy.score_terms),
    )


def queue_order() -> list[Column]:
    """Return the sort keys: tier, then score, with patient id as the tiebreaker for a deterministic total order."""
    return [
        F.asc("risk_tier_rank"),
        F.desc("weighted_priority_score"),
        F.asc("patient_id"),
    ]


def is_ranked_at_or_before(cutoff: Row) -> Column:
    """Check whether a row sorts at or before ``cutoff`` in ``queue_order``."""
    rank = F.col("risk_tier_rank")
    score = F.col("weighted_priority_score")
    tiebreak_condition = (score == cutoff.weighted_priority_score) & (
        F.col("patient_id") <= cutoff.patient_id
    )
    same_tier_condition = (rank == cutoff.risk_tier_rank) & (
        (score > cutoff.weighted_priority_score) | tiebreak_condition
    )
    return (rank < cutoff.risk_tier_rank) | same_tier_condition


def is_finite(column: str) -> Column:
    """Check that a double is neither NaN nor infinite."""
    return F.abs(column) < float("inf")
