"""History of each patient's tier and eligibility as validity periods (SCD Type 2).

A patient's timeline is normally one window partition. Hot keys are split into time buckets, and one summary row per
bucket is used to derive each bucket's initial state and the start of the next period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepace.config import DEFAULT_POLICY, Policy
from carepace.functions.contact import is_eligible, is_true, is_valid_phone
from carepace.operators import patients
from carepace.operators.outcomes import (
    curate_events,
    outcome_flags,
    filter_suppression_events,
)
from carepace.operators.skew import hot_key_predicate, salted_lookup_join
from carepace.session import materialize
from carepace.sources.feeds import Feeds

# A time bucket (the ``span`` column) covers 2**n microseconds, about a minute.
TIME_BUCKET_BITS = 26

_STATE_COLUMNS = ("snapshot", "arrival", "has_opted_out", "already_scheduled")
_BUCKET_KEY = ["patient_id", "span"]


def build_state_history(feeds: Feeds, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per patient and maximal period of unchanged tier and eligibility, in event time.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current state, which matches the universe.
    History starts at a patient's first snapshot or arrival, and uses only the deduplicated version of each event.
    """
    updates = materialize(_build_state_updates(feeds))
    is_hot = hot_key_predicate(updates, ["patient_id"])
    if is_hot is None:
        return _build_validity_periods(
            updates.withColumn("span", F.lit(0)), policy
        ).drop("span")

    updates = updates.withColumn(
        "span",
        F.when(
            is_hot, F.shiftright(F.unix_micros("valid_from"), TIME_BUCKET_BITS)
        ).otherwise(0),
    )
    bucket_window = Window.partitionBy("patient_id").orderBy("span")
    bucket_summaries = (
        updates.where(is_hot)
        .groupBy(*_BUCKET_KEY)
        .agg(*map(_latest_non_null, _STATE_COLUMNS))
    )
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    initial_states = bucket_summaries.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in _STATE_COLUMNS
        }
    )
    periods = materialize(
        _build_validity_periods(
            updates.unionByName(initial_states, allowMissingColumns=True), policy
        )
    )

    first_starts = (
        periods.where(is_hot)
        .groupBy(*_BUCKET_KEY)
        .agg(F.min("valid_from").alias("first"))
    )
    next_starts = first_starts.select(
        *_BUCKET_KEY, F.lead("first").over(bucket_window).alias("following")
    )
    hot_periods = salted_lookup_join(
        periods.where(is_hot), next_starts, _BUCKET_KEY
    ).withColumn("valid_to", F.coalesce("valid_to", "following"))
    return (
        periods.where(~is_hot).unionByName(hot_periods.drop("following")).drop("span")
    )


def _latest_non_null(fact: str) -> Column:
    return F.max_by(fact, F.when(F.isnotnull(fact), F.col("valid_from"))).alias(fact)


def _build_state_updates(feeds: Feeds) -> DataFrame:
    """Return one row per patient and update timestamp, with only the state columns set at that time populated."""
    valid_phone = is_valid_phone().alias("is_valid_phone")
    snapshot = F.struct(
        "intake_ts", "risk_tier", "consent_sms", "do_not_contact", valid_phone
    )
    snapshots = patients.newest_intake(
        patients.clean_intake(feeds.intake), by=["intake_ts"]
    ).select(
        "patient_id", F.col("intake_ts").alias("valid_from"), snapshot.alias("snapshot")
    )
    arrival = F.struct("arrival_ts", F.col("risk_tier").alias("arrival_tier"))
    arrivals = patients.newest_arrivals(
        patients.clean_arrivals(feeds.vip), by=["arrival_ts"]
    ).select(
        "patient_id", F.col("arrival_ts").alias("valid_from"), arrival.alias("arrival")
    )
    events_by_type = filter_suppression_events(curate_events(feeds.outcomes)).groupBy(
        "patient_id", "event_type"
    )
    flags = outcome_flags(
        events_by_type.agg(F.min("event_ts").alias("valid_from")), by=["valid_from"]
    ).replace(False, None)

    updates = snapshots.unionByName(arrivals, allowMissingColumns=True).unionByName(
        flags, allowMissingColumns=True
    )
    return updates.groupBy("patient_id", "valid_from").agg(
        *map(_latest_non_null, _STATE_COLUMNS)
    )


def _build_validity_periods(updates: DataFrame, policy: Policy) -> DataFrame:
    """Build the periods that start in each bucket. A row with null ``valid_from`` only seeds the initial state."""
    window = Window.partitionBy(*_BUCKET_KEY).orderBy("valid_from")
    forward_filled = updates.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in _STATE_COLUMNS}
    )
    flattened = forward_filled.where(
        F.isnotnull("snapshot") | F.isnotnull("arrival")
    ).select(
        *_BUCKET_KEY,
        "valid_from",
        "snapshot.*",
        "arrival.*",
        *(is_true(flag).alias(flag) for flag in _STATE_COLUMNS[2:]),
    )
    state = F.struct("risk_tier", is_eligible(policy).alias("is_eligible"))
    resolved = flattened.withColumns(
        {
            "risk_tier": patients.resolved_tier(),
            "is_valid_phone": is_true("is_valid_phone"),
        }
    )
    states = resolved.withColumn("state", state).withColumn(
        "before", F.lag("state").over(window)
    )
    changes = states.where(
        F.isnotnull("valid_from") & ~F.col("state").eqNullSafe(F.col("before"))
    )
    return changes.select(
        *_BUCKET_KEY,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        "state.*",
    )
