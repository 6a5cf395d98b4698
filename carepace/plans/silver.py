"""Build the Silver tables, either by a full rebuild from Bronze or by incrementally merging newly loaded rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.config import (
    DEFAULT_LOOKBACK,
    NO_SAFEGUARDS,
    DEFAULT_POLICY,
    LateArrivalWindow,
    Policy,
    Safeguards,
    utc_day,
)
from carepace.functions.dates import instant
from carepace.functions.priority import days_since_visit
from carepace.operators import outcomes, patients
from carepace.operators.history import affected_patients, rows_of
from carepace.operators.payloads import mark_unverified_consent_ineligible
from carepace.operators.relational import (
    bloom_prefilter,
    split_possible_duplicates,
    upsert,
)
from carepace.plans.bronze import screen_payloads
from carepace.session import estimate_input_bytes, materialize, run_concurrently
from carepace.sources import catalog
from carepace.sources.feeds import Feeds
from carepace.sources.inline import create_inline_table
from carepace.sources.warehouse import (
    Table,
    Warehouse,
    derive_stable_label,
    generate_unique_label,
    stored_job,
)

# At or above this size, isolating duplicate events first is cheaper than shuffling all Bronze outcomes.
LARGE_FEED_BYTES = 64 * 1024 * 1024

# Label prefix marking a universe that is in sync with the latest-record tables.
_REFRESHABLE_PREFIX = "refreshable_"


def build_silver(
    warehouse: Warehouse,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
    safeguards: Safeguards = NO_SAFEGUARDS,
) -> None:
    """Update the curated outcomes, universe and scores tables, skipping any whose inputs are unchanged."""
    curated, universe, scores = (warehouse[spec] for spec in catalog.SILVER)
    if safeguards.late_window:
        _curate_within_windows(warehouse, safeguards.late_window, run_time)
    else:
        _update_curated_outcomes(warehouse)

    universe_label = derive_stable_label(
        utc_day(run_time),
        policy,
        safeguards.reject_payloads,
        curated,
        *warehouse.bronze(),
    )
    if not universe.is_at(universe_label):
        universe.replace(
            _compute_universe(
                warehouse, utc_day(run_time), policy, safeguards.reject_payloads
            ),
            universe_label,
        )

    scores.replace(
        patients.score_patients(universe.read(), run_time, policy),
        derive_stable_label(run_time, policy, universe),
    )


def _compute_universe(
    warehouse: Warehouse, run_date: date, policy: Policy, reject_payloads: bool
) -> DataFrame:
    feeds = warehouse.feeds()
    events = warehouse[catalog.OUTCOMES].read()
    if not reject_payloads:
        return patients.patient_universe(feeds, run_date, policy, events)
    screened = screen_payloads(warehouse, copy_accepted_payloads=False)
    accepted_feeds = feeds._replace(
        intake=screened.where(F.col("disposition") == "accepted")
    )
    return mark_unverified_consent_ineligible(
        patients.patient_universe(accepted_feeds, run_date, policy, events), screened
    )


@stored_job
def _update_curated_outcomes(warehouse: Warehouse) -> None:
    """Merge rows appended to Bronze since the last build, or rebuild in full if they cannot be identified."""
    raw = warehouse[catalog.RAW_OUTCOMES]
    curated = warehouse[catalog.OUTCOMES]
    if curated.is_at(label := derive_stable_label(raw)):
        return
    appended = raw.read_appended_since(curated.last_label())
    if appended is None:
        _rebuild_curated_outcomes(raw, curated, label)
        return
    existing = bloom_prefilter(curated.read(), appended, ["event_id"])
    _apply_changes(
        warehouse,
        materialize(
            outcomes.compute_version_changes(
                existing, outcomes.clean_outcomes(appended)
            )
        ),
        label,
    )


def _rebuild_curated_outcomes(raw: Table, curated: Table, label: str) -> None:
    """Rebuild the curated table. Bronze has the same layout, so events without duplicates can skip the shuffle."""
    if not raw.exists() or estimate_input_bytes(raw.read()) < LARGE_FEED_BYTES:
        curated.replace(outcomes.curate_outcomes(raw.read()), label)
        return
    unique_events, possible_duplicates = split_possible_duplicates(
        raw.read(), ["event_id"]
    )
    curated.replace(
        outcomes.curate_outcomes(possible_duplicates),
        label,
        arranged=outcomes.clean_outcomes(unique_events),
    )


def _curate_within_windows(
    warehouse: Warehouse, window: LateArrivalWindow, run_time: datetime
) -> None:
    """Curate on-time events and route the rest to the late outcomes table.

    Each run's window is logged as one row and applies to the data loaded after the previous run. A rebuild therefore
    never admits an event previously rejected as too late, or drops one that arrived on time.
    """
    raw = warehouse[catalog.RAW_OUTCOMES]
    window_log = warehouse[catalog.LATE_WINDOWS]
    bounds = run_time, window.last_run, run_time - window.look_back
    entry = create_inline_table(warehouse.spark, [bounds], window_log.spec.schema)
    window_log.append_to_log(
        entry, lambda entries: entries, derive_stable_label(*bounds)
    )

    def is_late_for_window(window_bounds: Column) -> Column:
        return (F.col("_ingested_at") > window_bounds[0]) & outcomes.is_too_late(
            window_bounds[1]
        )

    run_times, last_runs, window_starts = (
        window_log.read().toArrow().sort_by("run_time").to_pydict().values()
    )
    loaded_after = map(max, last_runs, [last_runs[0], *run_times])
    all_bounds = [list(pair) for pair in zip(loaded_after, window_starts)]
    cleaned = outcomes.clean_outcomes(raw.read())
    too_late = F.exists(F.lit(all_bounds), is_late_for_window)
    label = derive_stable_label(raw, window_log)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.OUTCOMES].replace(
            outcomes.dedup_outcomes(cleaned.where(~too_late)), label
        ),
        lambda: warehouse[catalog.LATE_OUTCOMES].replace(
            outcomes.dedup_outcomes(cleaned.where(too_late)), label
        ),
    )


@stored_job
def merge_outcomes(warehouse: Warehouse, cleaned: DataFrame) -> None:
    """Upsert cleaned events into the curated table. The result matches a full rebuild."""
    _apply_changes_if_any(
        warehouse,
        materialize(
            outcomes.compute_version_changes(
                warehouse[catalog.OUTCOMES].read(), cleaned
            )
        ),
    )


def reconcile_late_outcomes(
    warehouse: Warehouse,
    new_outcomes: DataFrame,
    run_time: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> None:
    """Merge new events within the lookback window and route older ones to the late outcomes table.

    The window keeps reports for closed days stable. Opt-outs are always merged, however late they arrive.
    """
    cleaned = outcomes.clean_outcomes(new_outcomes)
    too_late = outcomes.is_too_late(instant(run_time - lookback))
    late_table = warehouse[catalog.LATE_OUTCOMES]
    run_concurrently(
        warehouse.spark,
        lambda: merge_outcomes(warehouse, cleaned.where(~too_late)),
        lambda: late_table.replace(
            outcomes.dedup_outcomes(
                late_table.read().unionByName(cleaned.where(too_late))
            )
        ),
    )


def start_refreshing(
    warehouse: Warehouse, feeds: Feeds, run_date: date, policy: Policy = DEFAULT_POLICY
) -> None:
    """Initialize incremental refresh by writing the curated events, latest records and universe for ``feeds``."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.OUTCOMES].replace(
            outcomes.curate_outcomes(feeds.outcomes)
        ),
        lambda: _write_latest_records(warehouse, feeds),
    )
    state_dfs = [
        warehouse[spec].read()
        for spec in (catalog.LATEST_INTAKE, catalog.LATEST_ARRIVALS, catalog.OUTCOMES)
    ]
    universe = patients.assemble_universe(*state_dfs, F.lit(run_date), policy)
    warehouse[catalog.UNIVERSE].replace(
        universe, _REFRESHABLE_PREFIX + generate_unique_label()
    )


@stored_job
def refresh_universe(
    warehouse: Warehouse,
    new_rows: Feeds,
    run_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Incrementally refresh the stored universe from newly loaded rows, without rescanning the feed history.

    Only affected patients are recomputed; for the rest, only ``days_since_pcp_visit`` is updated. The universe is
    written before the state tables, so an interrupted run can be retried with the same rows. ``build_silver`` does
    not maintain the latest-record tables, so the first refresh after it rebuilds them from Bronze.
    """
    snapshots = warehouse[catalog.LATEST_INTAKE]
    arrivals = warehouse[catalog.LATEST_ARRIVALS]
    universe = warehouse[catalog.UNIVERSE]
    curated = warehouse[catalog.OUTCOMES].read()
    if not universe.exists():
        raise ValueError(
            "there is no universe to refresh; use start_refreshing or build_silver first"
        )
    if not universe.last_label().startswith(_REFRESHABLE_PREFIX):
        _write_latest_records(warehouse, warehouse.feeds())

    new_snapshots, new_arrivals, changes = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            patients.newest_intake(patients.clean_intake(new_rows.intake))
        ),
        lambda: materialize(
            patients.newest_arrivals(patients.clean_arrivals(new_rows.vip))
        ),
        lambda: materialize(
            outcomes.compute_version_changes(
                curated, outcomes.clean_outcomes(new_rows.outcomes)
            )
        ),
    )
    affected = materialize(affected_patients(new_snapshots, new_arrivals, changes))
    events = outcomes.filter_suppression_events(
        upsert(curated, outcomes.new_versions(changes), ["event_id"])
    )
    recomputed = patients.assemble_universe(
        rows_of(affected, snapshots.read()).unionByName(new_snapshots),
        rows_of(affected, arrivals.read()).unionByName(new_arrivals),
        rows_of(affected, events.select("patient_id", "event_type").distinct()),
        F.lit(run_date),
        policy,
    )
    unaffected = universe.read().join(affected, "patient_id", "left_anti")
    carried_forward = unaffected.withColumn(
        "days_since_pcp_visit", days_since_visit(F.lit(run_date))
    )
    universe.replace(
        carried_forward.unionByName(recomputed),
        _REFRESHABLE_PREFIX + generate_unique_label(),
    )

    run_concurrently(
        warehouse.spark,
        lambda: snapshots.append_to_log(new_snapshots, patients.newest_intake),
        lambda: arrivals.append_to_log(new_arrivals, patients.newest_arrivals),
        lambda: _apply_changes_if_any(warehouse, changes),
    )


def _write_latest_records(warehouse: Warehouse, feeds: Feeds) -> None:
    warehouse[catalog.LATEST_INTAKE].replace(
        patients.newest_intake(patients.clean_intake(feeds.intake))
    )
    warehouse[catalog.LATEST_ARRIVALS].replace(
        patients.newest_arrivals(patients.clean_arrivals(feeds.vip))
    )


def _apply_changes_if_any(warehouse: Warehouse, changes: DataFrame) -> None:
    if not changes.isEmpty():
        _apply_changes(warehouse, changes)


def _apply_changes(
    warehouse: Warehouse, changes: DataFrame, label: str | None = None
) -> None:
    """Write the new event versions, rewriting only the date partitions that contain a superseded version."""
    new_versions = outcomes.new_versions(changes)
    superseded = changes.where(F.col("sign") == -1)
    warehouse[catalog.OUTCOMES].supersede(superseded, new_versions, ["event_id"], label)
