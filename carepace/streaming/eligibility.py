"""Incrementally update each patient's risk tier and eligibility from all three feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepace.config import DEFAULT_POLICY, Policy
from carepace.operators import patients
from carepace.operators.history import affected_patients
from carepace.operators.outcomes import (
    DETAIL_COLUMNS,
    clean_outcomes,
    filter_suppression_events,
)
from carepace.operators.relational import latest_by
from carepace.session import run_concurrently
from carepace.sources import catalog
from carepace.sources.catalog import FLAG, LONG, TEXT, TIME, TableSpec
from carepace.sources.feeds import Feeds
from carepace.sources.warehouse import Warehouse
from carepace.streaming.batches import start_stream
from carepace.streaming.outcomes import EVENT_CHANGES, log_event_changes

ELIGIBILITY_LOG = TableSpec(
    "live",
    "patient_eligibility",
    catalog.schema(
        patient_id=TEXT,
        snapshot_ts=TIME,
        risk_tier=TEXT,
        is_vip_arrival=FLAG,
        is_valid_phone=FLAG,
        has_opted_out=FLAG,
        already_scheduled=FLAG,
        is_eligible=FLAG,
        version=LONG,
    ),
)
_SNAPSHOTS = TableSpec(
    "state",
    "eligibility_snapshots",
    catalog.LATEST_INTAKE.schema,
    keyed_by="patient_id",
)
_ARRIVALS = TableSpec(
    "state",
    "eligibility_arrivals",
    catalog.LATEST_ARRIVALS.schema,
    keyed_by="patient_id",
)
_EVENTS = TableSpec("state", "eligibility_events", EVENT_CHANGES, keyed_by="event_id")
_SUPPRESSION_EVENTS = TableSpec(
    "state",
    "eligibility_bars",
    catalog.schema(patient_id=TEXT, event_type=TEXT, sign=LONG),
    keyed_by="patient_id",
)


def start_eligibility_stream(
    warehouse: Warehouse,
    streams: Feeds,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row for each patient affected by a micro-batch. Read the result with ``read_current_eligibility``.

    Every write is an append proportional to the batch size, regardless of the total number of patients.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        _remember(warehouse, _split_batch_by_feed(batch), label)
        _recompute_eligibility(warehouse, policy, label)

    return start_stream(
        warehouse,
        "patient_eligibility",
        _union_feed_streams(streams),
        process_batch,
        every,
    )


def read_current_eligibility(warehouse: Warehouse) -> DataFrame:
    """Return the latest row for each patient as of the last committed micro-batch."""
    return _get_latest_per_patient(warehouse[ELIGIBILITY_LOG].read()).drop("version")


def _union_feed_streams(streams: Feeds) -> DataFrame:
    """Union the feeds into one stream with a struct column per feed, so they share micro-batches and a checkpoint."""
    cleaned_feeds = Feeds(
        patients.clean_intake(streams.intake),
        patients.clean_arrivals(streams.vip),
        clean_outcomes(streams.outcomes).drop(*DETAIL_COLUMNS),
    )
    struct_dfs = [
        df.select(F.struct("*").alias(feed))
        for feed, df in cleaned_feeds._asdict().items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )


def _split_batch_by_feed(batch: DataFrame) -> Feeds:
    return Feeds(
        *(batch.where(F.isnotnull(feed)).select(f"{feed}.*") for feed in Feeds._fields)
    )


def _remember(warehouse: Warehouse, batch_feeds: Feeds, label: str) -> None:
    """Append the micro-batch's patient and event updates to the state tables."""

    def update_event_state() -> None:
        changes = log_event_changes(warehouse[_EVENTS], batch_feeds.outcomes, label)
        warehouse[_SUPPRESSION_EVENTS].append_to_log(
            _compute_net_event_counts(filter_suppression_events(changes)),
            _compute_net_event_counts,
            label,
        )

    run_concurrently(
        warehouse.spark,
        lambda: warehouse[_SNAPSHOTS].append_to_log(
            patients.newest_intake(batch_feeds.intake), patients.newest_intake, label
        ),
        lambda: warehouse[_ARRIVALS].append_to_log(
            patients.newest_arrivals(batch_feeds.vip), patients.newest_arrivals, label
        ),
        update_event_state,
    )


def _recompute_eligibility(warehouse: Warehouse, policy: Policy, label: str) -> None:
    """Append a new eligibility row for each patient whose state was updated under this label."""
    state_tables = [
        warehouse[spec] for spec in (_SNAPSHOTS, _ARRIVALS, _SUPPRESSION_EVENTS)
    ]
    affected_ids = affected_patients(
        *(table.read_labelled(label) for table in state_tables)
    )
    snapshots, arrivals, suppressions = (
        table.read_matching(affected_ids) for table in state_tables
    )
    active_suppressions = _compute_net_event_counts(suppressions).where(
        F.col("sign") > 0
    )
    eligibility_df = patients.assemble_universe(
        snapshots, arrivals, active_suppressions, F.current_date(), policy
    )
    log_table = warehouse[ELIGIBILITY_LOG]
    log_table.append_to_log(
        eligibility_df.withColumn("version", F.lit(log_table.version() + 1)),
        _get_latest_per_patient,
        label,
    )


def _compute_net_event_counts(changes: DataFrame) -> DataFrame:
    """Count events per patient and event type, net of retractions from corrections."""
    return changes.groupBy("patient_id", "event_type").agg(F.sum("sign").alias("sign"))


def _get_latest_per_patient(log: DataFrame) -> DataFrame:
    return latest_by(log, ["patient_id"], [F.desc("version")])
