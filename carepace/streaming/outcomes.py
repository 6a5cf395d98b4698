"""Streaming jobs that maintain the curated outcomes table and daily counts from the raw outcome feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepace.operators.outcomes import (
    DETAIL_COLUMNS,
    clean_outcomes,
    dedup_outcomes,
    new_versions,
    compute_version_changes,
)
from carepace.reports.activity import DAY_KEY, EVENT_COUNTS, count_daily_events
from carepace.sources import catalog
from carepace.sources.catalog import DATE, LONG, TEXT, TableSpec
from carepace.sources.warehouse import Table, Warehouse
from carepace.streaming.batches import start_stream

EVENT_CHANGES = catalog.schema(
    catalog.OUTCOMES.schema, without=DETAIL_COLUMNS, sign=LONG
)
_COUNT_COLUMNS = ["event_count", *EVENT_COUNTS]

CURATED_OUTCOMES = TableSpec(
    "live",
    "curated_outcomes",
    catalog.schema(catalog.OUTCOMES.schema, sign=LONG),
    keyed_by="event_id",
)
DAILY_OUTCOMES = TableSpec(
    "live",
    "daily_outcomes",
    catalog.schema(
        campaign_id=TEXT, event_date=DATE, **dict.fromkeys(_COUNT_COLUMNS, LONG)
    ),
)
_COUNTED_EVENTS = TableSpec(
    "state", "counted_events", EVENT_CHANGES, keyed_by="event_id"
)


def start_outcome_curation_stream(
    warehouse: Warehouse, raw_outcomes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's new events and corrections. Read the result with ``read_current_outcomes``."""
    process_batch = partial(log_event_changes, warehouse[CURATED_OUTCOMES])
    return start_stream(
        warehouse,
        "curated_outcomes",
        clean_outcomes(raw_outcomes),
        process_batch,
        every,
    )


def read_current_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return one curated row per event as of the last committed micro-batch."""
    return new_versions(_resolve_current_events(warehouse[CURATED_OUTCOMES].read()))


def start_daily_counts_stream(
    warehouse: Warehouse, raw_outcomes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's daily count deltas. Read the totals with ``read_current_daily_counts``.

    A correction decrements the count for the event's old date, campaign and type, and increments the new one.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        changes = log_event_changes(warehouse[_COUNTED_EVENTS], batch, label)
        warehouse[DAILY_OUTCOMES].append_to_log(
            count_daily_events(changes, weight=F.col("sign")), _sum_daily_counts, label
        )

    return start_stream(
        warehouse,
        "daily_outcomes",
        clean_outcomes(raw_outcomes).drop(*DETAIL_COLUMNS),
        process_batch,
        every,
    )


def read_current_daily_counts(warehouse: Warehouse) -> DataFrame:
    """Return the counts for each campaign and date that has events, as of the last committed micro-batch."""
    return _sum_daily_counts(warehouse[DAILY_OUTCOMES].read()).where(
        F.col("event_count") > 0
    )


def log_event_changes(log: Table, batch: DataFrame, label: str) -> DataFrame:
    """Append a batch's ``compute_version_changes`` rows to an event-keyed changelog and return them, even on replay."""
    log.append_to_log(
        compute_version_changes(new_versions(log.read_matching(batch)), batch),
        _resolve_current_events,
        label,
    )
    return log.read_labelled(label)


def _resolve_current_events(changes: DataFrame) -> DataFrame:
    return dedup_outcomes(changes.where(F.col("sign") == 1))


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
