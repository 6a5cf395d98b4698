"""Track weekly send progress as vendor responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepace.config import Status
from carepace.functions.dispatch import is_planned
from carepace.operators.delivery import merge_send_results, aggregate_send_results
from carepace.operators.pacing import STATUS_COUNTS, week_totals
from carepace.operators.relational import latest_by
from carepace.operators.skew import salted_lookup_join
from carepace.session import run_concurrently
from carepace.sources import catalog
from carepace.sources.catalog import LONG, TEXT, WEEK_KEY, TableSpec
from carepace.sources.warehouse import Warehouse
from carepace.streaming.batches import start_stream

_COUNT_COLUMNS = ["planned_sends", "sent_count", "failed_count"]
_METRIC_COLUMNS = [*_COUNT_COLUMNS, "weekly_target_count"]

SEND_PROGRESS = TableSpec(
    "live",
    "send_progress",
    catalog.schema(
        campaign_id=TEXT, week_num=LONG, **dict.fromkeys(_METRIC_COLUMNS, LONG)
    ),
)
_PENDING_DISPATCHES = TableSpec(
    "state",
    "awaited_dispatches",
    catalog.schema(dispatch_id=TEXT, campaign_id=TEXT, week_num=LONG, rows=LONG),
    keyed_by="dispatch_id",
)
_RESULTS = TableSpec(
    "state",
    "send_results",
    catalog.schema(dispatch_id=TEXT, status=TEXT, previous=TEXT),
    keyed_by="dispatch_id",
)


def start_send_progress_stream(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track sends against a startup snapshot of the ledger and calendar. Read with ``read_current_send_progress``.

    The ledger is aggregated once at startup, using the results known so far. Each micro-batch writes only the dispatch
    ids whose status changed and the resulting weekly deltas. Responses for ids that were not planned at startup are
    dropped, so restart the stream after a run adds ledger rows.
    """
    ledger = warehouse[catalog.LEDGER].read()
    weeks = warehouse[catalog.WEEKS].read()
    pending, results, progress = (
        warehouse[spec] for spec in (_PENDING_DISPATCHES, _RESULTS, SEND_PROGRESS)
    )
    planned_dispatches = ledger.where(is_planned() & F.isnotnull("dispatch_id"))
    grouped_dispatches = salted_lookup_join(
        planned_dispatches, weeks, WEEK_KEY, "left_semi"
    ).groupBy("dispatch_id", *WEEK_KEY)
    run_concurrently(
        warehouse.spark,
        lambda: pending.replace(grouped_dispatches.agg(F.count("*").alias("rows"))),
        lambda: progress.replace(
            week_totals(
                weeks, merge_send_results(ledger, _deduplicate_results(results.read()))
            )
        ),
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        # Skip a replayed batch whose results were committed before the restart: the startup totals already include it.
        if results.has(label):
            return
        matched_dispatches = pending.read_matching(batch)
        previous_statuses = _deduplicate_results(results.read_matching(batch)).select(
            "dispatch_id", F.col("status").alias("previous")
        )
        updates = (
            aggregate_send_results(batch)
            .join(matched_dispatches, "dispatch_id", "left_semi")
            .join(previous_statuses, "dispatch_id", "left")
        )
        updates = updates.fillna({"previous": Status.PLANNED})
        should_update = (F.col("previous") != Status.SENT) & (
            F.col("previous") != F.col("status")
        )
        results.append_to_log(updates.where(should_update), _deduplicate_results, label)
        progress.append_to_log(
            _moves(
                matched_dispatches.join(results.read_labelled(label), "dispatch_id")
            ),
            _sum_weekly_metrics,
            label,
        )

    return start_stream(
        warehouse,
        "send_progress",
        responses.select("dispatch_id", "status_code"),
        process_batch,
        every,
    )


def read_current_send_progress(warehouse: Warehouse) -> DataFrame:
    """Return planned, sent and failed counts and open slots per calendar week as of the last committed micro-batch."""
    remaining_capacity = (
        F.col("weekly_target_count") - F.col("planned_sends") - F.col("sent_count")
    )
    totals = _sum_weekly_metrics(warehouse[SEND_PROGRESS].read())
    return totals.select(
        *WEEK_KEY,
        *_COUNT_COLUMNS,
        F.greatest(remaining_capacity, F.lit(0)).alias("open_slots"),
    )


def _deduplicate_results(results: DataFrame) -> DataFrame:
    """Return one result per dispatch id. A successful send takes precedence over any failure."""
    return latest_by(
        results, ["dispatch_id"], [(F.col("status") == Status.SENT).desc()]
    )


def _moves(transitions: DataFrame) -> DataFrame:
    """Compute weekly count deltas from ``previous`` to ``status`` transitions, each covering ``rows`` ledger rows."""

    def count_if_status(status_column: str, metric: str):
        return F.when(
            F.col(status_column) == STATUS_COUNTS[metric], F.col("rows")
        ).otherwise(0)

    deltas = {
        metric: count_if_status("status", metric) - count_if_status("previous", metric)
        for metric in _COUNT_COLUMNS
    }
    return _sum_weekly_metrics(
        transitions.withColumns(deltas | {"weekly_target_count": F.lit(0)})
    )


def _sum_weekly_metrics(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(*WEEK_KEY).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
