"""Test that streaming and incremental jobs match batch results regardless of batch boundaries or failure points."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from carepace import Dataset, Feeds, Warehouse
from carepace.plans import silver
from carepace.queries.defaults import RUN_TIME
from carepace.sources import catalog
from carepace.sources import warehouse as storage
from carepace.streaming.batches import read_feed_stream
from carepace.streaming.eligibility import (
    ELIGIBILITY_LOG,
    read_current_eligibility,
    start_eligibility_stream,
)
from carepace.streaming.outcomes import (
    CURATED_OUTCOMES,
    DAILY_OUTCOMES,
    read_current_daily_counts,
    read_current_outcomes,
    start_daily_counts_stream,
    start_outcome_curation_stream,
)
from carepace.streaming.progress import (
    SEND_PROGRESS,
    read_current_send_progress,
    start_send_progress_stream,
)
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.events import capture_event_log
from tests.support.faults import stopping_before_write_to
from tests.support.rows import (
    SCHEMAS,
    to_arrow_table,
    dispatch,
    event,
    make_feeds,
    make_df,
    october,
    response,
    snapshot,
    week,
)

INTAKE, VIP, OUTCOMES = (spec.name for spec in catalog.BRONZE)


class Inbox:
    """Streaming file source for tests, with one input directory per table."""

    def __init__(self, spark, folder) -> None:
        self.spark = spark
        self.folder = folder
        self.delivered = 0
        for table_name in SCHEMAS:
            (folder / table_name).mkdir(parents=True)

    def deliver(self, table_name: str, rows) -> None:
        self.delivered += 1
        pq.write_table(
            to_arrow_table(SCHEMAS[table_name], rows), self.folder / "arriving"
        )
        (self.folder / "arriving").rename(
            self.folder / table_name / f"{self.delivered}.parquet"
        )

    def stream(self, table_name: str):
        return read_feed_stream(
            self.spark, str(self.folder / table_name), SCHEMAS[table_name]
        )

    def feeds(self) -> Feeds:
        return Feeds(*map(self.stream, (INTAKE, VIP, OUTCOMES)))


@pytest.fixture
def inbox(spark, tmp_path, monkeypatch) -> Inbox:
    monkeypatch.setattr(storage, "MAX_LOG_WRITES", 2)
    return Inbox(spark, tmp_path / "inbox")


def stream_with_a_crash(
    inbox: Inbox, data_dir: str, start_query, crash_at: str
) -> None:
    """Stream the feeds in three overlapping batches, injecting one failure partway through the second."""
    for batch_index, (start_fraction, end_fraction) in enumerate(
        [(0.6, 1.0), (0.0, 0.4), (0.3, 0.7)]
    ):
        for table_name in (INTAKE, VIP, OUTCOMES):
            rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
            inbox.deliver(
                table_name,
                rows[int(start_fraction * len(rows)) : int(end_fraction * len(rows))],
            )
        if batch_index == 1:
            with stopping_before_write_to(crash_at):
                start_query().awaitTermination()
        start_query().awaitTermination()


def test_streaming_curation_matches_batch_after_crash(inbox, warehouse, folders):
    def start_query():
        return start_outcome_curation_stream(warehouse, inbox.stream(OUTCOMES))

    stream_with_a_crash(inbox, folders["awkward"], start_query, CURATED_OUTCOMES.name)
    assert_same_rows(
        read_current_outcomes(warehouse),
        run_sql(folders["awkward"], "{{curate_outcomes}}"),
    )


def test_streaming_daily_counts_match_batch_after_crash(inbox, warehouse, folders):
    def start_query():
        return start_daily_counts_stream(warehouse, inbox.stream(OUTCOMES))

    stream_with_a_crash(inbox, folders["awkward"], start_query, DAILY_OUTCOMES.name)
    expected = run_sql(folders["awkward"], "{{daily_outcome_report}}").select(
        DAILY_OUTCOMES.columns
    )
    assert_same_rows(read_current_daily_counts(warehouse), expected)


def test_streaming_eligibility_matches_batch_after_crash(inbox, warehouse, folders):
    def start_query():
        return start_eligibility_stream(warehouse, inbox.feeds())

    stream_with_a_crash(inbox, folders["awkward"], start_query, ELIGIBILITY_LOG.name)
    current_df = read_current_eligibility(warehouse)
    assert_same_rows(
        current_df,
        run_sql(folders["awkward"], "{{patient_universe}}").select(current_df.columns),
    )


def test_active_stream_moves_corrected_event_to_new_date(inbox, warehouse):
    query = start_daily_counts_stream(
        warehouse, inbox.stream(OUTCOMES), every="100 milliseconds"
    )
    try:
        for version, expected in [
            (event("e", "P", "SENT", day=2, loaded=5), (october(2).date(), 1, 0)),
            (event("e", "P", "REPLY", day=3, loaded=7), (october(3).date(), 0, 1)),
            (event("e", "P", "SENT", day=4, loaded=6), (october(3).date(), 0, 1)),
        ]:
            inbox.deliver(OUTCOMES, [version])
            query.processAllAvailable()
            assert values(
                read_current_daily_counts(warehouse), "event_date", "sends", "replies"
            ) == [expected]
    finally:
        query.stop()


def test_opt_out_before_intake_applies_until_reassigned_to_another_patient(
    inbox, warehouse
):
    for table_name, rows, expected in [
        (OUTCOMES, [event("e", "a", "OPT_OUT")], []),
        (INTAKE, [snapshot("a"), snapshot("b")], [("a", False), ("b", True)]),
        (OUTCOMES, [event("e", "b", "OPT_OUT", loaded=9)], [("a", True), ("b", False)]),
    ]:
        inbox.deliver(table_name, rows)
        start_eligibility_stream(warehouse, inbox.feeds()).awaitTermination()
        assert (
            values(read_current_eligibility(warehouse), "patient_id", "is_eligible")
            == expected
        )


def test_send_progress_tracks_failures_and_successful_retries(spark, inbox, tmp_path):
    ledger = [
        dispatch("a", "PLANNED"),
        dispatch("a", "PLANNED"),
        dispatch("b", "PLANNED"),
        dispatch("c", "FAILED"),
    ]
    ledger.append(dispatch("a", "PLANNED", campaign_id="NOT_IN_THE_CALENDAR"))
    initial_tables = {
        catalog.LEDGER.name: make_df(spark, catalog.LEDGER, ledger),
        catalog.WEEKS.name: make_df(
            spark, catalog.WEEKS, [week(1, 2, 9), week(2, 4, 9)]
        ),
    }
    for responses, expected in [
        ([], (3, 0, 1, 0)),
        (
            [
                response("a-1", None),
                response("c-1", 200),
                response(None, 200),
                response("unknown", 200),
            ],
            (1, 0, 3, 1),
        ),
        ([response("a-1", 202), response("b-1", 201)], (0, 2, 2, 0)),
        ([response("a-1", 500), response("a-1", 202)], (0, 2, 2, 0)),
    ]:
        if responses:
            inbox.deliver("vendor_responses", responses)
        warehouse = Warehouse(spark, str(tmp_path), initial_tables)
        start_send_progress_stream(
            warehouse, inbox.stream("vendor_responses")
        ).awaitTermination()
        progress_df = read_current_send_progress(warehouse)
        assert values(progress_df, *progress_df.columns[1:]) == [
            (1, *expected),
            (2, 0, 0, 0, 4),
        ]


def test_send_progress_counts_batch_exactly_once_after_crash_between_writes(
    spark, inbox, warehouse
):
    warehouse[catalog.LEDGER].replace(
        make_df(spark, catalog.LEDGER, [dispatch("a", "PLANNED")])
    )
    warehouse[catalog.WEEKS].replace(make_df(spark, catalog.WEEKS, [week(1, 2, 9)]))
    query = start_send_progress_stream(
        warehouse, inbox.stream("vendor_responses"), every="100 milliseconds"
    )
    with stopping_before_write_to(SEND_PROGRESS.name):
        inbox.deliver("vendor_responses", [response("a-1", 200)])
        query.awaitTermination(120)
    start_send_progress_stream(
        warehouse, inbox.stream("vendor_responses")
    ).awaitTermination()
    assert values(
        read_current_send_progress(warehouse), "planned_sends", "sent_count"
    ) == [(0, 1)]


@pytest.mark.parametrize(
    "start",
    [
        lambda warehouse, inbox: start_outcome_curation_stream(
            warehouse, inbox.stream(OUTCOMES)
        ),
        lambda warehouse, inbox: start_daily_counts_stream(
            warehouse, inbox.stream(OUTCOMES)
        ),
        lambda warehouse, inbox: start_eligibility_stream(warehouse, inbox.feeds()),
        lambda warehouse, inbox: start_send_progress_stream(
            warehouse, inbox.stream("vendor_responses"), "1 second"
        ),
    ],
    ids=["curation", "daily counts", "eligibility", "send progress"],
)
def test_small_batch_on_large_state_writes_and_shuffles_few_rows(
    spark, warehouse, tmp_path, as_if_large, start
):
    # Bypass the inbox fixture to keep the default log compaction threshold.
    inbox = Inbox(spark, tmp_path / "inbox")

    def write_batch(row_count: int, day: int, status_code: int) -> None:
        patients = [f"P{i}" for i in range(row_count)]
        inbox.deliver(INTAKE, [snapshot(patient, day) for patient in patients])
        inbox.deliver(
            OUTCOMES,
            [
                event(patient, patient, "OPT_OUT", day, campaign_id=patient)
                for patient in patients
            ],
        )
        inbox.deliver(
            "vendor_responses",
            [response(f"{patient}-1", status_code) for patient in patients],
        )

    def process_small_batch() -> None:
        write_batch(5, day=2, status_code=200)
        (query if query.isActive else start(warehouse, inbox)).processAllAvailable()

    planned = [dispatch(f"P{i}", "PLANNED", campaign_id=f"C{i}") for i in range(10_000)]
    warehouse[catalog.LEDGER].replace(make_df(spark, catalog.LEDGER, planned))
    calendar = [week(1, 1, 1, row["campaign_id"]) for row in planned]
    warehouse[catalog.WEEKS].replace(make_df(spark, catalog.WEEKS, calendar))
    write_batch(10_000, day=1, status_code=500)
    query = start(warehouse, inbox)
    query.processAllAvailable()
    event_log = capture_event_log(spark, tmp_path, process_small_batch)
    query.stop()
    assert 5 <= event_log.rows_written() < 50 and event_log.rows_shuffled() < 300


@pytest.mark.parametrize(
    "crash_at", [catalog.LATEST_INTAKE.name, catalog.OUTCOMES.name]
)
def test_incremental_refresh_can_be_retried_after_crash(
    spark, warehouse, folders, crash_at
):
    feeds = Dataset(spark, folders["awkward"]).feeds()
    silver.start_refreshing(warehouse, feeds.loaded_by(october(12)), october(12).date())
    with stopping_before_write_to(crash_at):
        silver.refresh_universe(
            warehouse, feeds.loaded_after(october(12)), RUN_TIME.date()
        )
    silver.refresh_universe(warehouse, feeds.loaded_after(october(12)), RUN_TIME.date())
    assert_same_rows(
        warehouse[catalog.UNIVERSE].read(),
        run_sql(folders["awkward"], "{{patient_universe}}"),
    )
    assert_same_rows(
        warehouse[catalog.OUTCOMES].read(),
        run_sql(folders["awkward"], "{{curate_outcomes}}"),
    )


def test_incremental_refresh_resumes_from_full_build(spark, tmp_path):
    feeds = make_feeds(
        spark,
        [snapshot("a", 2, consent_sms=False), snapshot("b")],
        [],
        [event("e", "b", "OPT_OUT")],
    )
    warehouse = Warehouse(
        spark, str(tmp_path), dict(zip((INTAKE, VIP, OUTCOMES), feeds))
    )
    silver.build_silver(warehouse, october(5))
    updates = make_feeds(
        spark,
        [snapshot("a", 1, _ingested_at=october(6))],
        [],
        [event("e", "b", "REPLY", loaded=6)],
    )
    silver.refresh_universe(warehouse, updates, october(7).date())
    assert values(warehouse[catalog.UNIVERSE].read(), "patient_id", "is_eligible") == [
        ("a", False),
        ("b", True),
    ]


def test_late_events_are_quarantined_except_opt_outs(spark, warehouse):
    warehouse[catalog.OUTCOMES].replace(
        make_df(spark, catalog.OUTCOMES, [event("stored", "P", "SENT", 1)])
    )
    late_events = [
        event("stored", "P", "REPLY", day=1, loaded=20),
        event("stop", "P", "opt_out", day=1, loaded=20),
        event("edge", "P", "SENT", day=14, loaded=20),
    ]
    for _ in range(2):
        silver.reconcile_late_outcomes(
            warehouse, make_df(spark, catalog.OUTCOME_FEED, late_events), october(21)
        )
    curated_rows = values(warehouse[catalog.OUTCOMES].read(), "event_id", "event_type")
    assert curated_rows == [("edge", "SENT"), ("stop", "OPT_OUT"), ("stored", "SENT")]
    assert values(
        warehouse[catalog.LATE_OUTCOMES].read(), "event_id", "event_type"
    ) == [("stored", "REPLY")]
    assert warehouse[catalog.OUTCOMES].version() == 2
