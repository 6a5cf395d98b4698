"""Incremental runs on a persistent warehouse process only new data and produce the same tables as a full rebuild."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carepace.operators import outcomes, relational
from carepace.plans import bronze, campaign, gates, gold, sending, silver
from carepace.sources import catalog
from carepace.sources import warehouse as storage
from carepace.sources.landing import OUTCOME_FILES, parse_lines
from tests.support.compare import assert_same_rows, values
from tests.support.events import capture_event_log
from tests.support.faults import stopping_before_write_to
from tests.support.rows import (
    dispatch,
    event,
    make_df,
    october,
    response,
    make_campaign_run,
)

HISTORY = [event(f"E{i}", f"P{i}", "SENT", 1 + i % 2) for i in range(2_000)]


@pytest.fixture
def large_files(monkeypatch, configure) -> None:
    """Force the large-file code paths by zeroing the size thresholds and disabling automatic broadcast joins."""
    monkeypatch.setattr(storage, "SMALL_WRITE_BYTES", 0)
    monkeypatch.setattr(storage, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(relational, "UNFILTERED_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def deliver(warehouse, *events) -> None:
    warehouse[catalog.RAW_OUTCOMES].append(
        make_df(warehouse.spark, catalog.RAW_OUTCOMES, events)
    )


def list_table_files(table) -> list[Path]:
    return [Path(file.removeprefix("file://")) for file in table.read().inputFiles()]


def assert_curated_and_clustered(warehouse) -> None:
    curated_table = warehouse[catalog.OUTCOMES]
    assert_same_rows(
        curated_table.read(),
        outcomes.curate_outcomes(warehouse[catalog.RAW_OUTCOMES].read()),
    )
    patient_ids_per_file = [
        pq.read_table(file)["patient_id"].to_pylist()
        for file in list_table_files(curated_table)
    ]
    assert all(ids == sorted(ids) for ids in patient_ids_per_file)


def make_landed_records(spark, **line_counts):
    # Synthetic test data.
    base_line = {
        "feed": "outcomes",
        "landed_at": october(2),
        "line_text": "e,2026-10-01T00:00:00Z,P,C,SENT,,,,",
    }
    lines = [
        base_line | {"file_name": name, "line_no": 2 + i}
        for name, count in line_counts.items()
        for i in range(count)
    ]
    return parse_lines(make_df(spark, catalog.LANDING_LINES, lines), OUTCOME_FILES)


def test_incremental_curation_does_not_shuffle_history(
    spark, warehouse, tmp_path, large_files
):
    deliver(warehouse, *HISTORY)
    silver.build_silver(warehouse, october(5))
    deliver(
        warehouse,
        event("E0", "moved", "OPT_OUT", 3),
        event("E1", "outdated", "SENT", 1),
        HISTORY[2],
    )
    deliver(
        warehouse,
        event("E3", "P3", " cancelled", 2, loaded=4),
        event("new", "P0", "SENT"),
        event("E4", None, "X"),
    )
    with stopping_before_write_to(catalog.OUTCOMES.name):
        silver.build_silver(warehouse, october(6))
    log = capture_event_log(
        spark, tmp_path, lambda: silver.build_silver(warehouse, october(6))
    )
    assert_curated_and_clustered(warehouse)
    assert log.rows_shuffled() < 100

    deliver(warehouse, HISTORY[5])
    silver.build_silver(warehouse, october(7))
    assert_curated_and_clustered(warehouse)


@pytest.mark.parametrize(
    ("limit", "value"), [("MAX_STRUCK_KEYS", 0), ("SMALL_FILE_BYTES", 6_000)]
)
def test_supersede_handles_shuffle_fallback_and_mixed_file_sizes(
    spark, warehouse, large_files, monkeypatch, limit, value
):
    monkeypatch.setattr(storage, limit, value)
    curated_table = warehouse[catalog.OUTCOMES]
    small_batch = [event(event_id, "P", "SENT") for event_id in "ab"]
    curated_table.replace(make_df(spark, catalog.OUTCOMES, HISTORY))
    curated_table.append(make_df(spark, catalog.OUTCOMES, small_batch))
    updates = [event("a", "P", "OPT_OUT", 2), event("E0", "P", "OPT_OUT")]
    curated_table.supersede(
        *(
            make_df(spark, catalog.OUTCOMES, rows)
            for rows in ([small_batch[0], HISTORY[0]], updates)
        ),
        ["event_id"],
    )
    assert_same_rows(
        curated_table.read(),
        make_df(spark, catalog.OUTCOMES, [*HISTORY[1:], small_batch[1], *updates]),
    )


def test_quarantine_is_incremental_on_append_and_rebuilt_on_replace(spark, warehouse):
    def run_gate_and_get_quarantined_ids() -> list[str]:
        gates.run_bronze_gate(warehouse, october(5))
        return values(warehouse[catalog.QUARANTINED_OUTCOMES].read(), "patient_id")

    deliver(warehouse, event(None, "a", "SENT"))
    assert run_gate_and_get_quarantined_ids() == ["a"]
    files_before = list_table_files(warehouse[catalog.QUARANTINED_OUTCOMES])
    deliver(warehouse, event(None, "b", "SENT"), event("sound", "c", "SENT"))
    assert run_gate_and_get_quarantined_ids() == ["a", "b"] and set(files_before) < set(
        list_table_files(warehouse[catalog.QUARANTINED_OUTCOMES])
    )
    warehouse[catalog.RAW_OUTCOMES].replace(
        make_df(spark, catalog.RAW_OUTCOMES, [event(None, "d", "SENT")])
    )
    assert run_gate_and_get_quarantined_ids() == ["d"]


def test_load_feed_does_not_shuffle_already_loaded_files(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bronze.load_feed(warehouse, OUTCOME_FILES, make_landed_records(spark, old=2_000))
    records_df = make_landed_records(spark, old=2_000, new=3)
    log = capture_event_log(
        spark,
        tmp_path,
        lambda: [
            bronze.load_feed(warehouse, OUTCOME_FILES, records_df) for _ in range(2)
        ],
    )
    assert (
        warehouse[catalog.RAW_OUTCOMES].read().count() == 2_003
        and log.rows_shuffled() < 100
    )


def test_record_responses_does_not_shuffle_completed_dispatches_or_their_responses(
    spark, warehouse, tmp_path, large_files
):
    ledger = warehouse[catalog.LEDGER]
    sent_rows = [dispatch(f"P{i}", "SENT") for i in range(2_000)]
    ledger.replace(
        make_df(
            spark,
            catalog.LEDGER,
            [*sent_rows, dispatch("a", "PLANNED"), dispatch("b", "PLANNED")],
        )
    )
    response_rows = [
        response("a-1", 500),
        *(response(row["dispatch_id"], 200) for row in sent_rows),
    ]
    responses_df = make_df(spark, catalog.VENDOR_RESPONSES, response_rows)
    log = capture_event_log(
        spark, tmp_path, lambda: sending.record_responses(warehouse, responses_df)
    )
    expected = [*sent_rows, dispatch("a", "FAILED"), dispatch("b", "PLANNED")]
    assert_same_rows(ledger.read(), make_df(spark, catalog.LEDGER, expected))
    assert log.rows_shuffled() < 100


@pytest.mark.parametrize("word_bits", [1, 19], ids=["full filter", "sparse filter"])
def test_bloom_prefilter_does_not_drop_or_duplicate_matching_rows(
    spark, large_files, monkeypatch, word_bits
):
    monkeypatch.setattr(relational, "FILTER_WORD_BITS", word_bits)
    df = spark.range(3_000).select(F.nullif(F.col("id") % 1_000, F.lit(7)).alias("key"))
    is_match = F.isnull("key") | (F.col("key") < 100)
    filtered_df = relational.bloom_prefilter(df, df.where(is_match), ["key"])
    assert_same_rows(filtered_df.where(is_match), df.where(is_match))


def test_run_avoids_int96_timestamps_and_preserves_session_config(
    spark, warehouse, configure
):
    configure({"spark.sql.parquet.outputTimestampType": "INT96"})
    campaign.run_campaign(
        warehouse,
        make_campaign_run(),
        {OUTCOME_FILES: make_landed_records(spark, a=1)},
        None,
        campaign.Step.BRONZE_LOAD,
    )
    (file,) = list_table_files(warehouse[catalog.RAW_OUTCOMES])
    assert "INT96" not in {
        column.physical_type for column in pq.ParquetFile(file).schema
    }
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_initial_build_shuffles_only_event_hashes_and_redelivered_rows(
    spark, warehouse, tmp_path, large_files, monkeypatch
):
    monkeypatch.setattr(silver, "LARGE_FEED_BYTES", 0)
    redelivered_events = [
        event("E0", "moved", "OPT_OUT", 3),
        event("E1", None, "SENT", 4),
        HISTORY[2],
    ]
    unique_events = [
        event("untidy", "P", " sent "),
        event("blank", "P", " "),
        event(None, "P", "SENT"),
    ]
    deliver(warehouse, *HISTORY, *redelivered_events, *unique_events)
    log = capture_event_log(
        spark, tmp_path, lambda: silver.build_silver(warehouse, october(5))
    )
    assert_curated_and_clustered(warehouse)
    assert log.rows_shuffled() < len(HISTORY) + 100


def test_rerun_skips_already_merged_appointments(warehouse, monkeypatch):
    merge_calls = []
    monkeypatch.setattr(
        gold,
        "appointment_events",
        lambda df: merge_calls.append(1) or outcomes.appointment_events(df),
    )
    deliver(warehouse, event("booked", "P", "SCHEDULED"))
    for _ in range(2):
        assert campaign.run_campaign(warehouse, make_campaign_run())
    assert len(merge_calls) == 1 and values(
        warehouse[catalog.APPOINTMENTS].read(), "outcome_id"
    ) == ["booked"]
