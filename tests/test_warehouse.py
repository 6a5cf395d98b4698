"""Tests for warehouse tables: storage layout, idempotent writes and recovery from partial writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carepace import Warehouse
from carepace.plans.gold import merge_appointments, merge_calendar
from carepace.session import (
    materialize,
    releasing_steps,
    run_concurrently,
    get_shared_folder,
)
from carepace.sources import catalog
from carepace.sources import warehouse as storage
from carepace.sources.files import Folder
from tests.support.compare import values
from tests.support.events import capture_event_log
from tests.support.rows import dispatch, event, make_df, october, week


def ledger_rows(spark, **days):
    rows = [
        dispatch(patient_id, "SENT", dispatch_ts=day and october(day))
        for patient_id, day in days.items()
    ]
    return make_df(spark, catalog.LEDGER, rows)


def get_latest_write_path(warehouse, spec) -> Path:
    return max(Path(warehouse.root, spec.layer, spec.name).iterdir())


def list_day_partitions(write_path: Path) -> list[str]:
    return sorted(
        partition_dir.name.split("=")[1] for partition_dir in write_path.glob("*=*")
    )


def test_unwritten_table_is_empty_and_create_is_idempotent(warehouse):
    ledger = warehouse[catalog.LEDGER]
    assert ledger.read().isEmpty() and not ledger.exists()
    ledger.create()
    ledger.create()
    assert ledger.version() == 1 and ledger.read().schema == catalog.LEDGER.schema


def test_first_write_persists_initial_rows(spark, tmp_path):
    root = str(tmp_path)
    initial_tables = {catalog.LEDGER.name: ledger_rows(spark, a=1)}
    Warehouse(spark, root, initial_tables)[catalog.LEDGER].append(
        ledger_rows(spark, b=2)
    )
    assert values(Warehouse(spark, root)[catalog.LEDGER].read(), "patient_id") == [
        "a",
        "b",
    ]


def test_labelled_append_is_idempotent(spark, warehouse):
    ledger = warehouse[catalog.LEDGER]
    for patient_id, label in [
        ("a", "first"),
        ("b", "week 2/ü-b"),
        ("a", "first"),
        ("b", "week 2/ü-b"),
    ]:
        ledger.append(ledger_rows(spark, **{patient_id: 1}), label)
    assert values(ledger.read(), "patient_id") == ["a", "b"]


@pytest.mark.parametrize("how", ["replace", "append", "rewrite_days"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, how):
    ledger = warehouse[catalog.LEDGER]
    ledger.replace(ledger_rows(spark, a=1, b=2))
    failing_df = ledger.read().withColumn(
        "patient_id", F.raise_error("made to fail").cast("string")
    )
    with pytest.raises(Exception, match="made to fail"):
        getattr(ledger, how)(
            *(
                [ledger.read(), lambda _: failing_df]
                if how == "rewrite_days"
                else [failing_df]
            )
        )
    assert values(ledger.read(), "patient_id") == ["a", "b"]
    ledger.append(ledger_rows(spark, c=1))
    assert values(ledger.read(), "patient_id") == ["a", "b", "c"]


def test_write_without_success_marker_is_ignored_and_later_superseded(spark, warehouse):
    ledger = warehouse[catalog.LEDGER]
    ledger.replace(ledger_rows(spark, a=1))
    committed_path = get_latest_write_path(warehouse, catalog.LEDGER)
    ledger.replace(ledger_rows(spark, half=1))
    uncommitted_path = get_latest_write_path(warehouse, catalog.LEDGER)
    (uncommitted_path / "_SUCCESS").unlink()
    before_df = ledger.read()
    assert ledger.superseded_paths() == []

    ledger.replace(ledger_rows(spark, b=1))
    assert (values(before_df, "patient_id"), values(ledger.read(), "patient_id")) == (
        ["a"],
        ["b"],
    )
    assert ledger.superseded_paths() == [str(committed_path), str(uncommitted_path)]


def test_rewrite_days_overwrites_only_affected_partitions_and_can_empty_them(
    spark, warehouse
):
    ledger = warehouse[catalog.LEDGER]
    ledger.replace(ledger_rows(spark, a=1, b=2, c=3, undated=None))
    ledger.append(ledger_rows(spark, d=3))
    deletes_df = ledger_rows(spark, b=2, d=3, undated=None)
    ledger.rewrite_days(
        deletes_df, lambda df: df.join(deletes_df, "patient_id", "left_anti")
    )
    assert list_day_partitions(get_latest_write_path(warehouse, catalog.LEDGER)) == [
        "2026-10-03"
    ]
    ledger.append(ledger_rows(spark, e=2))
    assert values(ledger.read(), "patient_id") == ["a", "c", "e"]


def test_log_compaction_preserves_labels(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_LOG_WRITES", 2)
    log_table = warehouse[catalog.CANDIDATES]
    for label in ["1", "2", "3", "4", "1"]:
        log_table.append_to_log(
            ledger_rows(spark, same=1, **{label: 1}), lambda df: df.distinct(), label
        )
    assert values(log_table.read(), "patient_id") == ["1", "2", "3", "4", "same"]


def test_log_compaction_skips_large_compacted_segment(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_LOG_WRITES", 3)
    log_table = warehouse[catalog.CANDIDATES]
    for patient_id in "abcdef":
        log_table.append_to_log(ledger_rows(spark, **{patient_id: 1}), lambda df: df)
    active_write_types = {
        Path(file).parent.name.split("-")[1] for file in log_table.read().inputFiles()
    }
    assert values(log_table.read(), "patient_id") == list(
        "abcdef"
    ) and active_write_types == {"since1", "since5", "append"}
    assert len(log_table.superseded_paths()) == 5


def test_filesystem_calls_per_read_do_not_grow_with_write_history(
    spark, tmp_path, monkeypatch
):
    has_calls: list[str] = []
    original_has = Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, child: has_calls.append(child) or original_has(folder, child),
    )

    def count_filesystem_calls(num_writes: int) -> int:
        for version in range(1, num_writes + 1):
            write_path = (
                tmp_path
                / f"{num_writes}/gold/{catalog.LEDGER.name}/write={version:06d}-full-label{version}"
            )
            write_path.mkdir(parents=True)
            (write_path / "_SUCCESS").touch()
        has_calls.clear()
        ledger = Warehouse(spark, str(tmp_path / str(num_writes)))[catalog.LEDGER]
        assert (
            ledger.read().isEmpty() and ledger.has("label1") and not ledger.has("other")
        )
        return len(has_calls)

    assert count_filesystem_calls(2) == count_filesystem_calls(2_000) < 10


def test_key_lookup_skips_most_rows_of_large_table(spark, warehouse, tmp_path):
    spec = catalog.TableSpec(
        "state", "keyed", catalog.schema(key=catalog.TEXT), keyed_by="key"
    )
    small_file_session = spark.newSession()
    small_file_session.conf.set("spark.sql.files.maxRecordsPerFile", 2_000)
    keys_df = small_file_session.range(200_000).select(
        (F.col("id") % 20_000).cast("string").alias("key")
    )
    Warehouse(small_file_session, warehouse.root)[spec].replace(keys_df)

    lookup_df = spark.range(15).select(F.col("id").cast("string").alias("key"))
    matched_keys = []
    log = capture_event_log(
        spark,
        tmp_path,
        lambda: matched_keys.extend(
            values(warehouse[spec].read_matching(lookup_df), "key")
        ),
    )
    assert (
        matched_keys == sorted([str(key) for key in range(15)] * 10)
        and log.rows_read() < 40_000
    )


def test_releasing_steps_deletes_only_checkpoints_in_its_scope(spark):
    def get_storage_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    existing_dir = get_storage_dir(materialize(spark.range(1)))
    with pytest.raises(ZeroDivisionError), releasing_steps(spark):
        with releasing_steps(spark):
            retained_dir = get_storage_dir(materialize(spark.range(1), keep=True))
            (inner_dir,) = run_concurrently(
                spark, lambda: get_storage_dir(materialize(spark.range(1)))
            )
        assert retained_dir.exists() and not inner_dir.exists()
        raise ZeroDivisionError
    assert existing_dir.exists() and not retained_dir.exists()


def test_large_partition_is_written_by_multiple_tasks_in_clustered_order(
    spark, warehouse, monkeypatch, configure
):
    monkeypatch.setattr(storage, "SMALL_WRITE_BYTES", 0)
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    df = spark.range(40_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("patient_id"),
        F.lit(october(1)).alias("arrival_ts"),
    )
    warehouse[catalog.VIP_ARRIVALS].replace(df.to(catalog.VIP_ARRIVALS.schema))
    files = list(
        get_latest_write_path(warehouse, catalog.VIP_ARRIVALS).glob(
            "arrival_date=2026-10-01/*.parquet"
        )
    )
    patient_ids_per_file = [
        pq.read_table(file)["patient_id"].to_pylist() for file in files
    ]
    assert len(files) > 3 and sum(map(len, patient_ids_per_file)) == 40_000
    assert all(ids == sorted(ids) for ids in patient_ids_per_file)


def test_merge_appointments_upserts_only_changed_rows_and_never_deletes(
    spark, warehouse
):
    def merge_events(*events):
        merge_appointments(warehouse, make_df(spark, catalog.OUTCOMES, events))

    appointments = warehouse[catalog.APPOINTMENTS]
    merge_events(
        *(
            event(event_id, "P", "SCHEDULED", day)
            for day, event_id in enumerate(["kept", "moved", "retyped"], 1)
        )
    )
    corrected_events = [
        event("kept", "P", "SCHEDULED"),
        event("moved", "P", "CANCELLED", 9),
        event("retyped", "P", "SENT", 3),
    ]
    merge_events(*corrected_events)
    merge_events(*corrected_events)
    assert appointments.version() == 2
    write_path = get_latest_write_path(warehouse, catalog.APPOINTMENTS)
    rewritten_days = (write_path / "_DAYS").read_text().split()
    appended_days = list_day_partitions(write_path)
    assert (rewritten_days, appended_days) == (["2026-10-02"], ["2026-10-09"])
    expected = [("kept", "SCHEDULED"), ("moved", "CANCELLED"), ("retyped", "SCHEDULED")]
    assert values(appointments.read(), "outcome_id", "event_type") == expected


def test_merge_calendar_rejects_duplicate_weeks(spark, warehouse):
    with pytest.raises(ValueError, match="given 2 times"):
        merge_calendar(
            warehouse, make_df(spark, catalog.WEEKS, [week(1, 5, 5), week(1, 6, 6)])
        )
    assert not warehouse[catalog.WEEKS].exists()


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3 and {
        file.startswith(checkpoint_dir.as_uri())
        for file in materialized_df.inputFiles()
    } == {True}
    assert Path(Warehouse.scratch(spark).root).is_relative_to(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_local_mode_creates_and_reuses_default_checkpoint_dir():
    checkpoint_dirs: list[str] = []
    spark_context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    session = SimpleNamespace(conf={}, sparkContext=spark_context)
    assert [get_shared_folder(session)] == [
        get_shared_folder(session)
    ] == checkpoint_dirs and Path(checkpoint_dirs[0]).is_dir()
