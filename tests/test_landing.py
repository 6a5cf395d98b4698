"""Tests for CSV ingestion into Bronze. All input lines, including the malformed ones, are synthetic test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from carepace.plans.bronze import ingest_rows, load_bronze, screen_payloads
from carepace.sources import catalog
from carepace.sources.dataset import Dataset
from carepace.sources.landing import (
    INTAKE_FILES,
    VIP_FILES,
    read_landing_folder,
    stream_feed_csv,
)
from carepace.streaming.ingest import ingest_landing
from tests.support.compare import values
from tests.support.faults import stopping_before_write_to
from tests.support.rows import october


def write_landing_file(path: Path, *lines: str, day: int = 20) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(["header", *lines]) + "\n", encoding="utf-8")
    os.utime(path, (october(day).timestamp(),) * 2)


def arrival_line(
    patient_id: str, arrival_ts: str = "2026-10-01T08:00:00Z", reason: str = ""
) -> str:
    return f"batch,{arrival_ts},{patient_id},VIP,{reason}"


def test_files_are_parsed_with_declared_schema(spark, warehouse, tmp_path):
    long_reason = "é" * 70_000
    invalid_lines = [
        arrival_line("c", "2026-02-30T00:00:00Z"),
        arrival_line("d") + ",spare",
        "END",
    ]
    valid_lines = [
        arrival_line("a", reason='" frail, ""very"" \\"'),
        arrival_line("b", "", long_reason),
    ]
    write_landing_file(tmp_path / "vip/one.csv", *valid_lines, "", *invalid_lines)
    write_landing_file(tmp_path / "vip/only a header.csv")
    write_landing_file(
        tmp_path / "intake/one.csv",
        "b,2026-10-01T08:00:00Z,007,,,1,true,false,+99955501234,,,,",
    )
    load_bronze(warehouse, read_landing_folder(spark, str(tmp_path)))

    intake_df, vip_df, outcomes_df = warehouse.feeds()
    assert values(intake_df, "patient_id", "phone_e164", "risk_score_raw") == [
        ("007", "+99955501234", 1.0)
    ]
    assert values(vip_df, "patient_id", "arrival_ts", "vip_reason", "_ingested_at") == [
        ("a", october(1), ' frail, "very" \\', october(20)),
        ("b", None, long_reason, october(20)),
    ]
    assert values(warehouse[VIP_FILES.rejected_lines].read(), "line_text") == sorted(
        invalid_lines
    )
    assert warehouse[INTAKE_FILES.rejected_lines].read().isEmpty()
    assert outcomes_df.isEmpty() and warehouse[catalog.RAW_OUTCOMES].exists()


@pytest.mark.parametrize(
    "spec", [VIP_FILES.loaded_files, VIP_FILES.table, VIP_FILES.rejected_lines]
)
def test_file_is_loaded_exactly_once_when_another_arrives_during_outage(
    spark, warehouse, tmp_path, spec
):
    def load():
        load_bronze(warehouse, read_landing_folder(spark, str(tmp_path)))

    write_landing_file(
        tmp_path / "vip/first.csv", arrival_line("a"), arrival_line("a"), "bad 1"
    )
    with stopping_before_write_to(spec.name):
        load()
    write_landing_file(tmp_path / "vip/second.csv", arrival_line("b"), "bad 2")
    load()
    load()
    assert values(warehouse[VIP_FILES.table].read(), "patient_id") == ["a", "a", "b"]
    assert values(warehouse[VIP_FILES.rejected_lines].read(), "line_text") == [
        "bad 1",
        "bad 2",
    ]


def test_landing_stream_resumes_and_ingests_late_arriving_files(
    spark, warehouse, tmp_path
):
    def ingest():
        stream_df = stream_feed_csv(spark, str(tmp_path / "vip"), VIP_FILES)
        ingest_landing(warehouse, VIP_FILES, stream_df).awaitTermination()

    write_landing_file(
        tmp_path / "vip/first.csv", arrival_line("a"), arrival_line("x", "soon"), day=30
    )
    with stopping_before_write_to(VIP_FILES.rejected_lines.name):
        ingest()
    write_landing_file(tmp_path / "vip/delayed.csv", arrival_line("b"), day=1)
    ingest()
    loaded_rows = values(
        warehouse[VIP_FILES.table].read(), "patient_id", "_ingested_at"
    )
    assert loaded_rows == [("a", october(30)), ("b", october(1))]
    assert values(warehouse[VIP_FILES.rejected_lines].read(), "line_text") == [
        arrival_line("x", "soon")
    ]


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_landing_folder(spark, str(tmp_path / "nowhere"))


def test_ingest_rows_conforms_schema_and_adds_ingestion_timestamp(spark, warehouse):
    source_df = spark.sql(
        "SELECT 7 AS patient_id, 3 AS risk_score_raw, 'dropped' AS unknown_column"
    )
    ingest_rows(warehouse, catalog.INTAKE, source_df, october(2))
    stored_rows = values(
        warehouse[catalog.INTAKE].read(),
        "patient_id",
        "risk_score_raw",
        "intake_ts",
        "_ingested_at",
    )
    assert stored_rows == [("7", 3.0, None, october(2))]


def test_only_malformed_and_incomplete_payloads_are_quarantined(spark, folders):
    validated_df = screen_payloads(
        Dataset(spark, folders["awkward"]).working_copy(catalog.INTAKE)
    )
    quarantined_df = validated_df.where("disposition = 'quarantined'")
    assert set(values(quarantined_df, "verdict")) == {"MALFORMED", "INCOMPLETE"}
    assert None not in values(quarantined_df, "payload_json")
    assert set(values(validated_df.where("disposition = 'accepted'"), "verdict")) == {
        "VALID",
        "NO_PAYLOAD",
    }


def test_non_decimal_risk_scores_are_rejected(spark, warehouse, tmp_path):
    lines = [
        f"b,,{i},,,{score},,,,,,,"
        for i, score in enumerate(["12f", "7d", "0x1p3", "high", "1e1", "-.5"])
    ]
    write_landing_file(tmp_path / "intake/one.csv", *lines)
    load_bronze(warehouse, read_landing_folder(spark, str(tmp_path)))
    assert values(warehouse[catalog.INTAKE].read(), "risk_score_raw") == [-0.5, 10.0]
    assert (
        values(warehouse[INTAKE_FILES.rejected_lines].read(), "line_text") == lines[:4]
    )
