"""Test that the reporting extract exposes no patient identifiers while remaining usable for reporting."""

from __future__ import annotations

from carepace import Dataset
from carepace.queries.reporting import protected_reporting_extract
from carepace.reports.protected import reporting_extract
from carepace.sources import catalog
from tests.support.compare import collect_records, run_sql, values
from tests.support.events import capture_event_log
from tests.support.rows import dispatch, event, make_df, october

# Dummy secrets, used only in tests.
SECRET = b"only-for-the-tests-1"
OTHER_SECRET = b"only-for-the-tests-2"


def test_extract_preserves_facts_and_patients_without_raw_identifiers(spark, folders):
    facts = run_sql(
        folders["sf0.01"],
        "SELECT dispatch_id AS fact, patient_id, NULL AS appointment_id FROM fact_campaign_dispatch "
        "UNION ALL SELECT outcome_id, patient_id, appointment_id FROM {{upsert_appointment_outcomes}}",
    )
    extract_rows = collect_records(
        protected_reporting_extract(spark, folders["sf0.01"])
    )
    identifiers = {
        value for fact in collect_records(facts) for value in fact.values()
    } - {None}

    assert len(extract_rows) == facts.num_rows
    assert len({row["patient_key"] for row in extract_rows}) == len(
        facts["patient_id"].unique()
    )
    assert not identifiers & {value for row in extract_rows for value in row.values()}
    assert {row["week_start"].weekday() for row in extract_rows} == {0}


def test_pseudonyms_link_dispatch_to_booking_only_with_same_secret(spark):
    # The free text is synthetic test data.
    ledger_df = make_df(
        spark,
        catalog.LEDGER,
        [dispatch("a", "in hospital", suppression_reason="in hospital")],
    )
    booking = event(
        None,
        "a",
        "SCHEDULED",
        outcome_id="a",
        appointment_id="a",
        appointment_dt=october(9),
    )
    appts_df = make_df(spark, catalog.APPOINTMENTS, [booking])
    extract_df = reporting_extract(ledger_df, appts_df, SECRET)
    sms_row, appt_row = collect_records(extract_df)

    assert (
        list(sms_row)
        == "fact_type fact_key patient_key appointment_key campaign_id week_start status".split()
    )
    assert (sms_row["status"], appt_row["status"]) == ("OTHER", "SCHEDULED")
    assert sms_row["patient_key"] == appt_row["patient_key"]
    assert (
        len(
            {appt_row["fact_key"], appt_row["patient_key"], appt_row["appointment_key"]}
        )
        == 3
    )
    assert sms_row["patient_key"] not in values(
        reporting_extract(ledger_df, appts_df, OTHER_SECRET), "patient_key"
    )


def test_secret_does_not_leak_into_plans_or_event_log_with_redaction_disabled(
    spark, folders, tmp_path, capsys
):
    assert not spark.conf.get("spark.sql.redaction.string.regex", None)
    dataset = Dataset(spark, folders["sf0.001"])
    extract_df = reporting_extract(dataset.ledger(), dataset.appointments(), SECRET)
    event_log = capture_event_log(spark, tmp_path, extract_df.collect)
    for mode in ("extended", "formatted", "codegen"):
        extract_df.explain(mode)
    captured_output = (capsys.readouterr().out + event_log.text).lower()
    assert "sha2" in event_log.text
    assert not any(
        bytes(byte ^ pad for byte in SECRET).hex() in captured_output
        for pad in (0, 0x36, 0x5C)
    )
