"""Edge-case tests for column expressions."""

from __future__ import annotations

import hmac
import sys
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carepace import CampaignRun
from carepace.functions.contact import is_valid_phone
from carepace.functions.dates import utc_date, week_start
from carepace.functions.privacy import pseudonymize
from carepace.functions.text import WHITE_SPACE, clean_text
from carepace.sources.catalog import TEXT, TIME, schema
from tests.support.compare import collect_records
from tests.support.rows import make_df


def apply(spark, expression, inputs, data_type=TEXT) -> list:
    df = make_df(spark, schema(value=data_type), [{"value": value} for value in inputs])
    return [
        row["result"] for row in collect_records(df.select(expression.alias("result")))
    ]


def test_valid_phone_requires_plus_and_8_to_15_ascii_digits(spark):
    # The phone numbers are synthetic.
    valid = ["+" + "9" * 8, "+" + "9" * 15]
    invalid_digits = ["+" + "9" * 7, "+" + "9" * 16, "+099999999", "+9" + "９" * 9]
    invalid = [*invalid_digits, "999999999", "+99999999\n", " +99999999", "", None]
    assert apply(spark, is_valid_phone("value"), valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_whitespace_matches_python_except_separator_controls():
    python_whitespace = {
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if character.isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(WHITE_SPACE + "!~aé\x00\x1f\x7f\U0001f600", max_size=4),
        min_size=100,
        max_size=200,
    )
)
def test_clean_text_matches_python_strip(spark, texts):
    assert apply(spark, clean_text("value"), texts) == [
        text.strip(WHITE_SPACE) or None for text in texts
    ]


def test_date_functions_use_utc_regardless_of_session_timezone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = [
        datetime(2026, 10, 11, 23, 59, 59, 999_999, UTC),
        datetime(2026, 10, 12, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    assert apply(spark, utc_date("value"), timestamps, TIME) == [
        ts.date() for ts in timestamps
    ]
    assert apply(spark, week_start("value"), timestamps, TIME) == [
        date(2026, 10, 5),
        date(2026, 10, 12),
        date(1969, 12, 29),
    ]


# The secrets are dummy test values.
@pytest.mark.parametrize("secret", [b"s" * 16, b"m" * 64, b"l" * 65])
def test_pseudonymize_matches_hmac_sha256(spark, secret):
    expected = [
        hmac.new(secret, f"patient:{value}".encode(), "sha256").hexdigest()
        for value in ("P1", "", "Pé")
    ]
    assert apply(
        spark, pseudonymize(spark, "value", "patient", secret), ["P1", "", "Pé", None]
    ) == [*expected, None]


def test_pseudonymize_rejects_short_secret(spark):
    with pytest.raises(ValueError, match="at least"):
        pseudonymize(spark, "value", "patient", b"short")


def test_campaign_run_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        CampaignRun("A", 1, datetime(2026, 10, 5))
