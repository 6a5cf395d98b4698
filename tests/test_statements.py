"""Check each built-in query against its equivalent SQL statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from carepace.queries import all_queries
from carepace.queries.statements import render_statement, statement_files
from tests.support.compare import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in all_queries() if name in statement_files()]
QUERIES_WITH_LARGE_INPUT_PATH = [
    "backfill_until_full",
    "booking_attribution",
    "consent_at_dispatch_audit",
    "dispatch_audit",
    "dispatch_candidates",
    "patient_state_history",
    "plan_campaign",
    "plan_open_campaigns",
    "priority_queue",
    "replacement_counts",
    "replacement_pairs",
    "select_with_tier_floor",
    "send_cycle",
]


@pytest.fixture(scope="class")
def results(request, spark, folders):
    """Submit the selected test cases to a thread pool up front, since tiny queries leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "cls", None) is request.cls
    ]

    def run_query(name: str, tables: str):
        return all_queries()[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestEveryQuery:
    def test_matches_reference_sql(self, results, folders, name, tables):
        expected = run_sql(folders[tables], render_statement(name))
        assert (
            expected.num_rows or tables == "empty"
        ), "two empty results would prove nothing"
        assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_INPUT_PATH)
def test_large_input_path_matches_reference_sql(spark, folders, as_if_large, name):
    assert_same_rows(
        all_queries()[name](spark, folders["awkward"]),
        run_sql(folders["awkward"], render_statement(name)),
    )


@pytest.mark.parametrize(
    "name",
    ["bronze_load", "eligibility_changes", "feed_freshness", "weekly_outcome_report"],
)
def test_results_are_independent_of_session_time_zone(spark, folders, configure, name):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert_same_rows(
        all_queries()[name](spark, folders["awkward"]),
        run_sql(folders["awkward"], render_statement(name)),
    )
