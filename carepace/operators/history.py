"""Point-in-time snapshots of the patient universe, and detection of patients affected by new data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.config import DEFAULT_POLICY, Policy
from carepace.functions.dates import instant, utc_date
from carepace.operators.outcomes import (
    DETAIL_COLUMNS,
    clean_outcomes,
    dedup_outcomes,
    filter_suppression_events,
)
from carepace.operators.patients import assemble_universe, clean_arrivals, clean_intake
from carepace.operators.skew import salted_lookup_join
from carepace.sources.feeds import Feeds

# Sentinel snapshot time for the current universe. It is not applied as a cutoff, so no rows are filtered out.
END_OF_TIME = datetime(9999, 12, 31, tzinfo=UTC)


def universe_history(
    feeds: Feeds, snapshot_times: Iterable[datetime], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build one universe per snapshot time (``as_of``) from the rows ingested by then, evaluated on that date.

    The feeds are not rescanned for each snapshot. Most events are not an opt-out or a booking in any version, so they
    are filtered out before rows are exploded by snapshot time.
    """
    as_of = F.explode(F.array(*map(instant, sorted(set(snapshot_times)))))

    def explode_by_snapshot(df: DataFrame) -> DataFrame:
        is_visible = (F.col("as_of") == instant(END_OF_TIME)) | (
            F.col("_ingested_at") <= F.col("as_of")
        )
        return df.withColumn("as_of", as_of).where(is_visible)

    versions = clean_outcomes(feeds.outcomes).drop(*DETAIL_COLUMNS)
    relevant_versions = salted_lookup_join(
        versions,
        filter_suppression_events(versions).select("event_id").distinct(),
        ["event_id"],
        "left_semi",
    )
    return assemble_universe(
        explode_by_snapshot(clean_intake(feeds.intake)),
        explode_by_snapshot(clean_arrivals(feeds.vip)),
        dedup_outcomes(explode_by_snapshot(relevant_versions), by=["as_of"]),
        utc_date("as_of"),
        policy,
        by=["as_of"],
    )


def affected_patients(
    intake: DataFrame, arrivals: DataFrame, event_changes: DataFrame
) -> DataFrame:
    """Return the ids of patients with a new intake snapshot or arrival, or an added or retracted opt-out or booking."""
    id_dfs = [
        df.select("patient_id")
        for df in (intake, arrivals, filter_suppression_events(event_changes))
    ]
    return id_dfs[0].union(id_dfs[1]).union(id_dfs[2]).distinct()


def rows_of(patients: DataFrame, df: DataFrame) -> DataFrame:
    """Filter ``df`` to the given patients. Assumes ``df`` has only a few rows per patient."""
    return df.join(patients, "patient_id", "left_semi")
