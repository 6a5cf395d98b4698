"""Feed ingestion into the append-only Bronze tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.functions.dates import instant
from carepace.operators.payloads import INVALID_VERDICTS, validate_payloads
from carepace.operators.skew import salted_lookup_join
from carepace.session import materialize, run_concurrently
from carepace.sources import catalog
from carepace.sources.catalog import TableSpec
from carepace.sources.landing import (
    LANDED_FEEDS,
    LandedFeed,
    get_accepted_rows,
    rejected_lines,
)
from carepace.sources.warehouse import (
    MAX_PROBED_KEYS,
    Warehouse,
    derive_stable_label,
    generate_unique_label,
    stored_job,
)


def ingest_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    ingested_at: datetime,
    label: str | None = None,
) -> None:
    """Append rows from a non-file source, such as an API export. Missing columns are filled with nulls."""
    missing_columns = {
        name: F.lit(None) for name in spec.columns if name not in rows.columns
    }
    warehouse[spec].append(
        rows.withColumns(missing_columns | {"_ingested_at": instant(ingested_at)}),
        label,
    )


def load_bronze(warehouse: Warehouse, landed: Mapping[LandedFeed, DataFrame]) -> None:
    """Load each feed's landed records and ensure that all three Bronze tables exist."""
    tasks = [
        (
            partial(load_feed, warehouse, feed, landed[feed])
            if feed in landed
            else warehouse[feed.table].create
        )
        for feed in LANDED_FEEDS
    ]
    run_concurrently(warehouse.spark, *tasks)


@stored_job
def load_feed(warehouse: Warehouse, feed: LandedFeed, records: DataFrame) -> None:
    """Incrementally load records from new files and quarantine their malformed lines.

    New files are first recorded in a write-ahead log under a label, and their rows are then written under the same
    label. A run that finds a log entry without its rows completes exactly that batch, so each file is loaded exactly
    once even if the job is interrupted.
    """
    file_log = warehouse[feed.loaded_files]
    label = file_log.last_label()
    if label and not all(
        warehouse[spec].has(label) for spec in (feed.table, feed.rejected_lines)
    ):
        pending_records = salted_lookup_join(
            records, file_log.read_labelled(label), ["_source_file"], "left_semi"
        )
        store_records(warehouse, feed, materialize(pending_records), label)

    new_records = (
        _filter_new_files(records, file_log.read()) if file_log.exists() else records
    )
    if new_records is None or (new_records := materialize(new_records)).isEmpty():
        warehouse[feed.table].create()
        return
    label = generate_unique_label()
    file_log.append_to_log(
        new_records.select("_source_file").distinct(), _identity, label
    )
    store_records(warehouse, feed, new_records, label)


def store_records(
    warehouse: Warehouse, feed: LandedFeed, records: DataFrame, label: str
) -> None:
    """Write valid records to Bronze and malformed lines to quarantine, each at most once per label."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[feed.table].append_to_log(
            get_accepted_rows(records, feed), _identity, label
        ),
        lambda: warehouse[feed.rejected_lines].append_to_log(
            rejected_lines(records), _identity, label
        ),
    )


def screen_payloads(
    warehouse: Warehouse, copy_accepted_payloads: bool = True
) -> DataFrame:
    """Validate intake payloads, write each row as accepted or quarantined with its verdict, and return the result.

    Accepted and quarantined rows are partitions of one table, so payloads are parsed once and both partitions are
    committed together. Bronze retains every row, and quarantined rows always retain their payload.
    """
    intake = warehouse[catalog.INTAKE]
    screened = warehouse[catalog.SCREENED_INTAKE]
    is_invalid = F.col("verdict").isin(*INVALID_VERDICTS)
    screening_columns = {
        "disposition": F.when(is_invalid, "quarantined").otherwise("accepted"),
        "payload_json": F.when(
            is_invalid | F.lit(copy_accepted_payloads), F.col("payload_json")
        ),
    }
    validated = validate_payloads(intake.read()).withColumns(screening_columns)
    screened.replace(validated, derive_stable_label(intake, copy_accepted_payloads))
    return screened.read()


def _filter_new_files(records: DataFrame, loaded_files: DataFrame) -> DataFrame | None:
    """Return the records from files not in ``loaded_files``, or ``None`` if there are no new files.

    File names are compared first. Spark pushes a filter on the new names' hashes down to the scan, so lines from
    previously loaded files are neither shuffled nor parsed.
    """
    new_files = (
        records.select("_source_file")
        .distinct()
        .join(loaded_files, "_source_file", "left_anti")
    )
    hashes = [
        str(value)
        for (value,) in new_files.select(F.xxhash64("_source_file")).take(
            MAX_PROBED_KEYS + 1
        )
    ]
    if not hashes:
        return None
    prefiltered = (
        records
        if len(hashes) > MAX_PROBED_KEYS
        else records.where(f"xxhash64(_source_file) IN ({','.join(hashes)})")
    )
    return salted_lookup_join(prefiltered, loaded_files, ["_source_file"], "left_anti")


def _identity(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, since Bronze compaction only merges small files."""
    return rows
