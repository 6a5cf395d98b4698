"""Ingest CSV files into Bronze as they land."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carepace.plans.bronze import store_records
from carepace.sources.landing import LandedFeed
from carepace.sources.warehouse import Warehouse
from carepace.streaming.batches import start_stream


def ingest_landing(
    warehouse: Warehouse, feed: LandedFeed, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append records from ``landing.stream_feed_csv`` to Bronze and quarantine bad lines, exactly once per file.

    Loaded files are tracked in the stream's checkpoint, so load a folder with this stream or the batch job, not both.
    """
    return start_stream(
        warehouse,
        f"{feed.name}_landing",
        records,
        partial(store_records, warehouse, feed),
        every,
    )
