"""Read feeds as streams and apply their micro-batches to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from carepace.session import releasing_steps
from carepace.sources.landing import UNLIMITED_FILE_AGE
from carepace.sources.warehouse import Warehouse, derive_stable_label


def read_feed_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, using the feed's declared schema."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(path, recursiveFileLookup=True)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch(batch, label)`` for each micro-batch, checkpointing in the warehouse under ``name``.

    A batch replayed after a restart gets the same label, so writes that use the label are idempotent.
    ``every`` is the trigger interval, such as "5 minutes". Without it, the query processes available data and stops.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with releasing_steps(warehouse.spark):
            process_batch(batch, derive_stable_label(name, query_id, batch_id))

    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{warehouse.root}/progress/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
