"""Helpers for running Python code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from carepace.llm.corpus import text_or_empty

# Approximate size of the batches Spark sends to Python. Texts are processed in smaller slices because the arrays
# derived from them are much larger than the input.
BATCH_BYTES = 2 * 1024 * 1024
SLICE_BYTES = 768 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_OUTPUT_ROWS = 10_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``. The setting is not restored, because evaluation is lazy."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def valid_utf8_text() -> Column:
    """Return ``text`` in a form Python can decode: null becomes empty, and invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES`` each, splitting the batch on row boundaries.

    Releases unused Arrow memory after the last slice, since workers outlive their tasks and would otherwise retain it.
    """
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    yield from (
        slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)])
    )
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It must return one value per input text."""
    limit_arrow_batch_size(spark)

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    return F.arrow_udf(process_texts, result_type)(valid_utf8_text())


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice of ``df``, which must have a ``text`` column.

    ``func`` returns its output rows as a dict of columns keyed by name.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[batch_slice]), arrow_schema)

    return df.withColumn("text", valid_utf8_text()).mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    func: Callable[[Iterator], Iterable],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return the tuples it yields as a DataFrame.

    ``func`` receives an iterator of named tuples sorted by ``sort_keys``. Unlike ``applyInArrow``, this never loads a
    whole group into memory, and has negligible overhead for small groups.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    column_names = df.columns

    def process_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", column_names)
        records = (
            record_type(*values)
            for batch in batches
            for values in zip(*map(_python_values, batch.columns))
        )
        results = (
            result
            for _, group in groupby(records, attrgetter(*group_keys))
            for result in func(group)
        )
        while chunk := list(islice(results, _OUTPUT_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return (
        df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *sort_keys)
        .mapInArrow(process_groups, schema)
    )


def _python_values(column: pa.Array) -> Sequence:
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )
