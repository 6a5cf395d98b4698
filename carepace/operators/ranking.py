"""Exact row numbers and running totals without moving the whole dataset to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepace.session import materialize

# A top-N up to this size uses a per-partition heap and is numbered in a single task.
HEAP_LIMIT = 5_000

# Running totals are computed in blocks of 2**16 consecutive positions.
BLOCK_BITS = 16

# ``monotonically_increasing_id`` stores the row offset in this many low bits, and the partition id in the upper bits.
_OFFSET_BITS = 33
_LAST_BLOCK = 2**63 - 1


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``.

    A materialized row id is the final tiebreaker, so large groups of tied rows are still distributed across tasks and
    the numbering is stable across task retries.
    """
    rows_with_id = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    return number_materialized_rows(rows_with_id, [*order_by, F.col("_row")], name)


def number_materialized_rows(
    stored: DataFrame, order_by: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Like ``with_row_number``, for rows that are already materialized and have no ties under ``order_by``.

    The rows are sorted into range partitions, and each partition's row numbers are offset by the row count of the
    preceding partitions. Only the partition sizes are collected to the driver.
    """
    sorted_rows = materialize(
        stored.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id())
    )

    partition_id = F.shiftright("_row", _OFFSET_BITS).cast("int")
    row_counts = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = F.expr(f"array({', '.join(f'{start}L' for start in offsets)})")[
        partition_id
    ]
    return sorted_rows.withColumn(
        name, offset + F.col("_row").bitwiseAND(2**_OFFSET_BITS - 1)
    ).drop("_row")


def fits_in_heap(count: int) -> bool:
    return count <= HEAP_LIMIT


def top_n_rows(
    rows: DataFrame, order_by: Sequence[Column], count: int, name: str = "position"
) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, numbered from 1. Scales to counts in the millions."""
    if not fits_in_heap(count):
        return with_row_number(rows, order_by, name).where(F.col(name) <= count)
    top_rows = rows.orderBy(*order_by).limit(max(count, 0))
    return (
        top_rows.coalesce(1)
        .sortWithinPartitions(*order_by)
        .withColumn(name, F.monotonically_increasing_id() + 1)
    )


def running_total(
    rows: DataFrame, group: Sequence[str], position: Column, amount: Column, name: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``amount`` per group, ordered by the integer ``position``, nulls last.

    Group keys must be non-null and positions must be unique within a group. Each window partition then holds at most
    one block of positions, or one total per block, regardless of group size.
    """
    block_keys = [*group, "_block"]
    with_block = rows.withColumn(
        "_block", F.coalesce(F.shiftright(position, BLOCK_BITS), F.lit(_LAST_BLOCK))
    )

    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = with_block.groupBy(*block_keys).agg(F.sum(amount).alias("_total"))
    offsets = block_totals.select(
        *block_keys,
        F.zeroifnull(F.sum("_total").over(preceding_window)).alias("_carried"),
    )

    local_sums = with_block.withColumn(
        "_within", F.sum(amount).over(Window.partitionBy(*block_keys).orderBy(position))
    )
    return local_sums.join(offsets, block_keys).select(
        *rows.columns, (F.col("_carried") + F.col("_within")).alias(name)
    )


def explode_positions(
    rows: DataFrame, max_position: Column, name: str = "position"
) -> DataFrame:
    """Explode each row into positions 1 to ``max_position``. Long ranges are split into blocks exploded in parallel."""
    block_size = 2**BLOCK_BITS
    block_starts = F.sequence(
        F.lit(1).cast("long"), max_position, F.lit(block_size).cast("long")
    )
    blocks = rows.where(max_position > 0).withColumn("_first", F.explode(block_starts))
    repartitioned = blocks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *blocks.columns
    )
    positions = F.sequence(
        "_first", F.least(F.col("_first") + (block_size - 1), max_position)
    )
    return repartitioned.withColumn(name, F.explode(positions)).drop("_first")
