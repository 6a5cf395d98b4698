"""Relational operators that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepace.session import estimate_input_bytes, materialize

# Below this input size, shuffling is faster than building a Bloom filter.
UNFILTERED_BYTES = 8 * 1024 * 1024

# A Bloom filter has at most 2**19 64-bit words. With three million keys, the false positive rate is about 2%.
FILTER_WORD_BITS = 19


def newest_first(
    timestamp_cols: Sequence[str], tiebreakers: Sequence[str] = ()
) -> list[Column]:
    """Order by ``timestamp_cols`` descending, then ``tiebreakers`` ascending, so input order never breaks a tie."""
    return [*map(F.desc, timestamp_cols), *map(F.asc_nulls_last, tiebreakers)]


def latest_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark applies this limit both before and after the shuffle, so a hot key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_nth", row_number).where(F.col("_nth") == 1).drop("_nth")


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], count_col: str = "dup_count"
) -> DataFrame:
    """Return the keys that occur more than once, with their row counts. Nulls are grouped together."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias(count_col))
        .where(F.col(count_col) > 1)
    )


def bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key occurs in ``build_side``, plus false positives, without shuffling ``rows``.

    Apply this Bloom filter before an exact join. Its size is bounded: more keys only raise the false positive rate.
    """
    if estimate_input_bytes(rows) < UNFILTERED_BYTES:
        return rows
    return _join_bloom_filter(
        rows, keys, build_side.select(_digest(keys).alias("_digest")), "left_semi"
    )


def split_possible_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a definitely unique key and possible duplicates, shuffling only the key hashes.

    Rows that share a key always end up in the same output.
    """
    duplicate_hashes = materialize(
        find_duplicate_keys(rows.select(_digest(keys).alias("_digest")), ["_digest"])
    )
    return _join_bloom_filter(
        rows, keys, duplicate_hashes, "left_anti"
    ), _join_bloom_filter(rows, keys, duplicate_hashes, "left_semi")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows with matching source rows and insert the rest. Source keys must be unique."""
    return (
        target.join(source, list(keys), "left_anti")
        .unionByName(source)
        .select(target.columns)
    )


def _digest(keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast("string") for name in keys))


def _bloom_word_and_mask(digest: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a hash, and the mask of its three bits within that word."""
    mask = F.lit(0)
    for shift in (0, 6, 12):
        bit_index = F.shiftright(digest, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return F.shiftrightunsigned(digest, 64 - FILTER_WORD_BITS), mask


def _join_bloom_filter(
    rows: DataFrame, keys: Sequence[str], key_hashes: DataFrame, how: str
) -> DataFrame:
    build_word, build_mask = _bloom_word_and_mask(F.col("_digest"))
    bloom = key_hashes.groupBy(build_word.alias("_word")).agg(
        F.bit_or(build_mask).alias("_bits")
    )
    word, mask = _bloom_word_and_mask(_digest(keys))
    return rows.join(
        F.broadcast(bloom),
        (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        how,
    )
