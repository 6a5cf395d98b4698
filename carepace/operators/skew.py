"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.session import estimate_input_bytes

# A key with about this many rows or more is hot. Detection is skipped for inputs below ``SMALL_INPUT_BYTES``.
HOT_KEY_ROWS = 50_000
SMALL_INPUT_BYTES = 4 * 1024 * 1024

# Only the most frequent keys are treated as hot. Any key beyond this limit has less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1_024

# Number of salt values per hot key in a salted join.
SALTS = 1_024

_SAMPLED_ROWS_PER_HOT_KEY = 100

# Hot keys, cached by the detection query's semantic hash. A stale entry can affect performance but not correctness.
_hot_key_cache: dict[int, list[int]] = {}
_MAX_CACHE_ENTRIES = 256


def hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``rows``, which may include null, or ``None`` if there are none.

    Costs one sampled scan of the key columns per table and key. It affects only the execution plan, never the result.
    """
    if estimate_input_bytes(rows) < SMALL_INPUT_BYTES:
        return None
    # Hash the keys as strings so the predicate also works on a table that stores them in a narrower type.
    key_hash = F.xxhash64(*(F.col(name).cast("string") for name in keys))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    sample_counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_key_counts = sample_counts.where(
        F.col("count") >= HOT_KEY_ROWS * fraction
    ).orderBy(F.desc("count"))
    cache_key = hot_key_counts.semanticHash()
    hot_hashes = _hot_key_cache.get(cache_key)
    if hot_hashes is None:
        if len(_hot_key_cache) >= _MAX_CACHE_ENTRIES:
            _hot_key_cache.clear()
        hot_hashes = _hot_key_cache[cache_key] = [
            row.key for row in hot_key_counts.take(MAX_HOT_KEYS)
        ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with unique join keys.

    Rows with a hot key are salted with their source partition id, and the matching lookup row is replicated for every
    salt value. This also distributes large groups of identical rows, which compress too well for adaptive query
    execution to detect as skew. If ``rows`` is expensive to compute, pass its materialized source as ``skewed_like``.
    """
    is_hot = hot_key_predicate(rows if skewed_like is None else skewed_like, join_keys)
    salt_col = f"_salt_of_{join_keys[0]}"
    if is_hot is not None:
        rows = rows.withColumn(
            salt_col, F.when(is_hot, F.spark_partition_id() % SALTS).otherwise(0)
        )
        table = table.withColumn(
            salt_col,
            F.explode(F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0))),
        )
        join_keys = [*join_keys, salt_col]
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    equals = F.equal_null if match_nulls else operator.eq
    join_condition = [
        equals(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        salt_col, *key_aliases.values()
    )
