"""As-of join: match each row to the version of its key that was effective at the row's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carepace.functions.text import all_present
from carepace.operators.relational import latest_by
from carepace.operators.skew import hot_key_predicate, salted_lookup_join
from carepace.session import materialize

# Hot keys are split into time buckets of 2**n values: about four seconds for timestamps, which are sparse, and a
# smaller range for integers, which may be dense.
_TIMESTAMP_BUCKET_BITS = 22
_NUMBER_BUCKET_BITS = 16


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, row_time: str, version_time: str
) -> DataFrame:
    """Left-join each row to the latest version with the same ``key`` at or before the row's time.

    Time columns must be timestamps or integers. Ties between versions are broken by their other columns in order,
    ascending with nulls last. Both sides are unioned into one timeline per key and versions are forward-filled, which
    avoids a many-to-many join. Apart from the join key, the two sides must not share column names.
    """
    version_columns = [column for column in versions.columns if column != key]
    left = df.select(
        key, _time_as_long(df, row_time), F.struct(*df.columns).alias("_row")
    )
    valid_versions = versions.where(all_present(key, version_time))
    right = valid_versions.select(
        key,
        _time_as_long(versions, version_time),
        F.struct(*version_columns).alias("_version"),
    )
    timeline = left.unionByName(right, allowMissingColumns=True)
    tiebreakers = [F.col("_version")[column] for column in version_columns]

    is_hot = hot_key_predicate(timeline, [key])
    if is_hot is None:
        matched = _match_by_key(timeline, key, tiebreakers)
    else:
        non_skewed = _match_by_key(timeline.where(~is_hot), key, tiebreakers)
        bucket_bits = (
            _TIMESTAMP_BUCKET_BITS
            if _is_timestamp(df, row_time)
            else _NUMBER_BUCKET_BITS
        )
        matched = non_skewed.unionByName(
            _match_by_time_bucket(
                materialize(timeline.where(is_hot)), key, tiebreakers, bucket_bits
            )
        )
    return matched.select("_row.*", "_version.*")


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "timestamp"


def _time_as_long(df: DataFrame, column: str) -> Column:
    return (
        F.unix_micros(column)
        if _is_timestamp(df, column)
        else F.col(column).cast("long")
    ).alias("_time")


def _last_version(window: WindowSpec, end: int = Window.currentRow) -> Column:
    return F.last("_version", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, end)
    )


def _match_by_key(
    timeline: DataFrame, key: str, tiebreakers: list[Column]
) -> DataFrame:
    """Forward-fill with one sort per key. At equal times, versions sort before rows, with the preferred one last."""
    order = [
        "_time",
        F.isnull("_version"),
        *(column.desc_nulls_first() for column in tiebreakers),
    ]
    effective_version = _last_version(Window.partitionBy(key).orderBy(*order))
    return timeline.select("_row", effective_version.alias("_version")).where(
        F.isnotnull("_row")
    )


def _match_by_time_bucket(
    timeline: DataFrame, key: str, tiebreakers: list[Column], bucket_bits: int
) -> DataFrame:
    """Forward-fill distinct times within each bucket, falling back to earlier buckets, then join back to the rows."""
    distinct_times = latest_by(
        timeline.drop("_row"),
        [key, "_time"],
        [column.asc_nulls_last() for column in tiebreakers],
    )
    distinct_times = distinct_times.withColumn(
        "_span", F.shiftright("_time", bucket_bits)
    )

    last_in_bucket = F.max_by(
        "_version", F.when(F.isnotnull("_version"), F.col("_time"))
    )
    buckets = distinct_times.groupBy(key, "_span").agg(last_in_bucket.alias("_version"))
    prior_versions = buckets.select(
        key,
        "_span",
        _last_version(Window.partitionBy(key).orderBy("_span"), -1).alias("_opening"),
    )

    filled = distinct_times.withColumn(
        "_version", _last_version(Window.partitionBy(key, "_span").orderBy("_time"))
    )
    effective_versions = filled.join(prior_versions, [key, "_span"], "left").select(
        key, "_time", F.coalesce("_version", "_opening").alias("_version")
    )
    left = timeline.where(F.isnotnull("_row")).drop("_version")
    return salted_lookup_join(left, effective_versions, [key, "_time"]).select(
        "_row", "_version"
    )
