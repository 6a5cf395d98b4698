"""Shared DataFrame helpers for corpus operators: document keys, materialization and text expressions."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.operators.skew import hot_key_predicate, salted_lookup_join
from carepace.session import estimate_input_bytes, materialize, using_settings

WHITESPACE = " \t\n\x0b\x0c\r"

# Annotations refer to positions in a specific text, so the key includes the text hash in case ids are not unique.
DOC_KEY = ["doc_id", "version"]

# Downstream stages read the materialized output, so shuffle files can be deleted as soon as it is written.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Broadcast threshold for a materialized table, measured as the total size of its rows serialised as JSON.
BROADCAST_BYTES = 32 * 1024 * 1024

ResultColumns = Callable[[Column], dict[str, Column]]


def store(rows: DataFrame, keep: bool = False) -> DataFrame:
    """Call ``materialize`` with settings that minimise disk usage."""
    with using_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows, keep)


def is_broadcastable(stored: DataFrame) -> bool:
    """Check whether a materialized table can be broadcast. File size is not enough, as arrays can compress arbitrarily well."""
    json_bytes = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    return (
        estimate_input_bytes(stored) <= BROADCAST_BYTES
        and stored.agg(json_bytes).first()[0] <= BROADCAST_BYTES
    )


def join_materialized(
    rows: DataFrame, stored: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized table: broadcast it if small, otherwise use a shuffle join that salts hot keys in ``rows``."""
    return (
        rows.join(F.broadcast(stored), list(join_keys), how)
        if is_broadcastable(stored)
        else salted_lookup_join(rows, stored, join_keys, how)
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("version"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``DOC_KEY`` and the text, to avoid name collisions with an operator's internal columns.

    Duplicate rows share annotations. Rows with a hot id are deduplicated first, so they do not all land in one task.
    """
    texts = docs.select(*_key_columns(), text_or_empty().alias("text"))
    is_hot = _hot_id_predicate(docs)
    return (
        texts
        if is_hot is None
        else texts.where(~is_hot).union(texts.where(is_hot).distinct())
    )


def _hot_id_predicate(docs: DataFrame) -> Column | None:
    """Detect skew on ``doc_id`` alone, which avoids scanning the text. A hot ``DOC_KEY`` implies a hot id."""
    return hot_key_predicate(docs.select(_key_columns()[0]), ["doc_id"])


def with_derived_columns(
    docs: DataFrame, value: Column, derive_columns: ResultColumns
) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_col = _temp_column_name()
    return (
        docs.withColumn(temp_col, value)
        .withColumns(derive_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def with_annotations(
    docs: DataFrame, annotations_df: DataFrame, derive_columns: ResultColumns
) -> DataFrame:
    """Left join ``annotations_df`` and add the columns that ``derive_columns`` builds from the nullable annotation struct.

    ``annotations_df`` must be materialized and unique on ``DOC_KEY``. The join is null-safe, so null ids match.
    """
    annotation_col = _temp_column_name()
    joined_df = _join_annotations(
        docs,
        annotations_df,
        "left",
        F.struct(*annotations_df.drop(*DOC_KEY).columns).alias(annotation_col),
    )
    return joined_df.withColumns(derive_columns(F.col(annotation_col))).drop(
        annotation_col
    )


def drop_annotated(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Drop documents with a match in ``annotations_df``, which has the same requirements as in ``with_annotations``."""
    return _join_annotations(docs, annotations_df, "left_anti")


def _join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str, *value_cols: Column
) -> DataFrame:
    join_key = _temp_column_name()
    lookup_df = annotations_df.select(F.struct(*DOC_KEY).alias(join_key), *value_cols)
    keyed_docs = docs.withColumn(join_key, F.struct(*_key_columns()))
    if is_broadcastable(annotations_df):
        joined_df = keyed_docs.join(F.broadcast(lookup_df), join_key, how)
    else:
        joined_df = (
            keyed_docs.join(lookup_df, join_key, how)
            if _hot_id_predicate(docs) is None
            else salted_lookup_join(keyed_docs, lookup_df, [join_key], how)
        )
    return joined_df.drop(join_key)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def lower_ascii(text: Column, blanked: str = "") -> Column:
    """Lowercase ASCII letters only, replacing the characters in ``blanked`` with spaces in the same pass."""
    return F.translate(
        text,
        string.ascii_uppercase + blanked,
        string.ascii_lowercase + " " * len(blanked),
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
