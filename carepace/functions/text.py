"""Column expressions for string cleaning and null checks."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. By default, Spark's ``trim`` only strips ASCII spaces.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def clean_text(column: str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty.

    Trimming by a character set is slow, so it is skipped for text that starts and ends with a visible ASCII character.
    """
    text = F.col(column)
    is_trimmed = text.between("!", "~") & F.substring(
        text.cast("binary"), -1, 1
    ).between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(
        F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))
    )


def clean_code(column: str) -> Column:
    """Apply ``clean_text`` and convert to uppercase."""
    return F.upper(clean_text(column))


def all_present(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def any_missing(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return ~all_present(*columns)
