"""Small DataFrames built from literal rows, such as data quality findings or model coefficients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a DataFrame with ``rows`` embedded as literals in the query plan, so reading it needs no Python worker."""
    row_array = F.array(
        *(F.struct(*map(F.lit, row)).cast(schema) for row in rows)
    ).cast(ArrayType(schema))
    df = spark.range(1, numPartitions=1).select(F.inline(row_array))
    return df if rows else df.limit(0)
