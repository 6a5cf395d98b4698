"""Feed freshness, load volume and table size reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepace.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from carepace.sources.feeds import Feeds

_EVENT_TIME_COLUMNS = {
    "intake": "intake_ts",
    "vip": "arrival_ts",
    "outcomes": "event_ts",
}


def feed_freshness(feeds: Feeds, late_after_hours: int = 24) -> DataFrame:
    """Return total and late row counts, maximum lag and days since the previous load, per feed and load date."""
    lag = micros_between("event_ts", "_ingested_at")
    by_day = _union_feeds(feeds, "_ingested_at").groupBy(
        "feed", utc_date("_ingested_at").alias("load_date")
    )
    metrics = by_day.agg(
        F.count("*").alias("row_count"),
        F.count_if(lag > late_after_hours * MICROS_PER_HOUR).alias("late_count"),
        (F.max(lag) / MICROS_PER_HOUR).alias("max_lag_hours"),
    )
    previous_load = F.lag("load_date").over(
        Window.partitionBy("feed").orderBy("load_date")
    )
    return metrics.withColumn(
        "days_since_previous_load", F.datediff("load_date", previous_load).cast("long")
    )


def summarize_bronze_loads(bronze: Feeds) -> DataFrame:
    """Count total rows, rows loaded from landed files and distinct patients per Bronze feed and event date."""
    by_day = _union_feeds(bronze, "patient_id", "_source_file").groupBy(
        "feed", utc_date("event_ts").alias("event_date")
    )
    return by_day.agg(
        F.count("*").alias("row_count"),
        F.count("_source_file").alias("loaded_count"),
        F.count_distinct("patient_id").alias("patient_count"),
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and distinct patient count for each named table."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        patient_count = (
            F.count_distinct("patient_id")
            if "patient_id" in df.columns
            else F.lit(0).cast("long")
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            patient_count.alias("patient_count"),
        )

    return reduce(
        DataFrame.union, (summarize_table(name, df) for name, df in tables.items())
    )


def _union_feeds(feeds: Feeds, *columns: str) -> DataFrame:
    feed_dfs = [
        df.select(
            F.lit(name).alias("feed"),
            F.col(_EVENT_TIME_COLUMNS[name]).alias("event_ts"),
            *columns,
        )
        for name, df in feeds._asdict().items()
    ]
    return reduce(DataFrame.union, feed_dfs)
