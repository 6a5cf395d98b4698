"""Bronze layer queries: feed ingestion and freshness monitoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.plans import bronze
from carepace.reports import feeds as feed_reports
from carepace.sources import catalog, landing
from carepace.sources.dataset import Dataset


def bronze_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all landed files into Bronze and count stored rows, new rows and patients per feed and event date."""
    dataset = Dataset(spark, sf_dir)
    warehouse = dataset.working_copy(*catalog.BRONZE)
    bronze.load_bronze(warehouse, dataset.landed_records())
    return feed_reports.summarize_bronze_loads(warehouse.feeds())


def land_intake_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed intake files into an empty Bronze table and return its rows."""
    return _ingest_landed_feed(Dataset(spark, sf_dir), landing.INTAKE_FILES)


def land_vip_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed priority-arrival files into an empty Bronze table and return its rows."""
    return _ingest_landed_feed(Dataset(spark, sf_dir), landing.VIP_FILES)


def land_outcome_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed outcome files into an empty Bronze table and return its rows."""
    return _ingest_landed_feed(Dataset(spark, sf_dir), landing.OUTCOME_FILES)


def rejected_landing_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the landed lines that a load would quarantine, so they can be reported to the upstream producer."""
    rejected_dfs = [
        landing.rejected_lines(records).select(F.lit(feed.name).alias("feed"), "*")
        for feed, records in Dataset(spark, sf_dir).landed_records().items()
    ]
    return reduce(DataFrame.union, rejected_dfs)


def validate_intake_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate intake payloads, quarantine malformed or incomplete ones, and return the result for each row."""
    screened = bronze.screen_payloads(
        Dataset(spark, sf_dir).working_copy(catalog.INTAKE)
    )
    return screened.select(
        "patient_id", "intake_ts", "_ingested_at", "verdict", "bad_fields"
    )


def feed_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report row count, rows over a day late, maximum lag and time since the previous load, per feed and load date."""
    return feed_reports.feed_freshness(Dataset(spark, sf_dir).feeds())


def _ingest_landed_feed(dataset: Dataset, feed: landing.LandedFeed) -> DataFrame:
    warehouse = dataset.working_copy()
    bronze.load_feed(
        warehouse, feed, landing.parse_lines(dataset.landing_lines(), feed)
    )
    return warehouse[feed.table].read().drop("_source_file")
