"""Read-only access to a directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carepace.functions.dates import instant
from carepace.sources import catalog
from carepace.sources.catalog import TableSpec
from carepace.sources.feeds import Feeds
from carepace.sources.landing import LANDED_FEEDS, LandedFeed, parse_lines
from carepace.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dataset:
    """Reads tables on demand using their declared schemas."""

    spark: SparkSession
    folder: str

    def intake(self) -> DataFrame:
        return self._table(catalog.INTAKE)

    def vip_arrivals(self) -> DataFrame:
        return self._table(catalog.VIP_ARRIVALS)

    def raw_outcomes(self) -> DataFrame:
        return self._table(catalog.RAW_OUTCOMES)

    def feeds(self) -> Feeds:
        return Feeds(self.intake(), self.vip_arrivals(), self.raw_outcomes())

    def weeks(self) -> DataFrame:
        return self._table(catalog.WEEKS)

    def ledger(self) -> DataFrame:
        return self._table(catalog.LEDGER)

    def appointments(self) -> DataFrame:
        return self._table(catalog.APPOINTMENTS)

    def week_updates(self) -> DataFrame:
        return self._read("campaign_week_updates", catalog.WEEKS.schema)

    def landing_lines(self) -> DataFrame:
        return self._read("landing_lines", catalog.LANDING_LINES)

    def landed_records(self) -> dict[LandedFeed, DataFrame]:
        """Return parsed records from the files pending ingestion, keyed by feed."""
        lines = self.landing_lines()
        return {feed: parse_lines(lines, feed) for feed in LANDED_FEEDS}

    def records_landed_by(self, cutoff: datetime) -> dict[LandedFeed, DataFrame]:
        """Return parsed records from both pending and later files that landed at or before ``cutoff``."""
        lines = self.landing_lines().union(
            self._read("later_landing_lines", catalog.LANDING_LINES)
        )
        return {
            feed: parse_lines(lines.where(lines["landed_at"] <= instant(cutoff)), feed)
            for feed in LANDED_FEEDS
        }

    def later_vendor_responses(self) -> DataFrame:
        return self._read("later_vendor_responses", catalog.PATIENT_RESPONSES)

    def vendor_responses(self) -> DataFrame:
        return self._read("vendor_responses", catalog.VENDOR_RESPONSES)

    def late_suppressions(self) -> DataFrame:
        return self._read("late_suppressions", catalog.LATE_SUPPRESSIONS)

    def initial_rows(self, *specs: TableSpec) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, for seeding a warehouse."""
        return {spec.name: self._table(spec) for spec in specs}

    def working_copy(self, *specs: TableSpec) -> Warehouse:
        """Create a scratch warehouse seeded with the given tables, so jobs never modify the source directory."""
        return Warehouse.scratch(self.spark, self.initial_rows(*specs))

    def _table(self, spec: TableSpec) -> DataFrame:
        return self._read(
            spec.name, catalog.schema(spec.schema, without=("_source_file",))
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
