"""Readers that parse landed CSV files using each feed's declared schema.

Files can be read from a landing directory, in batch or streaming mode, or from a table of raw lines. All three return
records with the same columns: the feed's fields, ``_source_file``, ``_ingested_at`` and ``_rejected_line``. The last
is null for valid records, and holds the line's text if it has the wrong number of fields or an unparseable value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carepace.sources import catalog
from carepace.sources.catalog import TEXT, TIME, TableSpec
from carepace.sources.files import Folder

REJECTED_LINE = "_rejected_line"

# CSV dialect of the landed files: quotes are escaped by doubling, and timestamps are ISO 8601 with a zone offset.
CSV_OPTIONS = {
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": REJECTED_LINE,
}

# Java parses ``12f``, ``7d`` and hexadecimal floats as valid numbers, but in a feed they are typos.
_JAVA_NUMBER_PATTERN = r"(?i)[0-9.][fd]\s*\z|x"

# With the default ``maxFileAge``, a file stream ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandedFeed:
    """A feed delivered as CSV files containing all columns of its Bronze table that precede the payload column."""

    name: str
    table: TableSpec
    payload: str

    @property
    def record_schema(self) -> StructType:
        """The CSV read schema. Decimal fields are read as strings so their format can be validated before casting."""
        fields = catalog.schema(
            self.table.schema, without=(self.payload, "_ingested_at", "_source_file")
        )
        field_types = {field.name: field.dataType for field in fields}
        return catalog.schema(
            **field_types | dict.fromkeys([*self.decimal_fields, REJECTED_LINE], TEXT)
        )

    @property
    def decimal_fields(self) -> list[str]:
        return [
            field.name
            for field in self.table.schema
            if field.dataType == catalog.DOUBLE
        ]

    @property
    def loaded_files(self) -> TableSpec:
        return TableSpec(
            "bronze", f"{self.name}_loaded_files", catalog.schema(_source_file=TEXT)
        )

    @property
    def rejected_lines(self) -> TableSpec:
        rejected_schema = catalog.schema(file_name=TEXT, landed_at=TIME, line_text=TEXT)
        return TableSpec("quality", f"{self.name}_rejected_lines", rejected_schema)


INTAKE_FILES = LandedFeed("intake", catalog.INTAKE, "payload_json")
VIP_FILES = LandedFeed("vip", catalog.VIP_ARRIVALS, "payload_json")
OUTCOME_FILES = LandedFeed("outcomes", catalog.RAW_OUTCOMES, "event_payload_json")
LANDED_FEEDS = (INTAKE_FILES, VIP_FILES, OUTCOME_FILES)


def parse_lines(lines: DataFrame, feed: LandedFeed) -> DataFrame:
    """Parse a table of raw CSV lines into records, deduplicating repeated files and skipping header and empty lines."""
    data_lines = lines.where(
        (F.col("feed") == feed.name)
        & (F.col("line_no") != 1)
        & (F.col("line_text") != "")
    )
    parsed = data_lines.distinct().select(
        F.from_csv("line_text", feed.record_schema.simpleString(), CSV_OPTIONS).alias(
            "record"
        ),
        F.col("file_name").alias("_source_file"),
        F.col("landed_at").alias("_ingested_at"),
        "line_text",
    )
    records = parsed.select("record.*", "_source_file", "_ingested_at", "line_text")
    return _parse_decimal_fields(records, feed, F.col("line_text")).drop("line_text")


def read_feed_csv(spark: SparkSession, path: str, feed: LandedFeed) -> DataFrame:
    """Read CSV files with headers under ``path``, using each file's modification time as its ingestion time."""
    reader = spark.read.options(**CSV_OPTIONS)
    return _with_source_metadata(
        reader.csv(path, feed.record_schema, header=True, recursiveFileLookup=True),
        feed,
    )


def read_landing_folder(spark: SparkSession, path: str) -> dict[LandedFeed, DataFrame]:
    """Read the records of each feed that has a matching subdirectory under ``path``."""
    entry_names = Folder(spark, path).names()
    feeds = [feed for feed in LANDED_FEEDS if feed.name in entry_names]
    if not feeds:
        raise FileNotFoundError(
            f"{path} has none of the folders {', '.join(feed.name for feed in LANDED_FEEDS)}"
        )
    return {feed: read_feed_csv(spark, f"{path}/{feed.name}", feed) for feed in feeds}


def stream_feed_csv(
    spark: SparkSession,
    path: str,
    feed: LandedFeed,
    files_per_batch: int = 10_000,
    landed_at: Column | None = None,
) -> DataFrame:
    """Streaming version of ``read_feed_csv``. ``landed_at`` can derive the ingestion time from ``_metadata``."""
    reader = spark.readStream.options(
        **CSV_OPTIONS, maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return _with_source_metadata(
        reader.csv(path, feed.record_schema, header=True, recursiveFileLookup=True),
        feed,
        landed_at,
    )


def get_accepted_rows(records: DataFrame, feed: LandedFeed) -> DataFrame:
    """Return valid records as uncleaned Bronze rows. Rows with missing keys are kept for the quality gate to flag."""
    valid_records = records.where(F.isnull(REJECTED_LINE))
    return valid_records.withColumn(feed.payload, F.lit(None).cast("string")).select(
        feed.table.columns
    )


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their source file and landing time."""
    return records.where(F.isnotnull(REJECTED_LINE)).select(
        F.col("_source_file").alias("file_name"),
        F.col("_ingested_at").alias("landed_at"),
        F.col(REJECTED_LINE).alias("line_text"),
    )


def _with_source_metadata(
    records: DataFrame, feed: LandedFeed, landed_at: Column | None = None
) -> DataFrame:
    ingested_at = (
        F.col("_metadata.file_modification_time") if landed_at is None else landed_at
    )
    metadata_cols = [
        F.col("_metadata.file_path").alias("_source_file"),
        ingested_at.alias("_ingested_at"),
    ]
    # The CSV reader keeps the raw text only for corrupt records, so rebuild other lines from their parsed fields.
    write_options = CSV_OPTIONS | dict.fromkeys(
        ["ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"], "false"
    )
    line_text = F.to_csv(
        F.struct(*records.drop(REJECTED_LINE).columns),
        write_options | {"timeZone": "UTC"},
    )
    return _parse_decimal_fields(records.select("*", *metadata_cols), feed, line_text)


def _parse_decimal_fields(
    records: DataFrame, feed: LandedFeed, line_text: Column
) -> DataFrame:
    """Cast decimal fields to double, recording ``line_text`` as the rejected line if any value is malformed."""
    for name in feed.decimal_fields:
        parsed_value = F.when(
            ~F.col(name).rlike(_JAVA_NUMBER_PATTERN), F.col(name).try_cast("double")
        )
        rejected_line = F.coalesce(
            REJECTED_LINE, F.when(F.isnotnull(name) & parsed_value.isNull(), line_text)
        )
        records = records.withColumns(
            {name: parsed_value, REJECTED_LINE: rejected_line}
        )
    return records
