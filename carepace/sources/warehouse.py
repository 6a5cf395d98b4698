"""Parquet-backed tables with atomic writes, so a failed job never exposes partial data.

Parquet has no ``MERGE``, and overwriting a directory that the query plan reads destroys its data. Each write therefore
goes to a new directory and is committed only once Spark creates the ``_SUCCESS`` marker there::

    gold/fact_campaign_dispatch/write=000001-full-<label>/dispatch_date=2026-10-05/...    full overwrite
    gold/fact_campaign_dispatch/write=000002-append-<label>/dispatch_date=2026-10-12/...  append
    gold/fact_campaign_dispatch/write=000003-days-<label>/dispatch_date=2026-10-12/...    partition overwrite
    state/counted_events/write=000040-since34-<label>/...                                 compaction of writes 34 to 39

The label is an idempotency key: it identifies the work behind a write so that a restarted job can skip it. Each table
supports one writer at a time. Superseded directories remain until the owner's retention policy removes them.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import wraps
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.functions.dates import utc_date
from carepace.session import (
    estimate_input_bytes,
    materialize,
    releasing_steps,
    new_scratch_path,
)
from carepace.sources import catalog
from carepace.sources.catalog import TableSpec
from carepace.sources.feeds import Feeds
from carepace.sources.files import Folder
from carepace.sources.inline import create_inline_table

# Below this input size, partition skew cannot overload a task and write time is dominated by the number of files opened.
SMALL_WRITE_BYTES = 16 * 1024 * 1024

# When a partition is rewritten, files below this size are compacted with the new rows. Larger files are not shuffled.
SMALL_FILE_BYTES = 512 * 1024

# Compact a log once a reader would have to merge this many writes.
MAX_LOG_WRITES = 32

# Maximum number of keys to look up with a broadcast join. Larger lookups use a shuffle join.
MAX_PROBED_KEYS = 50_000

# Maximum number of replaced rows to delete with a broadcast anti join. Larger deletes use a shuffle join.
MAX_STRUCK_KEYS = 500_000

_FULL = "full"
_APPEND = "append"
_DAYS = "days"
_SINCE = "since"
_BUCKET, _BUCKET_BITS = "key_bucket", 20
_PARTITION_MANIFEST = "_DAYS"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _TableWrite(NamedTuple):
    number: int
    kind: str
    label: str

    @classmethod
    def parse(cls, folder: str) -> _TableWrite:
        number, kind, label = folder.removeprefix("write=").split("-", 2)
        return cls(int(number), kind, unquote(label))

    @property
    def folder(self) -> str:
        return f"write={self.number:06d}-{self.kind}-{quote(self.label, safe='')}"

    @property
    def first(self) -> int:
        """The sequence number of the earliest write that this one covers."""
        if self.kind.startswith(_SINCE):
            return int(self.kind.removeprefix(_SINCE))
        return 1 if self.kind == _FULL else self.number


class Table:
    """A warehouse table. Before the first write, reads return the ``initial`` rows or an empty DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._initial = initial
        self._finished: set[_TableWrite] = set()
        self._listing = threading.Lock()
        self._scanned_folders: list[str] = []
        self._scanned: DataFrame | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self.version() > 0

    def version(self) -> int:
        """Return the table version, which increases with every commit and is 0 before the first."""
        return next((write.number for write in self._writes()), 0)

    def last_label(self) -> str | None:
        """Return the label of the latest committed write."""
        return next((write.label for write in self._writes()), None)

    def has(self, label: str | None) -> bool:
        """Return whether any committed write has this label."""
        return label is not None and any(self._writes(label))

    def is_at(self, label: str) -> bool:
        """Return whether the latest committed write has this label."""
        return self.last_label() == label

    def read(self) -> DataFrame:
        """Read a snapshot of the table as of its latest commit. Later writes do not affect the result."""
        if folders := self._live_folders():
            return self._scan(folders).select(self.spec.columns)
        if self._initial is None:
            return create_inline_table(self.spark, [], self.spec.schema)
        return self._initial.to(self.spec.schema)

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows whose ``keyed_by`` value occurs in ``rows``.

        For a small batch the table is not shuffled, and predicate pushdown skips row groups with no matching bucket.
        """
        key = self.spec.keyed_by
        folders = self._live_folders()
        keys_df = rows.select(key).distinct()
        if not folders:
            return self.read().join(keys_df, key, "left_semi")
        lookup_keys = (
            keys_df.withColumn(_BUCKET, _hash_bucket(key))
            .limit(MAX_PROBED_KEYS + 1)
            .toArrow()
        )
        if lookup_keys.num_rows > MAX_PROBED_KEYS:
            return self.read().join(keys_df, key, "left_semi")
        buckets = ", ".join(map(str, [-1, *lookup_keys[_BUCKET].unique().to_pylist()]))
        candidates = self._scan(folders).where(f"{_BUCKET} IN ({buckets})")
        return candidates.join(
            F.broadcast(self.spark.createDataFrame(lookup_keys)), key, "left_semi"
        ).select(self.spec.columns)

    def read_days_of(self, rows: DataFrame) -> DataFrame:
        """Read the date partitions that ``rows`` fall in, pruning the rest. An unwritten table is not filtered."""
        return self._read_days(self._days_of(rows)) if self.exists() else self.read()

    def read_labelled(self, label: str) -> DataFrame:
        """Read only the rows of the latest write with this label."""
        latest_write, *_ = self._writes(label)
        return self._scan([latest_write.folder]).select(self.spec.columns)

    def read_appended_since(self, label: str | None) -> DataFrame | None:
        """Return rows added since ``derive_stable_label(self)`` was ``label``; ``None`` unless only appends followed."""
        folders: list[str] = []
        for write in self._live_writes():
            if folders and derive_stable_label((self.spec.name, write.label)) == label:
                return self._open(folders).select(self.spec.columns)
            if write.kind != _APPEND:
                break
            folders.append(write.folder)
        return None

    def create(self) -> None:
        """Create the table with its initial rows, if any, unless it already exists."""
        if not self.exists():
            self.replace(self.read())

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        arranged: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, unless the latest write already has ``label``.

        A date-partitioned table also accepts extra, pre-clustered rows as ``arranged``; see ``partition_and_cluster``.
        """
        if label is None or not self.is_at(label):
            self._save(rows, self._next_write(_FULL, label), arranged)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows``, unless a committed write already has ``label``."""
        if not self.exists():
            self.replace(self.read().union(conform_to_schema(rows, self.spec)), label)
        elif not self.has(label):
            self._save(rows, self._next_write(_APPEND, label))

    def append_any(self, rows: DataFrame) -> None:
        """Append ``rows``, skipping the write if the input is empty and the table already exists."""
        if not self.exists() or not (rows := materialize(rows)).isEmpty():
            self.append(rows)

    def append_to_log(
        self,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Append to a log table, first compacting its recent writes if too many have accumulated.

        Given any range of recent writes, ``compact`` may drop or aggregate whatever readers would. An earlier compacted
        range is included once as many writes have followed it, so each row is rewritten O(log n) times.
        """
        if len(live_writes := self._live_writes()) >= MAX_LOG_WRITES:
            self._condense(live_writes, compact)
        self.append(rows, label)

    def rewrite_days(
        self,
        stale_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Apply ``transform`` to the date partitions containing ``stale_rows`` and overwrite them, reading no others.

        ``stale_rows`` must cover every stored row that ``transform`` updates or deletes. New rows may have any date.
        """
        if not self.exists():
            self.replace(transform(self.read()), label)
            return
        days, write = self._start_rewrite(stale_rows, label)
        self._save(transform(self._read_days(days)), write)

    def exchange_rows(
        self,
        stale_rows: DataFrame,
        keep: Callable[[DataFrame], DataFrame],
        new_rows: DataFrame,
        label: str | None = None,
    ) -> None:
        """Like ``rewrite_days``, but filter the partitions with ``keep``, which must not shuffle, and add ``new_rows``.

        Rows retained from a large file are already sorted, so the task that reads them writes them straight back.
        """
        new_rows = conform_to_schema(new_rows, self.spec)
        if not self.exists() or estimate_input_bytes(self.read()) < SMALL_WRITE_BYTES:
            self.rewrite_days(
                stale_rows,
                lambda existing_rows: keep(existing_rows).unionByName(new_rows),
                label,
            )
            return
        days, write = self._start_rewrite(stale_rows, label)
        is_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
        small_file_rows, large_file_rows = (
            keep(self._read_days(days, file_filter))
            for file_filter in (is_small_file, ~is_small_file)
        )
        self._save(small_file_rows.unionByName(new_rows), write, large_file_rows)

    def supersede(
        self,
        stale_rows: DataFrame,
        new_rows: DataFrame,
        keys: list[str],
        label: str | None = None,
    ) -> None:
        """Delete ``stale_rows`` and insert ``new_rows``. ``keys`` must distinguish the stale rows from all others."""
        delete_keys = stale_rows.select(keys)
        if delete_keys.count() <= MAX_STRUCK_KEYS:
            self.exchange_rows(
                stale_rows,
                lambda rows: rows.join(F.broadcast(delete_keys), keys, "left_anti"),
                new_rows,
                label,
            )
        else:
            self.rewrite_days(
                stale_rows,
                lambda rows: rows.join(delete_keys, keys, "left_anti").unionByName(
                    new_rows
                ),
                label,
            )

    def superseded_paths(self) -> list[str]:
        """List the paths of superseded or aborted writes that no new reader will open, for retention cleanup."""
        live_folders = {folder.split("/")[0] for folder in self._live_folders()}
        current_version = self.version()
        older_folders = [
            write.folder for write in self._attempts() if write.number < current_version
        ]
        return [
            f"{self._folder.path}/{folder}"
            for folder in older_folders
            if folder not in live_folders
        ]

    def _condense(
        self, live_writes: list[_TableWrite], compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        recent_writes = live_writes[:2]
        for older_write in live_writes[2:]:
            if (
                older_write.number - older_write.first
                > live_writes[0].number - older_write.number
            ):
                break
            recent_writes.append(older_write)
        if any(write.kind == _DAYS for write in recent_writes):
            self.replace(compact(self.read()))
        else:
            rows = self._scan([write.folder for write in recent_writes]).select(
                self.spec.columns
            )
            self._save(
                compact(rows),
                self._next_write(f"{_SINCE}{recent_writes[-1].first}", None),
            )

    def _days_of(self, rows: DataFrame) -> list[str]:
        return [
            day
            for (day,) in rows.select(_day_partition_value(utc_date(self.spec.day_of)))
            .distinct()
            .collect()
        ]

    def _start_rewrite(
        self, stale_rows: DataFrame, label: str | None
    ) -> tuple[list[str], _TableWrite]:
        days = self._days_of(stale_rows)
        write = self._next_write(_DAYS, label)
        self._folder.create_text(
            f"{write.folder}/{_PARTITION_MANIFEST}", "\n".join(days)
        )
        return days, write

    def _read_days(
        self, days: list[str], file_filter: Column | bool = True
    ) -> DataFrame:
        predicate = (
            _day_partition_value(F.col(self.spec.day_column)).isin(days) & file_filter
        )
        return (
            self._scan(self._live_folders()).where(predicate).select(self.spec.columns)
        )

    def _attempts(self) -> list[_TableWrite]:
        return sorted(
            _TableWrite.parse(name)
            for name in self._folder.names()
            if name.startswith("write=")
        )

    def _is_finished(self, write: _TableWrite) -> bool:
        if write not in self._finished and self._folder.has(f"{write.folder}/_SUCCESS"):
            self._finished.add(write)
        return write in self._finished

    def _writes(self, label: str | None = None) -> Iterator[_TableWrite]:
        """Lazily iterate over committed writes, newest first, optionally filtered by label."""
        return filter(
            self._is_finished,
            (w for w in reversed(self._attempts()) if label in (None, w.label)),
        )

    def _live_writes(self) -> list[_TableWrite]:
        """Return the committed writes that have not been superseded, newest first."""
        live_writes: list[_TableWrite] = []
        for write in reversed(self._attempts()):
            if (
                not live_writes or write.number < live_writes[-1].first
            ) and self._is_finished(write):
                live_writes.append(write)
        return live_writes

    def _next_write(self, kind: str, label: str | None) -> _TableWrite:
        number = max((write.number for write in self._attempts()), default=0) + 1
        return _TableWrite(number, kind, label or generate_unique_label())

    def _live_folders(self) -> list[str]:
        folders: list[str] = []
        overwritten_days: set[str] = set()
        for write in self._live_writes():
            if overwritten_days:
                partitions = [
                    name for name in self._folder.names(write.folder) if "=" in name
                ]
                folders += [
                    f"{write.folder}/{name}"
                    for name in partitions
                    if name.split("=")[1] not in overwritten_days
                ]
            else:
                folders.append(write.folder)
            if write.kind == _DAYS:
                overwritten_days.update(
                    self._folder.read_text(
                        f"{write.folder}/{_PARTITION_MANIFEST}"
                    ).split()
                )
        return folders

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read the folders, reusing the cached file listing while the requested folders are unchanged."""
        with self._listing:
            if folders != self._scanned_folders:
                self._scanned, self._scanned_folders = self._open(folders), folders
            return self._scanned

    def _open(self, folders: list[str]) -> DataFrame:
        partition_field = (
            {self.spec.day_column: catalog.DATE} if self.spec.day_of else {}
        )
        bucket_field = {_BUCKET: catalog.LONG} if self.spec.keyed_by else {}
        return self.spark.read.load(
            [f"{self._folder.path}/{folder}" for folder in folders],
            format=self.spec.format,
            schema=catalog.schema(
                self.spec.schema, **bucket_field, write=catalog.TEXT, **partition_field
            ),
            basePath=self._folder.path,
        )

    def _save(
        self, rows: DataFrame, write: _TableWrite, arranged: DataFrame | None = None
    ) -> None:
        partition_by = self.spec.day_column or self.spec.split_by
        output_df = partition_and_cluster(rows, self.spec, arranged)
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            f"{self._folder.path}/{write.folder}",
            self.spec.format,
            "append",
            partition_by,
        )


class Warehouse:
    """The tables under one root directory. ``initial`` maps table names to seed rows."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._initial = dict(initial or {})
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(
        cls, spark: SparkSession, initial: Mapping[str, DataFrame] | None = None
    ) -> Warehouse:
        """Create a warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), initial)

    def __getitem__(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{spec.layer}/{spec.name}"
        if path not in self._tables:
            self._tables[path] = Table(
                self.spark, path, spec, self._initial.get(spec.name)
            )
        return self._tables[path]

    def bronze(self) -> list[Table]:
        """Return the Bronze tables in ``Feeds`` field order."""
        return [self[spec] for spec in catalog.BRONZE]

    def feeds(self) -> Feeds:
        """Read the Bronze tables."""
        return Feeds(*(table.read() for table in self.bronze()))


def stored_job(job: Callable) -> Callable:
    """Wrap a job to clean up its intermediate data. It must write all results to its first argument, the warehouse."""

    @wraps(job)
    def wrapper(warehouse: Warehouse, *args, **kwargs):
        with releasing_steps(warehouse.spark):
            return job(warehouse, *args, **kwargs)

    return wrapper


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast columns to match the table schema. Extra columns are dropped; a missing column is an error."""
    return rows.select(spec.columns).to(spec.schema)


def partition_and_cluster(
    rows: DataFrame, spec: TableSpec, arranged: DataFrame | None = None
) -> DataFrame:
    """Conform rows to the table schema, partition them by date and sort them by the clustering columns.

    Rebalancing lets Spark split a skewed date into many files and coalesce small partitions. A keyed table is sorted
    by the key's hash bucket instead, so that each row group covers few buckets. Extra rows read directly from
    partition files with the same layout may be passed as ``arranged`` and are not shuffled.
    """
    rows = conform_to_schema(rows, spec)
    if spec.keyed_by:
        bucketed_df = rows.withColumn(_BUCKET, _hash_bucket(spec.keyed_by))
        return bucketed_df.hint("rebalance", _BUCKET).sortWithinPartitions(
            _BUCKET, spec.keyed_by
        )
    if not spec.day_of:
        return rows
    dated_df = rows.withColumn(spec.day_column, utc_date(spec.day_of))
    if estimate_input_bytes(rows) < SMALL_WRITE_BYTES:
        partitioned_df = dated_df.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, spec.day_column
        )
    else:
        partitioned_df = dated_df.hint("rebalance", spec.day_column)
    if arranged is not None:
        partitioned_df = (
            conform_to_schema(arranged, spec)
            .withColumn(spec.day_column, utc_date(spec.day_of))
            .union(partitioned_df)
        )
    return partitioned_df.sortWithinPartitions(spec.day_column, *spec.cluster_by)


def _hash_bucket(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _BUCKET_BITS)


def _day_partition_value(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit(_NULL_PARTITION))


def generate_unique_label() -> str:
    """Generate a random, unique write label."""
    return uuid.uuid4().hex[:16]


def derive_stable_label(*inputs: object) -> str:
    """Hash the given parameters and table states into a label that is stable while they are unchanged."""

    def get_fingerprint(item: object) -> object:
        if not isinstance(item, Table):
            return item
        return (item.spec.name, item.last_label() or generate_unique_label())

    return hashlib.sha256(
        repr([get_fingerprint(item) for item in inputs]).encode()
    ).hexdigest()[:16]
