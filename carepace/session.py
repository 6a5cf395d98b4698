"""Spark session configuration, the shared scratch directory, and helpers for running Spark actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Spark's default INT96 timestamps are slower to write and read, and have no row group statistics.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Performance and housekeeping settings only; none of them affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Materialized paths to clean up for each active ``releasing_steps`` block, outermost first.
_step_folders: ContextVar[tuple[list[str], ...]] = ContextVar(
    "step_folders", default=()
)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Runs in local mode if ``local_cores`` is set; otherwise uses the master the application was submitted with.
    """
    conf = dict(RECOMMENDED_SETTINGS)
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Parquet has its own checksums, and Hadoop's .crc files would double the number of local files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        }
    return (
        SparkSession.builder.appName("carepace")
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder that goes away on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="carepace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{get_shared_folder(spark)}/carepace-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``rows`` to the shared directory and read it back, so it is computed once and survives executor loss.

    Uses Parquet rather than ``checkpoint()`` because it supports pruning and gives accurate sizes for join planning.
    The files are deleted when the innermost ``releasing_steps`` block exits, or its parent block if ``keep`` is set.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    if scopes := _step_folders.get()[: -1 if keep else None]:
        scopes[-1].append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, even after an error, delete only the directories that ``materialize`` registered with this block."""
    scratch_paths: list[str] = []
    token = _step_folders.set((*_step_folders.get(), scratch_paths))
    try:
        yield
    finally:
        _step_folders.reset(token)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_paths):
            path.getFileSystem(hadoop_conf).delete(path, True)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for actions run inside the block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from plan statistics, without running a job.

    Returns a very large value if Spark cannot determine the size of an input.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them, and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
