"""Spark session setup and utilities for shared scratch space, checkpoints and concurrent actions."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from siteledger.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state is retained indefinitely, so store it on disk rather than on the executor heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Options for large tables of strings and sequential numbers, which the Parquet v2 writer delta-encodes.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_LOCAL_TEMP_PATH_PATTERN = re.compile("file:/+(tmp|var/tmp|dev/shm)(/|$)")
_LOCAL_MASTER_PATTERN = re.compile(r"local|spark://(localhost|127\.0\.0\.1):")

# Local property holding the name of a thread's `scratch_scope`. Threads started by `run_concurrently` inherit it.
_SCRATCH_SCOPE_KEY = "siteledger.scratchScope"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("siteledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str | int]) -> None:
    """Apply the `settings` that are not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which all executors can access.

    Only a single-machine session may use a node-local temp directory or omit the setting.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") not in (
        current_dir or ""
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        context.setCheckpointDir(
            configured_dir or _get_temporary_folder(context.master)
        )
    # Spark returns a fully qualified path, so a bare path on a local default file system now has a `file:` scheme.
    folder = context.getCheckpointDir()
    if _LOCAL_TEMP_PATH_PATTERN.match(folder) and not _LOCAL_MASTER_PATTERN.match(
        context.master
    ):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is {configured_dir or folder}, which each machine has for itself."
        )
    return folder


def _get_temporary_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    folder = tempfile.mkdtemp(prefix="siteledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories and materialized DataFrames of a block or decorated job on exit or failure.

    Anything needed afterwards must be written elsewhere. Scopes can be nested; each deletes only what it created.
    """
    spark = SparkSession.active()
    scope_name = f"scope-{uuid.uuid4().hex}"
    context = spark.sparkContext
    outer_scope = context.getLocalProperty(_SCRATCH_SCOPE_KEY)
    context.setLocalProperty(_SCRATCH_SCOPE_KEY, scope_name)
    try:
        yield
    finally:
        context.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)
        if checkpoint_dir := context.getCheckpointDir():
            files.remove_temp_dir(spark, f"{checkpoint_dir}/{scope_name}")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, cleaned up by the innermost `scratch_scope` if there is one."""
    scope = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    return "/".join(
        filter(None, [get_shared_folder(spark), scope, f"{label}-{uuid.uuid4().hex}"])
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and store it in the shared directory, where it survives executor loss."""
    # Spark only deletes a checkpoint after garbage collection, so inside a scope write a table the scope can delete.
    if frame.sparkSession.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY):
        return materialize_sized(frame)
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_concurrently(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    get_shared_folder(frames[0].sparkSession)
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def materialize_sized(frame: DataFrame, **options: str) -> DataFrame:
    """Materialize `frame` as Parquet, giving Spark accurate size statistics for broadcast decisions."""
    folder = new_scratch_folder(frame.sparkSession, "lookup")
    frame.write.options(**options).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the shuffle partition count, for compute-heavy stages on small data that must not be coalesced."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
