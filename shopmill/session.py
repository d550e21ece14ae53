"""Session configuration, scratch space on shared storage, and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shopmill.sources import files

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONCURRENT_ACTIONS = 8

# For disposable local sessions, such as tests. Disables Spark's streaming checkpoint
# safeguards, which spawn several processes per file on a local file system.
FAST_LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_conf_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session set to UTC. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shopmill")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the call site of each column expression slows down every micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may omit the checkpoint directory; it falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/shopmill-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


class ScratchTables:
    """Track a multi-step job's intermediate tables so each can be deleted after its last use.

    Exiting the ``with`` block releases every table except those passed to ``keep``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and clean up the shuffle files used to compute them."""
        folder = create_scratch_folder(self._spark)
        with _shuffle_file_cleanup(self._spark):
            table = _write_and_read(rows, folder)
        self._folders[table] = folder
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a stored table until the application exits."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the files backing tables returned by ``store``."""
        for table in tables:
            files.remove_temporary_folder(self._spark, self._folders.pop(table))


def shuffle_partitions(spark: SparkSession) -> int:
    with _conf_lock:
        return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a plain scan."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def with_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize a join input whose size is likely overestimated, unless already broadcastable.

    Adaptive query execution also finds the actual size, but only after the large side's shuffle starts.
    """
    return rows if is_broadcastable(rows) else materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block, holding the config lock throughout."""
    with _conf_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the user has configured it.

    Unlike ``scoped_settings``, this does not block other threads while the body runs.
    """
    with _conf_lock:
        was_unset = spark.conf.get(SHUFFLE_FILE_CLEANUP, None) is None
        if was_unset:
            spark.conf.set(SHUFFLE_FILE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_FILE_CLEANUP)


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a clone of the session with ``settings`` applied permanently."""
    with _conf_lock:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def resolve_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return ``defaults``, overridden by any values set on the session."""
    with _conf_lock:
        return {
            key: spark.conf.get(key, None) or value for key, value in defaults.items()
        }


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
