"""Materialize intermediate results on shared storage so that they survive executor loss.

All data is written under ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from citelake import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_run_folders: dict[str, str] = {}
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    with _lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _create_local_folder(sc.master))
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage, retained until the enclosing scope or the application ends."""
    root = checkpoint_folder(spark)
    with _lock:
        if root not in _run_folders:
            run_folder = files.join(root, f"citelake-{uuid.uuid4().hex}")
            files.make_temp_folder(spark, run_folder)
            _run_folders[root] = run_folder
    return files.join(
        _scope.get() or _run_folders[root], f"{purpose}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that long-running jobs don't exhaust storage."""
    with files.temporary_folder(spark, new_folder(spark, "scope")) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes, instead of waiting for garbage collection.

    Blocks may be nested or overlap across threads. The original setting is restored when the last one exits.
    """
    with _lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(
                _SHUFFLE_CLEANUP_KEY, _previous_cleanup_settings[spark].pop()
            )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` with a reliable checkpoint, truncating the lineage."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


class StagedTable:
    """A DataFrame materialized once as Parquet.

    Unlike a checkpoint, it supports column pruning, is readable from any session, and gives the planner
    accurate size statistics, so it is broadcast only if it really is small. ``totals`` holds the named
    aggregates, which are observed during the write without an extra scan. Setting ``compact`` uses
    zstd compression, at the cost of a slightly slower write.
    """

    def __init__(
        self,
        rows: DataFrame,
        purpose: str,
        /,
        *,
        compact: bool = False,
        **aggregates: Column,
    ):
        self.path = new_folder(rows.sparkSession, purpose)
        self.schema = rows.schema
        observation = Observation()
        if aggregates:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        rows.write.parquet(self.path, compression="zstd" if compact else None)
        self.totals = observation.get if aggregates else {}

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


def stage(rows: DataFrame, purpose: str, compact: bool = False) -> DataFrame:
    """Materialize ``rows`` as a :class:`StagedTable` for reuse without recomputation."""
    return StagedTable(rows, purpose, compact=compact).read(rows.sparkSession)


def stage_result(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate data it staged."""
    outer_context = copy_context()
    with scope(spark):
        return outer_context.run(stage, compute(), purpose)


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="citelake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
