"""SparkSession configuration and job submission helpers."""

import math
import sys
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Compile identical generated code once and keep it JIT-optimized across stages and sessions.
CODEGEN_CACHE_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

DEFAULT_SETTINGS = {
    **CODEGEN_CACHE_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "citelake",
    master: str | None = None,
    settings: Mapping[str, Any] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, Any]) -> SparkSession:
    """Return a new session with the settings of ``spark`` plus ``overrides``, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-wide settings can't be modified per session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in overrides.items():
        new_session.conf.set(key, value)
    return new_session


def with_settings(df: DataFrame, overrides: Mapping[str, Any]) -> DataFrame:
    """Return ``df`` bound to a new session with ``overrides`` applied. See :func:`clone_session`."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    new_session = clone_session(spark, {**CODEGEN_CACHE_SETTINGS, **overrides})
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def task_count(
    spark: SparkSession, num_rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return a task count that caps rows per task and uses all cores when the task overhead is justified."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // min_rows_per_task
    )
    return max(2, parallelism, math.ceil(num_rows / max_rows_per_task))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Returns the results in input order. If an action fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
