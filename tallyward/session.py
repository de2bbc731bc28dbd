"""Helpers for creating a Spark session and sharing it across the steps of a job."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A shared class loader and a larger codegen cache let micro-batches and later jobs reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Target number of rows per task. A row counts once for each sort it passes through.
ROWS_PER_TASK_SETTING = "spark.tallyward.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_500_000

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def get_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Job results do not depend on its time zone or ANSI mode."""
    builder = SparkSession.builder.appName("tallyward").config(
        map={**SESSION_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _min_task_count(spark: SparkSession, row_count: int) -> int:
    return math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )


def _round_up_to_core_multiple(spark: SparkSession, num_tasks: int) -> int:
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(num_tasks / num_cores) * num_cores


def get_required_tasks(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks needed for ``row_count`` rows, or ``None`` if every shuffle already has enough.

    The count is rounded up to a multiple of the core count, with ``task_count`` as a lower bound.
    """
    min_tasks = _min_task_count(spark, row_count)
    if min_tasks <= min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return None
    return max(_round_up_to_core_multiple(spark, min_tasks), task_count(spark))


def scaled_parallelism(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Scale scan and shuffle parallelism to ``row_count`` rows for actions inside the ``with`` block.

    A scan task feeding an aggregation holds every group in its split, but Spark sizes splits by compressed bytes.
    """
    num_tasks = get_required_tasks(spark, row_count)
    num_splits = max(
        _round_up_to_core_multiple(spark, _min_task_count(spark, row_count)),
        int(spark.conf.get(_MIN_PARTITIONS_SETTING, "1")),
    )
    overrides = {
        _MIN_PARTITIONS_SETTING: str(num_splits),
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, overrides if num_tasks else {})


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist on exit. Lost cache blocks are recomputed from lineage."""
    # Let AQE coalesce the cached plan; otherwise even near-empty shuffle partitions are kept and each becomes a file.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        # Materialize the cache first so downstream plans get accurate size statistics.
        rows.count()
        yield rows.select("*")
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool, wait for all of them and return their results in input order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
