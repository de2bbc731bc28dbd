"""Intermediate tables, staged in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_tables: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_staging_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory used for staging. Only a local session falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{_local_temp_dir()}"


@cache
def _local_temp_dir() -> str:
    """Create a per-process temp directory that is removed on exit."""
    temp_dir = tempfile.mkdtemp(prefix="tallyward-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the staging directory, grouped by application for later cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_staging_dir(spark)}/tallyward/{app_id}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to staging and read it back, which truncates lineage and gives accurate size statistics."""
    spark = df.sparkSession
    path = new_staging_path(spark, prefix)
    if (staged_paths := _temporary_tables.get()) is not None:
        staged_paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``stage`` created inside the block. Write all results before then.

    Nothing else in the staging directory is touched. If a table cannot be deleted, a warning is logged.
    """
    staged_paths: list[str] = []
    token = _temporary_tables.set(staged_paths)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for path in staged_paths:
            try:
                hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(
                    spark._jsparkSession.sessionState().newHadoopConf()
                ).delete(hadoop_path, True)
            except Py4JError as error:
                log.warning("Could not remove %s: %s", path, error)
