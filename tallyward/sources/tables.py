"""Helpers for resolving and reading a job's input tables by name.

A data directory either contains ``<name>.parquet`` files or directories, or is a warehouse published by another job.
"""

from __future__ import annotations

import hashlib
import re
from datetime import datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.times import MICROSECOND, timestamp_literal, to_naive_utc
from tallyward.operators.skew import estimate_size_bytes
from tallyward.schemas import SCHEMAS, TRANSACTIONS, USERS
from tallyward.sources.columns import require_columns
from tallyward.sources.warehouse import Release, StoredTable, Warehouse


def locate_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Resolve a table's location and schema. For plain Parquet tables, raise if any file lacks a declared column."""
    return _open_table(spark, data_dir, name)[0]


def _open_table(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[StoredTable, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    published = warehouse.current().tables.get(name)
    table = published or _plain_table(warehouse, name)
    df = table.read(spark)
    if not published:
        require_columns(spark, name, df.inputFiles())
    return table, df


def get_table_fingerprint(df: DataFrame) -> str:
    """Hash a stored table's file paths and total size for change detection."""
    return hashlib.sha256(
        repr((sorted(df.inputFiles()), estimate_size_bytes(df))).encode()
    ).hexdigest()


def list_tables(spark: SparkSession, data_dir: str) -> dict[str, StoredTable]:
    """Return the tables in ``data_dir``: plain Parquet tables with a declared schema, plus any published tables."""
    warehouse = Warehouse(spark, data_dir)
    plain_tables = {
        name: _plain_table(warehouse, name)
        for name in SCHEMAS
        if warehouse.folder.has(f"{name}.parquet")
    }
    return plain_tables | warehouse.current().tables


def _plain_table(warehouse: Warehouse, name: str) -> StoredTable:
    return StoredTable(
        SCHEMAS[name].jsonValue(), warehouse.folder.path_of(f"{name}.parquet")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full table, selecting only its declared columns."""
    return _open_table(spark, data_dir, name)[1].select(SCHEMAS[name].names)


def preview_table(
    spark: SparkSession, data_dir: str, name: str, num_rows: int
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows.

    ``limit`` alone would read that many rows from every file, so only a large enough subset of files is opened.
    """
    table = locate_table(spark, data_dir, name)
    df = table.read(spark).select(SCHEMAS[name].names)
    files = sorted(map(unquote, df.inputFiles()))
    num_files = 1
    while num_files < len(files):
        preview = spark.read.schema(SCHEMAS[name]).parquet(*files[:num_files])
        if preview.count() >= num_rows:
            return preview.limit(num_rows)
        num_files *= 4
    return df.limit(num_rows)


def read_bank_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the bank tables and return ``(transactions, users)``."""
    return read_table(spark, data_dir, TRANSACTIONS), read_table(spark, data_dir, USERS)


def run_sql(
    spark: SparkSession, data_dir: str, sql: str, **parameters: Any
) -> DataFrame:
    """Run SQL with the tables in ``data_dir`` as temp views, binding ``parameters`` to ``:name`` placeholders."""
    tokens = set(re.findall(r"\w+", sql.lower()))
    for name in list_tables(spark, data_dir):
        # Opening a table triggers a file listing, so skip tables the query does not reference.
        if name.lower() in tokens:
            _open_table(spark, data_dir, name)[1].createOrReplaceTempView(name)
    return spark.sql(sql, parameters or None)


def store_transactions(
    release: Release, transactions: DataFrame, name: str = TRANSACTIONS
) -> None:
    """Publish transactions partitioned by day and sorted by user, so lookups can prune on both."""
    release.replace_by_day(
        name, transactions, "txn_timestamp", ["user_id", "txn_timestamp", "txn_id"]
    )


def lookup_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime,
    end: datetime,
    user_id: str | None = None,
) -> DataFrame:
    """Return transactions from ``start`` (inclusive) to ``end`` (exclusive), optionally filtered by ``user_id``."""
    table = locate_table(spark, data_dir, TRANSACTIONS)
    min_ts = to_naive_utc(start)
    max_ts = to_naive_utc(end) - MICROSECOND
    days = [
        day
        for day in table.parts
        if min_ts.date().isoformat() <= day <= max_ts.date().isoformat()
    ]
    df = table.read(spark, days).filter(
        F.col("txn_timestamp").between(
            timestamp_literal(min_ts), timestamp_literal(max_ts)
        )
    )
    return df if user_id is None else df.filter(F.col("user_id") == user_id)
