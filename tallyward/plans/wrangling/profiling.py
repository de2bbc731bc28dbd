"""Exploratory queries and data profiling, used before cleaning or modelling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.literals import create_literal_df
from tallyward.operators.sets import union_with_source, union_tables
from tallyward.operators.statistics import describe, profile
from tallyward.schemas import TEXT, struct_of
from tallyward.session import run_concurrently
from tallyward.sources.tables import list_tables, read_table, run_sql

PROFILED_TABLES = ("shop_customers", "shop_orders", "bank_users", "bank_transactions")
DESCRIBED_COLUMNS = (
    "bank_transactions.txn_amount",
    "application_train.credit_amount",
    "application_train.income_amount",
    "application_train.age_years",
    "application_train.external_score",
)


def query_tables(
    spark: SparkSession, data_dir: str, *, sql: str | None = None
) -> DataFrame:
    """Run SQL against a data directory or warehouse, or list its tables and columns if ``sql`` is omitted."""
    if sql is not None:
        return run_sql(spark, data_dir, sql)
    tables = sorted(list_tables(spark, data_dir).items())
    records = [
        dict(table_name=name, columns=", ".join(table.schema.names))
        for name, table in tables
    ]
    return create_literal_df(spark, records, struct_of(table_name=TEXT, columns=TEXT))


def profile_columns(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Return each column's data type and non-null count, scanning each table once."""
    return union_with_source(
        {name: profile(read_table(spark, data_dir, name)) for name in tables}
    )


def describe_numeric(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = DESCRIBED_COLUMNS
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each ``table.column``."""
    columns_by_table = defaultdict(list)
    for table, column in (name.split(".") for name in columns):
        columns_by_table[table].append(column)
    steps = [
        partial(describe, read_table(spark, data_dir, table), names)
        for table, names in columns_by_table.items()
    ]
    return union_tables(run_concurrently(spark, *steps))
