"""Full loads that overwrite entire tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.literals import create_literal_df
from tallyward.functions.numbers import total
from tallyward.operators.constraints import Field
from tallyward.operators.joins import IS_ORPHAN_COL, mark_orphans
from tallyward.operators.sets import union_with_source
from tallyward.operators.statistics import profile
from tallyward.plans.loading.validation import TRANSACTION_FIELDS, USER_FIELDS
from tallyward.schemas import (
    BANK_TABLES,
    CREDIT_TABLES,
    SCHEMAS,
    TEXT,
    TRANSACTIONS,
    USERS,
    struct_of,
)
from tallyward.session import run_concurrently
from tallyward.sources.delimited import read_delimited
from tallyward.sources.tables import read_bank_tables, read_table, store_transactions
from tallyward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def count_violations(
    rows: DataFrame, fields: Sequence[Field], users: DataFrame | None = None
) -> tuple[int, int]:
    """Return the total and invalid counts for already typed ``rows``.

    A row is invalid if it violates a field constraint, has a duplicate key or, given ``users``, has no matching user.
    """
    key = fields[0].name
    is_invalid = F.coalesce(*[field.stored_problem() for field in fields]).isNotNull()
    if users is not None:
        rows = mark_orphans(
            rows, users.select("user_id").distinct(), "user_id", child_id=key
        )
        is_invalid |= F.col(IS_ORPHAN_COL)
    key_counts = rows.groupBy(key).agg(
        F.count("*").alias("copies"), F.count_if(is_invalid).alias("broken")
    )
    violation_count = F.when(F.col("copies") > 1, F.col("copies")).otherwise(
        F.col("broken")
    )
    return tuple(key_counts.agg(total("copies"), total(violation_count)).first())


def rebuild_bank(
    transactions: DataFrame, users: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Recreate both bank tables empty, then load them atomically if neither input has constraint violations."""
    spark = warehouse.spark
    with warehouse.publish() as release:
        for name in BANK_TABLES:
            release.create(name, SCHEMAS[name])
    user_counts, txn_counts = run_concurrently(
        spark,
        partial(count_violations, users, USER_FIELDS),
        partial(count_violations, transactions, TRANSACTION_FIELDS, users),
    )
    if user_counts[1] or txn_counts[1]:
        log.error(
            "%d users and %d transactions violate constraints; nothing loaded",
            user_counts[1],
            txn_counts[1],
        )
    else:
        with warehouse.publish() as release:
            release.replace(USERS, users)
            store_transactions(release, transactions)

    def summarize_load(
        name: str, amount_col: str, input_count: int, violation_count: int
    ) -> DataFrame:
        return release.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(input_count).cast("long").alias("offered"),
            F.lit(violation_count).cast("long").alias("violating"),
            F.count("*").alias("stored"),
            total(amount_col).alias("stored_total"),
        )

    return summarize_load(USERS, "user_income", *user_counts).unionByName(
        summarize_load(TRANSACTIONS, "txn_amount", *txn_counts)
    )


def rebuild_bank_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Drop and recreate the users and transactions tables, load them atomically and return a summary per table."""
    return rebuild_bank(*read_bank_tables(spark, data_dir), Warehouse(spark, target))


def transaction_store_by_day(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish transactions in the layout used by ``lookup_transactions`` and summarize the stored rows by day."""
    with Warehouse(spark, target).publish() as release:
        store_transactions(release, read_table(spark, data_dir, TRANSACTIONS))
    return (
        release.read(TRANSACTIONS)
        .groupBy(F.col("txn_timestamp").cast("date").alias("txn_date"))
        .agg(
            F.count("*").alias("txn_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.sum("txn_amount").alias("total_amount"),
            F.min("txn_timestamp").alias("first_time"),
            F.max("txn_timestamp").alias("last_time"),
        )
    )


def load_credit_files(
    spark: SparkSession,
    data_dir: str,
    *,
    separator: str = ",",
    line_breaks: bool | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the four credit tables from ``<name>.csv`` files or folders, and profile the loaded data.

    A header or type mismatch fails the load and leaves all four tables unchanged.
    """
    with Warehouse(spark, target).publish() as release:

        def load_table(name: str) -> None:
            path = f"{data_dir}/{name}.csv"
            df = read_delimited(
                spark, path, SCHEMAS[name], separator=separator, line_breaks=line_breaks
            )
            release.replace(name, df)
            log.info("Loaded %d rows into %s", release.read(name).count(), name)

        run_concurrently(spark, *[partial(load_table, name) for name in CREDIT_TABLES])
    profiles = union_with_source(
        {name: profile(release.read(name), distinct=True) for name in CREDIT_TABLES}
    )
    return profiles.drop("column_no", "data_type")


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact appended data in the warehouse's tables to speed up reads, and list the active folders.

    Any other table folders belong to earlier releases and can be expired once those releases have no readers.
    """
    with Warehouse(spark, data_dir).publish() as release:
        for name, table in list(release.tables.items()):
            is_fragmented = table.appends or any(
                len(part) > 1 for part in table.parts.values()
            )
            if is_fragmented or table.adopted_bytes is not None:
                release.rewrite(name, release.read(name))
    active_folders = [
        dict(table_name=name, folder=path)
        for name, table in release.tables.items()
        for path in table.folders
    ]
    return create_literal_df(
        spark, active_folders, struct_of(table_name=TEXT, folder=TEXT)
    )
