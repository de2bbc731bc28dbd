"""Read-only data quality reports that list constraint violations so they can be fixed at the source."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators.constraints import Field, key_problems, list_problems
from tallyward.operators.joins import find_missing_parents
from tallyward.operators.sets import union_with_source, union_tables
from tallyward.plans.loading.validation import UPLOAD_FIELDS, UPLOAD_SEQ
from tallyward.schemas import (
    BANK_TABLES,
    CREDIT_TABLES,
    TIMESTAMP_NTZ,
    TRANSACTIONS,
    USERS,
)
from tallyward.sources.tables import read_table

# (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("txn_uploads", "user_id", USERS),
    (TRANSACTIONS, "user_id", USERS),
    ("previous_application", "customer_id", "application_train"),
    ("bureau", "customer_id", "application_train"),
    ("installments_payments", "customer_id", "application_train"),
    ("installments_payments", "prev_id", "previous_application"),
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate primary keys in the user and transaction uploads."""

    def find_violations(name: str) -> DataFrame:
        return key_problems(
            read_table(spark, data_dir, name), UPLOAD_FIELDS[name][0].name, UPLOAD_SEQ
        )

    return union_with_source({name: find_violations(name) for name in UPLOAD_FIELDS})


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required values and invalid ages, amounts and occupations in the uploads."""
    return _find_upload_violations(spark, data_dir, Field.rule_problem)


def check_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uploaded values that do not fit their column's type, length or precision."""
    return _find_upload_violations(spark, data_dir, Field.type_problem)


def _find_upload_violations(
    spark: SparkSession, data_dir: str, check: Callable[[Field], Column]
) -> DataFrame:
    def find_violations(name: str) -> DataFrame:
        return list_problems(
            read_table(spark, data_dir, name), UPLOAD_SEQ, UPLOAD_FIELDS[name], check
        )

    return union_with_source({name: find_violations(name) for name in UPLOAD_FIELDS})


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys that reference missing users, applicants or loans, with the orphan row count for each."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("txn_uploads", *BANK_TABLES, *CREDIT_TABLES)
    }
    return union_tables(
        find_missing_parents(tables[child], tables[parent], column).select(
            F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("missing_key"),
            "orphan_rows",
        )
        for child, column, parent in FOREIGN_KEYS
    )


def verify_load(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (*BANK_TABLES, *CREDIT_TABLES),
) -> DataFrame:
    """Report the row count of each bank and credit table, and the time range of the transactions."""

    def summarize_table(name: str) -> DataFrame:
        time_col = (
            F.col("txn_timestamp")
            if name == TRANSACTIONS
            else F.lit(None).cast(TIMESTAMP_NTZ)
        )
        metrics = (
            F.count("*").alias("row_count"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )
        return read_table(spark, data_dir, name).agg(*metrics)

    return union_with_source({name: summarize_table(name) for name in tables})
