"""Exploratory analysis of the credit history tables: previews, summary statistics and customer overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.sets import SET_OPERATIONS, compare_sets, compute_set_sizes
from tallyward.operators.statistics import compute_number_stats
from tallyward.plans.credit.features import CUSTOMER_KEY, days_late
from tallyward.sources.tables import preview_table, read_table


def installments_preview(
    spark: SparkSession, data_dir: str, *, rows: int = 100_000
) -> DataFrame:
    """Return up to ``rows`` arbitrary instalments, to preview a table that is too large to collect."""
    return preview_table(spark, data_dir, "installments_payments", rows)


def delay_number_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise instalment payment delays in days: counts by sign, sums by parity, max and min."""
    return compute_number_stats(
        read_table(spark, data_dir, "installments_payments"), days_late()
    )


def compare_customer_sets(
    spark: SparkSession, data_dir: str, *, comparisons: Sequence[str] = SET_OPERATIONS
) -> DataFrame:
    """Apply each set operation to the customer IDs in ``previous_application`` and ``bureau``."""
    return compare_sets(
        *_read_customer_history_tables(spark, data_dir), CUSTOMER_KEY, comparisons
    )


def customer_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between customers with previous applications (``a``) and with bureau records (``b``)."""
    return compute_set_sizes(
        *_read_customer_history_tables(spark, data_dir), CUSTOMER_KEY
    )


def _read_customer_history_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "previous_application"), read_table(
        spark, data_dir, "bureau"
    )
