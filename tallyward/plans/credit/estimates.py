"""Approximate credit percentiles from a single-pass sketch, trading a bounded rank error for fewer scans."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.plans.credit.features import CUSTOMER_KEY
from tallyward.plans.credit.portfolio import find_late_payers
from tallyward.schemas import LARGE_DECIMAL_AMOUNT
from tallyward.sources.tables import read_table


def _rank_error_to_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy for half of ``rank_error``, leaving a margin for merging sketches."""
    return math.ceil(2 / rank_error)


def approx_credit_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    pcts: Sequence[int] = (25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate credit amount percentiles per income type. Each estimate is an observed value from its group."""
    estimates = F.percentile_approx(
        "credit_amount",
        [pct / 100 for pct in pcts],
        _rank_error_to_accuracy(rank_error),
    )
    return (
        read_table(spark, data_dir, "application_train")
        .filter(F.col("credit_amount").isNotNull())
        .groupBy("name_income_type")
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(pcts)).alias("pct"),
            estimates.alias("estimate"),
        )
        .select(
            "name_income_type", "value_count", F.inline(F.arrays_zip("pct", "estimate"))
        )
        .select("name_income_type", "pct", "value_count", "estimate")
    )


def approx_late_payers(
    spark: SparkSession,
    data_dir: str,
    *,
    percentile: float = 0.75,
    days: int = 30,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return late payers whose credit amount exceeds an estimated percentile. Only the cutoff is approximate."""
    applicants = read_table(spark, data_dir, "application_train")
    # As a literal, the estimate is consistent across rows and task retries, and allows predicate pushdown.
    estimate = applicants.agg(
        F.percentile_approx(
            "credit_amount", percentile, _rank_error_to_accuracy(rank_error)
        )
    ).first()[0]
    cutoff = F.lit(estimate).cast(LARGE_DECIMAL_AMOUNT)
    high_credit_df = applicants.filter(F.col("credit_amount") > cutoff)
    return find_late_payers(
        high_credit_df, read_table(spark, data_dir, "installments_payments"), days
    ).select(
        CUSTOMER_KEY,
        "code_gender",
        "target",
        "credit_amount",
        F.col("avg_payment_delay").alias("avg_days_late"),
        cutoff.alias("cutoff"),
    )
