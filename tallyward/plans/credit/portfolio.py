"""Standard reports on the loan portfolio.

Reports that accept ``via_sql`` also have a query in the ``sql`` folder, for analysts who work in a SQL editor.
Both implementations return the same rows.
"""

from __future__ import annotations

from decimal import Decimal
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyward.functions.numbers import floor_div, percent, divide_and_round, total
from tallyward.operators.ordering import (
    number_rows,
    with_running_totals,
    top_k,
    top_n_per_group,
)
from tallyward.operators.percentiles import filter_above_percentile
from tallyward.operators.sets import union_with_source, reconcile
from tallyward.plans.credit.features import (
    CUSTOMER_KEY,
    INSTABILITY_WEIGHTS,
    aggregate_application_history,
    has_defaulted,
    aggregate_payment_history,
    read_instability_scores,
    with_history_features,
)
from tallyward.sources.tables import read_table, run_sql

GENDER = "code_gender"


def _run_named_query(
    spark: SparkSession, data_dir: str, query_name: str, **parameters: Any
) -> DataFrame:
    sql = resources.files(__package__).joinpath("sql", f"{query_name}.sql").read_text()
    return run_sql(spark, data_dir, sql, **parameters)


def _read_repeat_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    history = aggregate_application_history(
        read_table(spark, data_dir, "previous_application")
    )
    return with_history_features(
        read_table(spark, data_dir, "application_train"), history
    ).filter(F.col("previous_count") > 0)


def find_late_payers(
    applicants: DataFrame, installments: DataFrame, days: int, clip_early: bool = False
) -> DataFrame:
    """Return applicants whose average payment delay is strictly greater than ``days``."""
    features = with_history_features(
        applicants, aggregate_payment_history(installments, clip_early)
    )
    return features.filter(F.col("delay_sum") > F.col("paid_count") * days)


def default_rate_by_segment(
    spark: SparkSession, data_dir: str, *, via_sql: bool = False
) -> DataFrame:
    """Rank gender and income type segments by descending default rate, with applicant count and average credit."""
    if via_sql:
        return _run_named_query(spark, data_dir, "default_rate_by_segment")
    segment_cols = [GENDER, "name_income_type"]
    applicant_count = F.count("*")
    segments = (
        read_table(spark, data_dir, "application_train")
        .groupBy(*segment_cols)
        .agg(
            applicant_count.alias("applicants"),
            divide_and_round(
                F.count_if(has_defaulted()) * 100, applicant_count, DecimalType(5, 2)
            ).alias("default_rate_pct"),
            divide_and_round(
                F.sum("credit_amount"), F.count("credit_amount"), DecimalType(14)
            ).alias("avg_credit"),
        )
    )
    ranked = number_rows(
        segments,
        [F.desc("default_rate_pct"), *map(F.asc_nulls_last, segment_cols)],
        "rank_no",
    )
    return ranked.withColumn("rank_no", F.col("rank_no").cast("int"))


def approval_rate_by_gender(
    spark: SparkSession, data_dir: str, *, via_sql: bool = False
) -> DataFrame:
    """Return the repeat applicant count and the approval rate of their previous applications, by gender."""
    if via_sql:
        return _run_named_query(spark, data_dir, "approval_rate_by_gender")
    return (
        _read_repeat_applicants(spark, data_dir)
        .groupBy(GENDER)
        .agg(
            F.count("*").alias("customers"),
            F.sum("previous_count").alias("applications"),
            F.sum("approved_count").alias("approved"),
        )
        .withColumn(
            "approval_rate_pct", percent(F.col("approved"), F.col("applications"))
        )
    )


def top_previous_credit(
    spark: SparkSession, data_dir: str, *, n: int = 5, via_sql: bool = False
) -> DataFrame:
    """Return the top ``n`` customers per gender by total credit across previous applications."""
    if via_sql:
        return _run_named_query(spark, data_dir, "top_previous_credit", n=n)
    totals = _read_repeat_applicants(spark, data_dir).withColumnRenamed(
        "previous_credit", "total_credit"
    )
    ranked = top_n_per_group(
        totals, [GENDER], [F.desc("total_credit"), CUSTOMER_KEY], n
    )
    return ranked.select(GENDER, "rank_no", CUSTOMER_KEY, "total_credit")


def high_risk_late_payers(
    spark: SparkSession,
    data_dir: str,
    *,
    percentile: float = 0.75,
    days: int = 30,
    clip_early: bool = False,
    via_sql: bool = False,
) -> DataFrame:
    """Return the default rate and mean delay by gender for late payers with credit above the exact percentile.

    The percentile is computed over all applicants, and customers are weighted equally in the mean.
    """
    if via_sql:
        parameters = dict(
            percentile=Decimal(str(percentile)), days=days, clip_early=clip_early
        )
        return _run_named_query(spark, data_dir, "high_risk_late_payers", **parameters)
    high_credit_applicants = filter_above_percentile(
        read_table(spark, data_dir, "application_train"), "credit_amount", percentile
    )
    return (
        find_late_payers(
            high_credit_applicants,
            read_table(spark, data_dir, "installments_payments"),
            days,
            clip_early,
        )
        .groupBy(GENDER)
        .agg(
            F.count("*").alias("customers"),
            percent(F.count_if(has_defaulted()), F.count("*")).alias(
                "default_rate_pct"
            ),
            F.avg("avg_payment_delay").alias("avg_days_late"),
        )
    )


def most_unstable_defaulters(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    clip_early: bool = False,
    via_sql: bool = False,
) -> DataFrame:
    """Return the top ``k`` defaulters by instability score."""
    if via_sql:
        return _run_named_query(
            spark, data_dir, "most_unstable_defaulters", k=k, clip_early=clip_early
        )
    defaulters = read_instability_scores(spark, data_dir, clip_early).filter(
        has_defaulted()
    )
    ranked = top_k(
        defaulters, [F.desc("score_whole"), F.desc("score_fraction"), CUSTOMER_KEY], k
    )
    return ranked.select(
        "rank_no", CUSTOMER_KEY, *INSTABILITY_WEIGHTS, "instability_score"
    )


def credit_sql_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the DataFrame and SQL results of each report, counting shared rows and rows unique to each."""
    reports = (
        default_rate_by_segment,
        approval_rate_by_gender,
        top_previous_credit,
        high_risk_late_payers,
        most_unstable_defaulters,
    )
    comparisons = {
        report.__name__: reconcile(
            report(spark, data_dir), report(spark, data_dir, via_sql=True)
        )
        for report in reports
    }
    return union_with_source(comparisons, "question").toDF(
        "question", "shared_rows", "dataframe_only_rows", "sql_only_rows"
    )


def default_rate_by_score_band(
    spark: SparkSession, data_dir: str, *, band_width: int = 10
) -> DataFrame:
    """Evaluate the instability score by each band's default rate and the share of defaulters at or above it."""
    bands = (
        read_instability_scores(spark, data_dir)
        .groupBy(
            (floor_div(F.col("score_whole"), band_width) * band_width).alias(
                "band_start"
            )
        )
        .agg(
            F.count("*").alias("applicants"),
            F.count_if(has_defaulted()).alias("defaulters"),
        )
    )
    cumulative = with_running_totals(
        bands, [F.desc("band_start")], {"caught": F.col("defaulters")}
    )
    return cumulative.select(
        *bands.columns,
        percent(F.col("defaulters"), F.col("applicants")).alias("default_rate_pct"),
        percent(F.col("caught"), cumulative.agg(total("defaulters")).scalar()).alias(
            "captured_pct"
        ),
    )
