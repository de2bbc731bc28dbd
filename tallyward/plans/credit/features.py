"""Per-applicant features aggregated from previous applications, bureau records and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.numbers import floor_div, coalesce_zero, safe_ratio
from tallyward.operators.joins import ChildAggregates, join_child_aggregates
from tallyward.schemas import CREDIT_TABLES
from tallyward.sources.tables import read_table
from tallyward.sources.warehouse import Warehouse

CUSTOMER_KEY = "customer_id"
CUSTOMER_FEATURES_TABLE = "credit_customer_features"
RECENT_DAYS = 730

# Manually chosen weights for the instability score.
INSTABILITY_WEIGHTS = {
    "active_last_2y": 2,
    "total_prolongations": 5,
    "avg_payment_delay": 3,
}

_ZERO_FILL_COLUMNS = (
    "previous_count",
    "approved_count",
    "previous_credit",
    "active_last_2y",
    "total_prolongations",
)


def has_defaulted() -> Column:
    """Return whether an applicant defaulted. Unknown outcomes are null and so are not counted."""
    return F.col("target") == 1


def days_late() -> Column:
    """Return an instalment's payment delay in days: negative if paid early, null if unpaid."""
    return F.col("paid_day").cast("long") - F.col("due_day")


def aggregate_application_history(previous_applications: DataFrame) -> ChildAggregates:
    """Define aggregates for a customer's previous applications: total, approved and refused counts, and credit sum."""
    return previous_applications, {
        "previous_count": F.count("*"),
        "approved_count": F.count_if(F.col("status") == "Approved"),
        "refused_count": F.count_if(F.col("status") == "Refused"),
        "previous_credit": F.sum("credit_amount"),
    }


def aggregate_bureau_history(bureau: DataFrame) -> ChildAggregates:
    """Define aggregates for credits with other lenders: active counts (all and recent) and total prolongations."""
    return bureau, {
        "active_count": F.count_if("is_active"),
        "active_last_2y": F.count_if(
            F.col("is_active") & (F.col("opened_day") >= -RECENT_DAYS)
        ),
        "total_prolongations": F.sum("prolongations"),
    }


def aggregate_payment_history(
    installments: DataFrame, clip_early: bool = False
) -> ChildAggregates:
    """Define aggregates for the mean delay and its exact sum and count. ``clip_early`` clips negative delays to 0."""
    delay = (
        F.when(days_late() < 0, 0).otherwise(days_late()) if clip_early else days_late()
    )
    return installments, {
        "delay_sum": F.sum(delay),
        "paid_count": F.count(delay),
        "avg_payment_delay": safe_ratio(F.sum(delay), F.count(delay)),
    }


def with_history_features(
    applicants: DataFrame, *history_aggregates: ChildAggregates
) -> DataFrame:
    """Add the given history aggregates to every applicant. Spark prunes any that are unused downstream."""
    joined_df = join_child_aggregates(applicants, CUSTOMER_KEY, history_aggregates)
    return joined_df.withColumns(
        {
            name: coalesce_zero(name)
            for name in _ZERO_FILL_COLUMNS
            if name in joined_df.columns
        }
    )


def with_instability_score(
    applicants: DataFrame,
    bureau: DataFrame,
    installments: DataFrame,
    clip_early: bool = False,
) -> DataFrame:
    """Add the instability score and its three input features to every applicant, filling missing features with 0.

    The score is also split into its floor, ``score_whole``, and remainder, ``score_fraction``. Both are derived from
    integers, so band boundaries are exact and equal scores tie regardless of their inputs.
    """
    features_df = with_history_features(
        applicants,
        aggregate_bureau_history(bureau),
        aggregate_payment_history(installments, clip_early),
    )
    denominator = F.greatest("paid_count", F.lit(1))
    delay_points = coalesce_zero("delay_sum") * INSTABILITY_WEIGHTS["avg_payment_delay"]
    bureau_points = sum(
        F.col(name) * INSTABILITY_WEIGHTS[name]
        for name in ("active_last_2y", "total_prolongations")
    )
    scored_df = features_df.withColumns(
        {
            "avg_payment_delay": coalesce_zero("avg_payment_delay"),
            "score_whole": bureau_points + floor_div(delay_points, denominator),
            "score_fraction": F.pmod(delay_points, denominator) / denominator,
        }
    )
    return scored_df.withColumn(
        "instability_score", F.col("score_whole") + F.col("score_fraction")
    )


def read_instability_scores(
    spark: SparkSession, data_dir: str, clip_early: bool = False
) -> DataFrame:
    """Read the input tables from ``data_dir`` and apply ``with_instability_score``."""
    table_names = ("application_train", "bureau", "installments_payments")
    return with_instability_score(
        *[read_table(spark, data_dir, name) for name in table_names], clip_early
    )


def read_applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all applicants from ``data_dir`` and add their application, bureau and payment history features."""
    applicants, previous_applications, bureau, installments = (
        read_table(spark, data_dir, name) for name in CREDIT_TABLES
    )
    return with_history_features(
        applicants,
        aggregate_application_history(previous_applications),
        aggregate_bureau_history(bureau),
        aggregate_payment_history(installments),
    )


def credit_customer_features(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish one row per applicant with application, bureau and payment features, for analysts and models."""
    features_df = read_applicant_features(spark, data_dir).select(
        CUSTOMER_KEY,
        "target",
        "credit_amount",
        *_ZERO_FILL_COLUMNS,
        "avg_payment_delay",
    )
    with Warehouse(spark, target).publish() as release:
        release.replace(CUSTOMER_FEATURES_TABLE, features_df)
    return release.read(CUSTOMER_FEATURES_TABLE)
