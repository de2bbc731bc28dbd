"""Anomaly detection for transactions that no fixed rule flags.

The baseline is a multivariate Gaussian fitted to the unflagged transactions, and the score is the squared
Mahalanobis distance from it. This detects unusual combinations as well as extreme values, trains by aggregation
alone, and decomposes into per-feature contributions, so every anomaly can be explained.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from datetime import timedelta
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.numbers import coalesce_zero
from tallyward.operators.ordering import number_rows
from tallyward.plans.monitoring.rules import trailing_txn_count, standard_rules
from tallyward.plans.monitoring.screening import evaluate, get_rule_feature, is_flagged
from tallyward.sources.tables import read_bank_tables
from tallyward.sources.warehouse import Warehouse
from tallyward.staging import stage

ANOMALIES = "transaction_anomalies"
OUTPUT_COLUMNS = (
    "txn_id",
    "user_id",
    "txn_amount",
    "transaction_type",
    "txn_timestamp",
)
# Regularization added to each variance so that a near-constant feature cannot dominate the scores.
VARIANCE_FLOOR = 0.05


@dataclass(frozen=True)
class BaselineStatistics:
    """Feature means and precision (inverse covariance) matrix of the baseline model."""

    means: dict[str, float]
    precision: list[list[float]]

    @classmethod
    def fit(cls, features_df: DataFrame) -> BaselineStatistics:
        """Fit the model to the output of ``build_unflagged_features``, imputing nulls with the feature mean."""
        feature_names = [
            name for name in features_df.columns if name not in OUTPUT_COLUMNS
        ]
        means = (
            features_df.agg(
                *[coalesce_zero(F.avg(name)).alias(name) for name in feature_names]
            )
            .first()
            .asDict()
        )
        deviations = [_deviation_from_mean(name, mean) for name, mean in means.items()]
        index_pairs = list(combinations_with_replacement(range(len(feature_names)), 2))
        moments = features_df.agg(
            *[
                coalesce_zero(F.avg(deviations[i] * deviations[j]))
                for i, j in index_pairs
            ]
        ).first()
        covariance = np.zeros((len(feature_names), len(feature_names)))
        for (i, j), moment in zip(index_pairs, moments):
            covariance[i, j] = covariance[j, i] = moment
        return cls(
            means,
            np.linalg.inv(
                covariance + VARIANCE_FLOOR * np.eye(len(feature_names))
            ).tolist(),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each transaction with its ``anomaly_score`` and its top contributing feature as ``main_reason``."""
        centred_df = features_df.withColumns(
            {
                name: _deviation_from_mean(name, mean)
                for name, mean in self.means.items()
            }
        )
        contributions = {
            name: F.col(name)
            * sum(
                weight * F.col(other_name)
                for other_name, weight in zip(self.means, weights)
            )
            for name, weights in zip(self.means, self.precision)
        }
        top_contribution = F.greatest(
            *[
                F.struct(F.col(name).alias("share"), F.lit(name).alias("trait"))
                for name in contributions
            ]
        )
        return centred_df.withColumns(contributions).select(
            *OUTPUT_COLUMNS,
            sum(F.col(name) for name in contributions).alias("anomaly_score"),
            top_contribution["trait"].alias("main_reason"),
        )


def _deviation_from_mean(feature_name: str, mean: float) -> Column:
    return coalesce_zero(F.col(feature_name) - mean)


def _size(amount: Column) -> Column:
    return F.log1p(F.abs(amount.cast("double")))


def build_unflagged_features(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build log-scaled features for the transactions that no standard rule flags."""
    rules_by_name = {rule.name: rule for rule in standard_rules()}
    evaluated_df = evaluate(
        transactions,
        users,
        list(rules_by_name.values()),
        {"txn_count_30d": trailing_txn_count(timedelta(days=30))},
    )
    amount = F.col("txn_amount")
    income = F.col("user_income")
    txn_count_30d = F.col("txn_count_30d")
    avg_prior_amount = F.try_divide(
        (get_rule_feature(rules_by_name["rolling_volume"]) - amount).cast("double"),
        txn_count_30d - 1,
    )
    return evaluated_df.filter(
        ~F.coalesce(is_flagged(*rules_by_name.values()), F.lit(False))
    ).select(
        *OUTPUT_COLUMNS,
        _size(amount).alias("amount"),
        # Clip at zero so only above-average amounts count: a routine purchase after a large transfer is not anomalous.
        F.greatest(_size(amount) - _size(avg_prior_amount), F.lit(0.0)).alias(
            "amount_for_user"
        ),
        F.when(income > 0, _size(amount) - _size(income)).alias("amount_for_income"),
        F.log(txn_count_30d).alias("frequency"),
        F.log(get_rule_feature(rules_by_name["velocity"])).alias("velocity"),
        F.log("user_age").alias("age"),
    )


def transaction_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    *,
    normal_share: float = 0.99,
    target: str | None = None,
) -> DataFrame:
    """Fit the baseline to unflagged transactions, then publish it with those transactions ranked by descending score.

    ``is_unusual`` marks the highest-scoring ``1 - normal_share`` of the transactions, including ties at the cutoff.
    """
    features_df = stage(
        build_unflagged_features(*read_bank_tables(spark, data_dir)), "traits"
    )
    model = BaselineStatistics.fit(features_df)
    ranked_df = number_rows(
        model.score(features_df), [F.desc("anomaly_score"), "txn_id"], "rank_no"
    )
    row_count = features_df.count()
    outliers_df = ranked_df.filter(
        F.col("rank_no") <= row_count - math.floor(normal_share * row_count)
    )
    cutoff = outliers_df.agg(
        F.coalesce(F.min("anomaly_score"), F.lit(math.inf))
    ).first()[0]
    with Warehouse(spark, target).publish() as release:
        release.replace(
            ANOMALIES,
            ranked_df.withColumn("is_unusual", F.col("anomaly_score") >= cutoff),
        )
        release.notes["normal_behaviour"] = asdict(model)
    return release.read(ANOMALIES)
