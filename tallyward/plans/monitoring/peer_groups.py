"""Cluster users by transaction behaviour so that thresholds can be tuned per peer group rather than globally."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.numbers import safe_ratio
from tallyward.plans.monitoring.rules import is_transaction_type
from tallyward.schemas import TRANSACTIONS
from tallyward.sources.tables import read_table
from tallyward.staging import stage

# Training stops once no centroid moves further than this, in standard deviations.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 100


def assign_peer_groups(transactions: DataFrame, groups: int, seed: int) -> DataFrame:
    """Return per-user stats and k-means clusters on standardised log count, log mean amount and withdrawal share."""
    user_stats = transactions.groupBy("user_id").agg(
        F.count("*").alias("txn_count"),
        safe_ratio(F.sum("txn_amount"), F.count("*")).alias("mean_amount"),
        safe_ratio(F.count_if(is_transaction_type("withdrawal")), F.count("*")).alias(
            "withdrawal_share"
        ),
    )
    user_stats = stage(user_stats, "habits")
    features = [
        F.log("txn_count"),
        F.log1p(F.abs("mean_amount")),
        F.col("withdrawal_share"),
    ]
    # Give constant features a null standard deviation; floating-point error could otherwise leave a tiny nonzero one.
    moment_exprs = [
        F.array(F.avg(col), F.when(F.min(col) < F.max(col), F.stddev_pop(col)))
        for col in features
    ]
    moments = user_stats.agg(*moment_exprs).first()
    if not any(stddev for _, stddev in moments):
        return user_stats.withColumn("peer_group", F.lit(0))
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, moments)
    ]
    features_df = user_stats.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(
        k=groups,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="peer_group",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def user_peer_groups(
    spark: SparkSession, data_dir: str, *, groups: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each active user to a peer group based on transaction frequency, amount and type."""
    return assign_peer_groups(read_table(spark, data_dir, TRANSACTIONS), groups, seed)
