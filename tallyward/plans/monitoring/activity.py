"""User activity estimates based on sketches whose size is independent of the number of users."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.schemas import TRANSACTIONS
from tallyward.sources.tables import read_table
from tallyward.sources.warehouse import Warehouse

DAILY_SKETCHES = "daily_user_sketches"
# 2**14 registers: a standard error of 0.8% in at most 16 kB per day.
HLL_LG_CONFIG_K = 14
SKETCH_MERGE_TASKS = 1_024


def build_daily_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the exact transaction count and a HyperLogLog sketch of user IDs for each day."""
    grouped_by_date = transactions.groupBy(
        F.col("txn_timestamp").cast("date").alias("txn_date")
    )
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K)
    return grouped_by_date.agg(
        F.count("*").alias("txn_count"), user_sketch.alias("users")
    )


def estimate_active_users(sketches: DataFrame, start_date: date, end_date: date) -> int:
    """Estimate the distinct user count over an inclusive date range from stored daily sketches."""
    merged_df = sketches.filter(F.col("txn_date").between(start_date, end_date)).agg(
        F.hll_union_agg("users").alias("users")
    )
    return merged_df.select(F.hll_sketch_estimate("users")).first()[0]


def approx_active_users(
    spark: SparkSession, data_dir: str, *, days: int = 30, target: str | None = None
) -> DataFrame:
    """Publish daily user sketches and estimate active users per day and over a trailing window of ``days`` days."""
    with Warehouse(spark, target).publish() as release:
        release.replace(
            DAILY_SKETCHES,
            build_daily_sketches(read_table(spark, data_dir, TRANSACTIONS)),
        )
    is_current_day = F.col("age") == 0
    return (
        release.read(DAILY_SKETCHES)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("txn_date", F.col("age")).alias("txn_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("txn_count"))).alias("txn_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("users"))).alias(
                "users_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias(f"users_{days}d"),
        )
        .filter(F.col("txn_count").isNotNull())
    )


def approx_busiest_users(
    spark: SparkSession, data_dir: str, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find users with at least ``share`` of all transactions in a single pass, using a frequent-items sketch.

    Estimated counts are off by less than ``error`` times the total row count, regardless of row order. Users
    with a share below ``share - error`` are never returned.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and smaller than the share")
    # Tracking m items bounds each count's error at 3.5 / m of the row count, here less than half the allowed error.
    top_k = math.ceil(1 / (share - error))
    max_items_tracked = math.ceil(8 / error)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("user_id"), F.lit(max_items_tracked)
    )
    # Merge the per-partition sketches in two stages so that no single task receives all of them.
    partial_sketches_df = (
        read_table(spark, data_dir, TRANSACTIONS)
        .select(
            "user_id", (F.spark_partition_id() % SKETCH_MERGE_TASKS).alias("merger")
        )
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("size"))
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_users = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(min(top_k, max_items_tracked))
    )
    # Spark fails when combining zero sketches. Grouping by a constant lets tasks with no input skip the merge.
    summary_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        top_users.alias("busiest"), F.sum("size").alias("total_count")
    )
    user_counts_df = summary_df.select(
        F.inline("busiest").alias("user_id", "estimated_count"), "total_count"
    )
    return user_counts_df.filter(
        F.col("estimated_count") >= (share - error / 2) * F.col("total_count")
    )
