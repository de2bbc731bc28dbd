"""Tune windows and thresholds and identify redundant rules without raising alerts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.numbers import Number, exact_literal, percent, total
from tallyward.operators.percentiles import SortedValues
from tallyward.operators.statistics import aggregate_to_rows
from tallyward.plans.monitoring.rules import (
    Rule,
    rolling_volume,
    standard_rules,
    trailing_volume,
)
from tallyward.plans.monitoring.screening import (
    evaluate,
    is_flagged,
    join_profiles_with_windows,
)
from tallyward.schemas import DECIMAL_AMOUNT_SUM
from tallyward.session import cached
from tallyward.sources.tables import read_bank_tables
from tallyward.staging import stage

CENT = Decimal("0.01")


def rule_dry_run(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Count the transactions each rule would process and flag, without publishing anything."""
    rules = rules or standard_rules()
    metrics = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("processed"),
            F.count_if(is_flagged(rule)).alias("flagged"),
        )
        for rule in rules
    ]
    return aggregate_to_rows(
        evaluate(*read_bank_tables(spark, data_dir), rules), metrics
    )


def threshold_window_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[int] = (7, 14, 30, 60),
    thresholds: Sequence[int] = (5_000, 10_000, 20_000, 50_000),
) -> DataFrame:
    """Count rolling-volume alerts for every combination of window (in days) and threshold in a single pass."""
    volume_windows = {f"volume_{days}": trailing_volume(days) for days in windows}
    param_grid = {
        f"trial_{i}": params
        for i, params in enumerate(
            product(sorted(set(windows)), sorted(set(thresholds)))
        )
    }
    counts = [
        F.count_if(F.col(f"volume_{days}") >= exact_literal(threshold)).alias(name)
        for name, (days, threshold) in param_grid.items()
    ]
    features = join_profiles_with_windows(
        *read_bank_tables(spark, data_dir), volume_windows
    )
    user_counts = features.groupBy("user_id").agg(
        F.count("*").alias("processed"), *counts
    )
    metrics = [
        F.struct(
            F.lit(days).alias("window_days"),
            F.lit(threshold).alias("threshold"),
            total("processed").alias("processed"),
            total(name).alias("flagged"),
            F.count_if(F.col(name) > 0).alias("flagged_users"),
        )
        for name, (days, threshold) in param_grid.items()
    ]
    return aggregate_to_rows(user_counts, metrics)


def calibrate_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    budgets_pct: Sequence[int] = (1, 5, 10),
    days: int = 30,
) -> DataFrame:
    """For each alert budget, find the lowest rolling-volume threshold flagging at most that percentage of active users.

    A user is flagged when their peak volume reaches the threshold, so the result is one cent above the peak of
    the highest-ranked user outside the budget.
    """
    if not all(0 <= budget < 100 for budget in budgets_pct):
        raise ValueError("a budget is a percentage from 0 to 99")
    features = join_profiles_with_windows(
        *read_bank_tables(spark, data_dir), {"volume": trailing_volume(days)}
    )
    volumes = stage(features.select("user_id", "volume"), "volumes")
    with cached(
        volumes.groupBy("user_id").agg(F.max("volume").alias("peak")).select("peak")
    ) as user_peaks:
        sorted_peaks = SortedValues(user_peaks, ["peak"])
        active_user_count = sorted_peaks.count("peak")
        allowed_users = {
            budget: active_user_count * budget // 100 for budget in budgets_pct
        }
        cutoff_ranks = {
            budget: ("peak", active_user_count - 1 - user_count)
            for budget, user_count in allowed_users.items()
        }
        cutoff_peaks = sorted_peaks.at(
            cutoff_ranks.values() if active_user_count else []
        )
    thresholds = {
        budget: F.lit(cutoff_peaks.get(rank, 0) + CENT).cast(DECIMAL_AMOUNT_SUM)
        for budget, rank in cutoff_ranks.items()
    }
    counts = [
        F.count_if(F.col("volume") >= threshold).alias(f"over_{budget}")
        for budget, threshold in thresholds.items()
    ]
    metrics = [
        F.struct(
            F.lit(budget).alias("budget_pct"),
            F.lit(allowed_users[budget]).cast("long").alias("allowed_users"),
            threshold.alias("threshold"),
            F.count_if(F.col(f"over_{budget}") > 0).alias("flagged_users"),
            total(f"over_{budget}").alias("flagged_transactions"),
        )
        for budget, threshold in thresholds.items()
    ]
    return aggregate_to_rows(volumes.groupBy("user_id").agg(*counts), metrics).filter(
        F.lit(active_user_count > 0)
    )


def rule_overlap(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Count the transactions and users flagged by both rules in each pair. A self-pair gives the rule's totals."""
    rules = rules or standard_rules()
    rule_flags = evaluate(*read_bank_tables(spark, data_dir), rules).select(
        "user_id", *[is_flagged(rule).alias(f"by_{rule.name}") for rule in rules]
    )
    rule_names = sorted(rule.name for rule in rules)
    pair_columns = {
        pair: f"both_{i}"
        for i, pair in enumerate(combinations_with_replacement(rule_names, 2))
    }
    user_counts = rule_flags.groupBy("user_id").agg(
        *[
            F.count_if(F.col(f"by_{a}") & F.col(f"by_{b}")).alias(column)
            for (a, b), column in pair_columns.items()
        ]
    )
    overlaps = [
        F.struct(
            F.lit(a).alias("rule_a"),
            F.lit(b).alias("rule_b"),
            total(column).alias("shared_transactions"),
            F.count_if(F.least(pair_columns[a, a], pair_columns[b, b]) > 0).alias(
                "shared_users"
            ),
        )
        for (a, b), column in pair_columns.items()
    ]
    return aggregate_to_rows(user_counts, overlaps)


def alert_rate_by_segment(
    spark: SparkSession, data_dir: str, *, days: int = 30, threshold: Number = 10_000
) -> DataFrame:
    """Compute the rolling-volume alert rate by occupation and transaction type."""
    rule = rolling_volume(days, threshold)
    segment_columns = ["occupation", "transaction_type"]
    user_metrics = (
        evaluate(*read_bank_tables(spark, data_dir), [rule])
        .groupBy(*segment_columns, "user_id")
        .agg(
            F.count("*").alias("processed"),
            F.count_if(is_flagged(rule)).alias("flagged"),
            F.sum(F.when(is_flagged(rule), F.col("txn_amount"))).alias("amount"),
        )
    )
    segment_metrics = user_metrics.groupBy(*segment_columns).agg(
        F.sum("processed").alias("processed"),
        F.sum("flagged").alias("flagged"),
        F.count_if(F.col("flagged") > 0).alias("flagged_users"),
        total("amount").cast(DECIMAL_AMOUNT_SUM).alias("flagged_amount"),
    )
    return segment_metrics.withColumn(
        "alert_rate_pct", percent(F.col("flagged"), F.col("processed"))
    )
