"""Parse and analyse activity logs of unordered ``key=value`` fields. Malformed lines are kept and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.numbers import total
from tallyward.functions.parsing import extract_field, to_number, to_timestamp
from tallyward.operators.components import connected_components
from tallyward.operators.skew import repartition_if_small, lookup_join
from tallyward.schemas import DECIMAL_AMOUNT, DECIMAL_AMOUNT_SUM
from tallyward.sources.tables import read_table
from tallyward.staging import stage

LOG_FIELDS = ("user", "action", "timestamp", "ip", "amount", "item")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed row. An invalid timestamp or amount sets ``has_error``; a missing one does not."""
    raw_fields = lines.select(
        "log_id",
        *[
            extract_field(F.col("log_line"), key).alias(f"{key}_text")
            for key in LOG_FIELDS
        ],
    )
    timestamp_text = F.col("timestamp_text")
    amount_text = F.col("amount_text")
    typed_fields = raw_fields.withColumns(
        {
            "event_time": to_timestamp(timestamp_text, allow_date=True),
            "amount": to_number(amount_text, DECIMAL_AMOUNT),
        }
    )
    is_invalid_timestamp = timestamp_text.isNotNull() & F.col("event_time").isNull()
    is_invalid_amount = amount_text.isNotNull() & F.col("amount").isNull()
    return typed_fields.select(
        "log_id",
        F.col("user_text").alias("user_name"),
        F.col("action_text").alias("action"),
        "event_time",
        F.col("ip_text").alias("ip"),
        "amount",
        F.col("item_text").alias("item"),
        F.col("action_text").eqNullSafe("purchase").alias("is_purchase"),
        (is_invalid_timestamp | is_invalid_amount).alias("has_error"),
    )


def revenue() -> Column:
    """Return the revenue of a parsed line: the amount for a purchase with a valid amount, otherwise null."""
    return F.when(F.col("is_purchase"), F.col("amount"))


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw logs and parse them into a typed table."""
    return parse_log_lines(
        repartition_if_small(read_table(spark, data_dir, "shop_logs"))
    )


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of unique users, revenue, top user by revenue, most common action and error count.

    Ties are broken in ascending lexicographic order. Grouping sets aggregate by user and by action in one pass,
    so each line is parsed only once.
    """
    user, action = F.col("user_name"), F.col("action")
    aggregates = (
        parse_logs(spark, data_dir)
        .groupingSets([[user], [action]], user, action)
        .agg(
            (F.grouping(user) == 1).alias("by_action"),
            F.count("*").alias("lines"),
            F.sum(revenue()).alias("revenue"),
            F.count_if("has_error").alias("errors"),
        )
    )

    def get_top_key(key: Column, metric: str) -> Column:
        is_candidate = key.isNotNull() & F.col(metric).isNotNull()
        return F.min_by(key, F.when(is_candidate, F.struct(-F.col(metric), key)))

    return aggregates.agg(
        F.count(user).alias("unique_users"),
        total(F.when(F.col("by_action"), F.col("revenue")))
        .cast(DECIMAL_AMOUNT_SUM)
        .alias("total_revenue"),
        get_top_key(user, "revenue").alias("top_user"),
        get_top_key(action, "lines").alias("most_common_action"),
        total(F.when(F.col("by_action"), F.col("errors"))).alias("error_count"),
    )


def linked_log_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components by shared IP address, using the minimum user name as the group ID.

    Linking each user only to the minimum user name per IP gives the same components as linking every pair,
    so a high-traffic gateway adds just one edge per user.
    """
    user_ips = parse_logs(spark, data_dir).select("user_name", "ip").distinct()
    user_ips = stage(user_ips, "addresses").filter(F.col("user_name").isNotNull())
    min_user_per_ip = (
        user_ips.filter(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.min("user_name").alias("b"))
    )
    edges = lookup_join(user_ips, min_user_per_ip, "ip", row_id="user_name").select(
        F.col("user_name").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("vertex", "user_name")
    groups = components.groupBy("component").agg(
        F.min("user_name").alias("group_id"), F.count("*").alias("group_size")
    )
    user_groups = lookup_join(components, groups, "component", row_id="user_name")
    return (
        user_ips.select("user_name")
        .distinct()
        .join(user_groups, "user_name", "left")
        .select(
            "user_name",
            F.coalesce("group_id", "user_name").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
