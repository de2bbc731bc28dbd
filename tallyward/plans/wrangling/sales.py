"""Summaries of the shop's orders, customers, clerks and inventory."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyward.functions.numbers import (
    Number,
    exact_literal,
    divide_and_round,
    safe_ratio,
    total,
)
from tallyward.operators.joins import left_join_children
from tallyward.operators.ordering import number_rows
from tallyward.operators.skew import lookup_join
from tallyward.operators.statistics import describe
from tallyward.schemas import DECIMAL_AMOUNT_SUM
from tallyward.session import run_concurrently
from tallyward.sources.tables import read_table

log = logging.getLogger(__name__)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by region and category. Sales per unit is total sales divided by total quantity."""
    return (
        read_table(spark, data_dir, "shop_orders")
        .groupBy("sales_region", "category")
        .agg(
            total("amount").alias("total_sales"),
            F.avg("quantity").alias("avg_quantity"),
            F.count("*").alias("transaction_count"),
            total("quantity").alias("total_quantity"),
        )
        .withColumn(
            "sales_per_unit", safe_ratio(F.col("total_sales"), F.col("total_quantity"))
        )
    )


def _is_high_value(threshold: Number) -> Column:
    return F.coalesce(F.col("amount") > exact_literal(threshold), F.lit(False))


def customer_order_merge(
    spark: SparkSession, data_dir: str, *, threshold: Number = 200
) -> DataFrame:
    """Left join customers to their orders and flag orders above ``threshold``."""
    customers = read_table(spark, data_dir, "shop_customers").withColumnRenamed(
        "row_id", "customer_row_id"
    )
    orders = read_table(spark, data_dir, "shop_orders").withColumnRenamed(
        "row_id", "order_row_id"
    )
    joined = left_join_children(
        customers,
        orders,
        "customer_id",
        parent_id="customer_row_id",
        child_id="order_row_id",
    )
    return joined.select(
        "customer_row_id",
        "order_row_id",
        "customer_id",
        "full_name",
        "city",
        "amount",
        "order_month",
        _is_high_value(threshold).alias("high_value"),
    )


def city_order_summary(
    spark: SparkSession, data_dir: str, *, threshold: Number = 200
) -> DataFrame:
    """Sum order amounts and count orders above ``threshold`` for each raw city value.

    Orders are pre-aggregated by customer to avoid building the full customer-order join.
    """
    customer_totals = (
        read_table(spark, data_dir, "shop_orders")
        .groupBy("customer_id")
        .agg(
            F.sum("amount").alias("amount"),
            F.count_if(_is_high_value(threshold)).alias("high_value"),
        )
    )
    return (
        lookup_join(
            read_table(spark, data_dir, "shop_customers"),
            customer_totals,
            "customer_id",
            "left",
            row_id="row_id",
        )
        .groupBy("city")
        .agg(
            total("amount").cast(DECIMAL_AMOUNT_SUM).alias("total_amount"),
            total("high_value").alias("high_value_count"),
        )
    )


def _compute_clerk_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = read_table(spark, data_dir, "shop_orders").filter(
        F.col("clerk").isNotNull() & F.col("score").isNotNull()
    )
    avg_score = divide_and_round(
        F.sum("score"), F.count("*"), DecimalType(11, 1), half_even=True
    )
    return rated.groupBy("clerk").agg(
        F.count("*").alias("score_count"), avg_score.alias("avg_score")
    )


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each clerk's scores to one decimal place and flag the top clerk, breaking ties by name ascending."""
    averages = _compute_clerk_averages(spark, data_dir)
    top_clerk = averages.orderBy(F.desc("avg_score"), "clerk").limit(1).select("clerk")
    return averages.withColumn("is_top", F.col("clerk") == top_clerk.scalar())


def clerks_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clerks by average score, concatenating their names into a ``|``-separated string.

    Each string must fit in a single row; ``average_scores`` returns the same data with one row per clerk.
    """
    clerk_names = F.array_join(F.sort_array(F.collect_list("clerk")), "|")
    grouped = _compute_clerk_averages(spark, data_dir).groupBy("avg_score")
    return grouped.agg(F.count("*").alias("clerk_count"), clerk_names.alias("clerks"))


def _read_products_above_stock(
    spark: SparkSession, data_dir: str, stock_above: int
) -> DataFrame:
    price = F.nanvl("p_retailprice", F.lit(None).cast("double"))
    stock = F.col("p_size")
    return (
        read_table(spark, data_dir, "part")
        .filter(stock > stock_above)
        .select(
            "p_partkey",
            F.col("p_name").alias("product"),
            F.col("p_type").alias("category"),
            price.alias("price"),
            stock.alias("stock"),
            (price * stock).alias("total_value"),
        )
    )


def inventory_statistics(
    spark: SparkSession, data_dir: str, *, stock_above: int = 20
) -> DataFrame:
    """Compute price, stock and total value statistics for products whose stock exceeds ``stock_above``."""
    return describe(
        _read_products_above_stock(spark, data_dir, stock_above),
        ["price", "stock", "total_value"],
    )


def inventory_value(
    spark: SparkSession, data_dir: str, *, stock_above: int = 20
) -> DataFrame:
    """Rank products whose stock exceeds ``stock_above`` by total value descending, and log their statistics."""

    def log_statistics() -> None:
        for row in inventory_statistics(
            spark, data_dir, stock_above=stock_above
        ).collect():
            log.info("%s", row.asDict())

    products = _read_products_above_stock(spark, data_dir, stock_above)
    ranked, _ = run_concurrently(
        spark,
        partial(number_rows, products, [F.desc("total_value"), "p_partkey"]),
        log_statistics,
    )
    return ranked
