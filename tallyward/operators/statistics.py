"""Column profiling and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import finite, total
from tallyward.operators.percentiles import SortedValues

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile(rows: DataFrame, *, distinct: bool = False) -> DataFrame:
    """Return one row per column with its position, type, row count, non-null count and optional distinct count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("non_null_count"),
            *([F.count_distinct(name).alias("distinct_count")] if distinct else []),
        )
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    return aggregate_to_rows(rows, column_stats)


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: count, mean, sample stddev, min, max and exact quartiles of its finite values."""
    finite_df = rows.select([finite(F.col(name)).alias(name) for name in columns])
    quartiles = SortedValues(finite_df, columns).percentiles(list(QUARTILES.values()))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("std_value"),
            F.min(name).alias("min_value"),
            *[
                F.lit(value).cast("double").alias(label)
                for label, value in zip(QUARTILES, quartiles[name])
            ],
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    return aggregate_to_rows(finite_df, column_stats)


def compute_number_stats(rows: DataFrame, column: Column) -> DataFrame:
    """Summarise an integer column in one row: counts by sign, sums by parity, max and min."""
    column = column.cast("long")
    is_even = column % 2 == 0
    return rows.agg(
        F.count_if(column > 0).alias("positive_count"),
        F.count_if(column < 0).alias("negative_count"),
        F.count_if(column == 0).alias("zero_count"),
        total(F.when(is_even, column)).alias("even_sum"),
        total(F.when(~is_even, column)).alias("odd_sum"),
        F.max(column).alias("max_value"),
        F.min(column).alias("min_value"),
    )


def aggregate_to_rows(rows: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Run one global aggregation and return a row per struct of aggregates, even if the input is empty."""
    return rows.agg(F.array(*agg_structs).alias("_entries")).select(
        F.inline("_entries")
    )
