"""Table unions, row reconciliation and set operations on a column. Each comparison uses a single group-by."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import total

SET_OPERATIONS = ("intersection", "union", "difference", "symmetric_difference")


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Like ``union_tables``, but prepend a column with each row's source table name."""
    return union_tables(
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def compare_sets(
    a: DataFrame, b: DataFrame, column: str, operations: Sequence[str] = SET_OPERATIONS
) -> DataFrame:
    """Return one row per set operation (``set_name``) and non-null value in its result. Difference is ``a - b``."""
    predicates = _membership_predicates()
    set_name = F.explode(
        F.array(*[F.when(predicates[name], name) for name in operations])
    ).alias("set_name")
    return (
        _compute_membership(a, b, column)
        .select(set_name, column)
        .filter(F.col("set_name").isNotNull())
    )


def compute_set_sizes(a: DataFrame, b: DataFrame, column: str) -> DataFrame:
    """Return a single row with the exact cardinality of both sets and of each set operation's result."""
    sizes = [
        F.count_if(predicate).alias(f"{name}_size")
        for name, predicate in _membership_predicates().items()
    ]
    return _compute_membership(a, b, column).agg(*sizes)


def reconcile(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return a single row counting the rows in both tables, only in ``a`` and only in ``b``, including duplicates.

    Doubles are compared to nine significant digits, since their trailing digits depend on summation order.
    """

    def normalize_column(name: str, data_type: str) -> Column:
        return (
            F.format_string("%.8e", name).alias(name)
            if data_type == "double"
            else F.col(name)
        )

    grouped = _union_with_side_flag(
        a, b, [normalize_column(*column) for column in a.dtypes]
    ).groupBy(a.columns)
    counts_df = grouped.agg(
        F.count_if("_is_a").alias("_in_a"), F.count_if(~F.col("_is_a")).alias("_in_b")
    )
    shared = total(F.least("_in_a", "_in_b"))
    return counts_df.agg(shared, total("_in_a") - shared, total("_in_b") - shared).toDF(
        "shared", "only_a", "only_b"
    )


def _union_with_side_flag(
    a: DataFrame, b: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    return union_tables(
        df.select(*columns, F.lit(is_a).alias("_is_a"))
        for df, is_a in ((a, True), (b, False))
    )


def _compute_membership(a: DataFrame, b: DataFrame, column: str) -> DataFrame:
    grouped = (
        _union_with_side_flag(a, b, [column])
        .filter(F.col(column).isNotNull())
        .groupBy(column)
    )
    return grouped.agg(
        F.bool_or("_is_a").alias("_in_a"), F.bool_or(~F.col("_is_a")).alias("_in_b")
    )


def _membership_predicates() -> dict[str, Column]:
    a, b = F.col("_in_a"), F.col("_in_b")
    return dict(
        a=a,
        b=b,
        intersection=a & b,
        union=a | b,
        difference=a & ~b,
        symmetric_difference=a != b,
    )
