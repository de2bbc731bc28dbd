"""Ranking and row numbering without sorting a whole table in a single task.

Every ``order`` must be a total ordering: end it with a unique key, or tied rows may be reordered on task retry.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.draws import RowRandomGenerator
from tallyward.functions.literals import array_literal
from tallyward.functions.numbers import coalesce_zero, total
from tallyward.operators.skew import MAX_SPLITS, SPLITS_PER_TASK
from tallyward.schemas import BIGINT
from tallyward.session import task_count
from tallyward.staging import stage

SortOrder = Sequence[Column | str]

_RANGE_COL = "_range"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def top_k(
    rows: DataFrame, order: SortOrder, k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows with their rank prepended. Each task takes a local top k, so only ``k`` are ranked."""
    top_df = rows.orderBy(*order).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def top_n_per_group(
    rows: DataFrame,
    key_cols: Sequence[str],
    order: SortOrder,
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank.

    Spark pushes limits of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` below the shuffle, so a
    large group never lands in a single task. Above that threshold, a salted first pass has the same effect.
    """

    def filter_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        ranked_df = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )
        return ranked_df.filter(F.col(rank_col) <= n)

    spark = rows.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = filter_top_n(
            rows, *key_cols, F.pmod(F.xxhash64(*rows.columns), F.lit(task_count(spark)))
        )
    return filter_top_n(rows, *key_cols)


def add_shuffle_barrier(rows: DataFrame, key: str) -> DataFrame:
    """Shuffle on a unique ``key`` so that range partitioning samples shuffle files instead of recomputing ``rows``."""
    return rows.hint("rebalance", key)


def number_rows(rows: DataFrame, order: SortOrder, name: str = "row_no") -> DataFrame:
    """Prepend a global 1-based row number in ``order``.

    The table is range-partitioned, sorted and staged, so both subsequent reads see the same partitions. Sampling
    the range boundaries scans ``rows`` an extra time, so pass expensive inputs through ``add_shuffle_barrier``.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    staged_df = stage(
        sorted_df.withColumns(
            {_RANGE_COL: F.spark_partition_id(), name: local_row_number}
        ),
        "numbered",
    )
    offsets = _compute_range_offsets(staged_df, {name: F.lit(1)})
    return staged_df.select((offsets[name] + F.col(name)).alias(name), *rows.columns)


def with_running_totals(
    rows: DataFrame, order: SortOrder, counts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total in ``order`` for each integer expression in ``counts``."""
    staged_df = stage(
        rows.repartitionByRange(*order).withColumn(_RANGE_COL, F.spark_partition_id()),
        "running",
    )
    offsets = _compute_range_offsets(staged_df, counts)
    window = (
        Window.partitionBy(_RANGE_COL)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: offsets[name] + coalesce_zero(F.sum(count).over(window))
        for name, count in counts.items()
    }
    return staged_df.withColumns(totals).drop(_RANGE_COL)


def shuffle_rows(
    rows: DataFrame, key: str, seed: int, name: str = "row_no"
) -> DataFrame:
    """Prepend a row number in a pseudorandom order determined only by ``seed`` and the unique ``key``.

    Hashes are uniformly distributed, so their leading bits define evenly sized ranges and no staging is needed.
    """
    row_hash = RowRandomGenerator(seed, key).bits("order")
    range_bits = (
        min(SPLITS_PER_TASK * task_count(rows.sparkSession), MAX_SPLITS) - 1
    ).bit_length()
    ranged_df = rows.withColumn(
        _RANGE_COL,
        (F.shiftright(row_hash, 64 - range_bits) + 2 ** (range_bits - 1)).cast("int"),
    )
    offsets = _compute_range_offsets(ranged_df, {name: F.lit(1)})
    local_row_number = F.row_number().over(
        Window.partitionBy(_RANGE_COL).orderBy(row_hash, key)
    )
    return ranged_df.select(
        (offsets[name] + local_row_number).alias(name), *rows.columns
    )


def _compute_range_offsets(
    ranged_df: DataFrame, counts: Mapping[str, Column]
) -> dict[str, Column]:
    """Build an expression for each count's total over all preceding ranges. Collects one row per range."""
    range_totals_df = ranged_df.groupBy(_RANGE_COL).agg(
        *[total(count).alias(name) for name, count in counts.items()]
    )
    totals = {row[_RANGE_COL]: row for row in range_totals_df.collect()}

    def compute_offsets(name: str) -> list[int]:
        sizes = (
            totals[range_id][name] if range_id in totals else 0
            for range_id in range(max(totals, default=0))
        )
        return list(accumulate(sizes, initial=0))

    return {
        name: F.get(array_literal(compute_offsets(name), BIGINT), _RANGE_COL)
        for name in counts
    }
