"""Window functions that scale to groups of any size.

A standard window sends each group to a single task. Here the table is range-partitioned instead, so a large group
spans several partitions. Each range is processed independently and staged; its first and last rows then determine
the state to carry over from preceding ranges. Null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyward.functions.literals import array_literal
from tallyward.operators.ordering import SortOrder
from tallyward.schemas import BIGINT, INT
from tallyward.staging import stage

ROW_INDEX_COL = "_rows_before"
RANK_COL = "_rows_below"

_RANGE = "_range"
_ROW_NO = "_row_no"
_IS_LAST = "_is_last"
_GROUP_START = "_group_start"
_PEERS_START = "_peers_start"


def rank_within_group(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    tiebreakers: SortOrder = (),
) -> DataFrame:
    """Add each row's 0-based rank and row index within its group.

    ``RANK_COL`` counts the group's rows that sort lower by ``order_cols``. ``ROW_INDEX_COL`` also counts ties that
    sort earlier by ``tiebreakers``. Rows that are equal in all of these columns cannot be split across partitions.
    """
    numbered_df = _scan_ranges(df, [*key_cols, *order_cols, *tiebreakers])
    numbered_df = numbered_df.withColumn(
        _PEERS_START, _first_peer_row_number([*key_cols, *order_cols])
    ).withColumn(_GROUP_START, _first_peer_row_number(key_cols))
    staged_df = stage(numbered_df, "ranked")
    boundaries = _collect_range_boundaries(
        staged_df,
        _to_string_array(key_cols, "group"),
        _to_string_array([*key_cols, *order_cols], "peers"),
        _GROUP_START,
        _PEERS_START,
    )

    def count_preceding_rows(group_col: str, start_col: str) -> Column:
        offsets = []
        current_group = None
        current_count = 0
        for range_id in range(max(boundaries, default=0) + 1):
            first, last = boundaries.get(range_id, (None, None))
            offsets.append(
                current_count if first and first[group_col] == current_group else 0
            )
            if last:
                current_group = last[group_col]
                current_count = (
                    last[_ROW_NO]
                    - last[start_col]
                    + 1
                    + (offsets[-1] if last[start_col] == 1 else 0)
                )
        range_offset = F.when(
            F.col(start_col) == 1, F.get(array_literal(offsets, BIGINT), _RANGE)
        ).otherwise(0)
        return F.col(_ROW_NO) - F.col(start_col) + range_offset

    row_index = count_preceding_rows("group", _GROUP_START)
    peer_index = count_preceding_rows("peers", _PEERS_START)
    return staged_df.select(
        *df.columns,
        (row_index - peer_index).alias(RANK_COL),
        row_index.alias(ROW_INDEX_COL),
    )


def with_previous_non_null(
    df: DataFrame,
    key_cols: Sequence[str],
    order: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` among the group's preceding rows in ``order``."""
    window = (
        Window.partitionBy(_RANGE, *key_cols)
        .orderBy(_ROW_NO)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = _scan_ranges(df, [*key_cols, *order]).withColumn(
        _GROUP_START, _first_peer_row_number(key_cols)
    )
    staged_df = stage(
        numbered_df.withColumn(
            output_col, F.last(value_col, ignorenulls=True).over(window)
        ),
        "filled",
    )
    latest_value = F.coalesce(value_col, output_col)
    boundaries = _collect_range_boundaries(
        staged_df,
        _to_string_array(key_cols, "group"),
        _GROUP_START,
        latest_value.isNotNull().alias("has_value"),
    )

    source_ranges, current_group, source_range = [], None, None
    for range_id in range(max(boundaries, default=0) + 1):
        first, last = boundaries.get(range_id, (None, None))
        source_ranges.append(
            source_range if first and first["group"] == current_group else None
        )
        if last:
            current_group = last["group"]
            source_range = (
                range_id
                if last["has_value"]
                else source_ranges[-1] if last[_GROUP_START] == 1 else None
            )
    if all(source_range is None for source_range in source_ranges):
        return staged_df.select(*df.columns, output_col)

    # Safe to broadcast: one row per range, regardless of table size.
    fill_values_df = staged_df.filter(_IS_LAST).select(
        F.col(_RANGE).alias("_donor"), latest_value.alias("_handed_on")
    )
    keyed_df = staged_df.withColumn(
        "_donor",
        F.when(
            F.col(_GROUP_START) == 1, F.get(array_literal(source_ranges, INT), _RANGE)
        ),
    )
    joined_df = keyed_df.join(F.broadcast(fill_values_df), "_donor", "left")
    return joined_df.select(
        *df.columns, F.coalesce(output_col, "_handed_on").alias(output_col)
    )


def _scan_ranges(df: DataFrame, order: SortOrder) -> DataFrame:
    ranged_df = df.repartitionByRange(*order).withColumn(_RANGE, F.spark_partition_id())
    window = Window.partitionBy(_RANGE).orderBy(*order)
    is_last = F.lead(F.lit(False), 1, True).over(window)
    return ranged_df.withColumns(
        {_ROW_NO: F.row_number().over(window), _IS_LAST: is_last}
    )


def _first_peer_row_number(columns: Sequence[str]) -> Column:
    """Return the row number of the first row in the range with the same values in ``columns``."""
    return F.rank().over(Window.partitionBy(_RANGE).orderBy(*columns))


def _to_string_array(columns: Sequence[str], name: str) -> Column:
    return F.array([F.col(column).cast("string") for column in columns]).alias(name)


def _collect_range_boundaries(
    staged_df: DataFrame, *columns: Column | str
) -> dict[int, tuple[Row, Row]]:
    """Collect the first and last rows of each non-empty range."""
    boundary_rows = (
        staged_df.filter((F.col(_ROW_NO) == 1) | F.col(_IS_LAST))
        .select(_RANGE, _ROW_NO, _IS_LAST, *columns)
        .collect()
    )
    first_rows = {row[_RANGE]: row for row in boundary_rows if row[_ROW_NO] == 1}
    return {
        row[_RANGE]: (first_rows[row[_RANGE]], row)
        for row in boundary_rows
        if row[_IS_LAST]
    }
