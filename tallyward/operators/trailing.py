"""Sums, counts and maxima over each row's trailing time window.

A row's window contains the row and earlier rows with the same key that are less than one width older. Spark's
sliding range frame includes the lower bound and later rows with the same timestamp, and re-aggregates the frame for
every row. This module uses only expanding frames, so the work per row is constant and all widths share one shuffle.

For a hot key, a row can contribute to a later slice in two ways. If it expires from the window in that slice, a
copy with only the required values is sent there. If it stays in the window for the whole slice, it is included in
a carry-in aggregate. Each row is therefore copied at most once per width, however many slices a window spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType

from tallyward.functions.numbers import floor_div, coalesce_zero
from tallyward.functions.times import to_micros
from tallyward.operators.slices import (
    MICROS_COL,
    SLICE_COL,
    SlicePlan,
    Timeline,
    expiry_slice_column,
)

_COPY_WIDTH_COL = "_copy_width"
_DESTINATION_COL = "_destination"
_BLOCK_BITS = 7
_SORTS_WITH_MAXIMA = 2


@dataclass(frozen=True, eq=False)
class TrailingAggregate:
    """An aggregate over a trailing window, created by ``rolling_sum``, ``rolling_count`` or ``rolling_max``."""

    value: Column
    width: timedelta
    additive: bool = True
    min_periods: int = 0

    def __post_init__(self) -> None:
        if self.width <= timedelta(0):
            raise ValueError(f"a window needs a positive width, not {self.width}")


def rolling_sum(
    value: Column, width: timedelta, min_periods: int = 0
) -> TrailingAggregate:
    """Define an exact rolling sum of integers or decimals; null with fewer than ``min_periods`` non-null values."""
    return TrailingAggregate(value, width, min_periods=min_periods)


def rolling_count(value: Column, width: timedelta) -> TrailingAggregate:
    """Define a rolling count of non-null values."""
    return TrailingAggregate(_non_null_indicator(value), width)


def rolling_max(value: Column, width: timedelta) -> TrailingAggregate:
    """Define a rolling maximum; null if the window has no non-null values."""
    return TrailingAggregate(value, width, additive=False)


def with_trailing_aggregates(
    rows: DataFrame, timeline: Timeline, aggregates: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Add one column per trailing aggregate to ``rows``."""
    slices = plan_slices(rows, timeline, aggregates.values())
    return compute_trailing_by_slice(rows, slices, aggregates).select(
        *rows.columns, *aggregates
    )


def plan_slices(
    rows: DataFrame, timeline: Timeline, aggregates: Iterable[TrailingAggregate]
) -> SlicePlan:
    """Plan slices that balance the work of computing ``aggregates``.

    Sums share one sort and maxima share a second. Each maximum widens the sorted rows, so it is sized as an extra row.
    """
    aggregates = list(aggregates)
    num_maxima = sum(not aggregate.additive for aggregate in aggregates)
    num_sorts = _SORTS_WITH_MAXIMA * (1 + num_maxima) if num_maxima else 1
    return SlicePlan.plan(
        rows,
        timeline,
        [to_micros(aggregate.width) for aggregate in aggregates],
        num_sorts,
    )


def compute_trailing_by_slice(
    rows: DataFrame, slices: SlicePlan, aggregates: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Like ``with_trailing_aggregates``, but keep the slice assignment so later steps avoid another shuffle."""
    terms = _build_terms(aggregates)
    assigned_df = slices.assign(rows, [term.width for term in terms]).withColumns(
        {t.name: t.value for t in terms}
    )
    result_types = {
        term.name: _result_type(term, assigned_df.schema[term.name].dataType)
        for term in terms
    }
    expanded_df = (
        _with_expiry_copies(assigned_df, slices, terms) if slices.cuts else assigned_df
    )
    suffix_maxima = {
        term.tail: _next_suffix_max(term, slices) for term in terms if not term.additive
    }
    partitioned_df = slices.gather(expanded_df).withColumns(suffix_maxima)
    result = partitioned_df.withColumns(
        {
            term.name: (_local_sum if term.additive else _local_max)(term, slices)
            for term in terms
        }
    )
    values = {term.name: F.col(term.name) for term in terms}
    if slices.cuts:
        result = slices.attach(
            result.filter(F.col(_COPY_WIDTH_COL) == 0),
            _carried(assigned_df, slices, terms),
        )
        values = {
            term.name: term.combined(F.col(term.name), F.col(term.carried))
            for term in terms
        }

    def build_output_column(name: str, aggregate: TrailingAggregate) -> Column:
        value = values[f"_value_{name}"].cast(result_types[f"_value_{name}"])
        if aggregate.min_periods:
            value = F.when(values[f"_count_{name}"] >= aggregate.min_periods, value)
        return value.alias(name)

    return result.select(
        *rows.columns,
        MICROS_COL,
        SLICE_COL,
        *[build_output_column(*item) for item in aggregates.items()],
    )


class _AggregateTerm(NamedTuple):
    """One column to aggregate. Each aggregate has a value term, plus a count term if ``min_periods`` is set."""

    name: str
    value: Column
    width: int
    additive: bool

    @property
    def carried(self) -> str:
        return f"_carried{self.name}"

    @property
    def tail(self) -> str:
        return f"_tail{self.name}"

    @property
    def block(self) -> Column:
        return floor_div(F.col(MICROS_COL), self.width)

    def aggregated(self, values: Column) -> Column:
        return F.sum(values) if self.additive else F.max(values)

    def combined(self, local: Column, carried: Column) -> Column:
        return (
            local + coalesce_zero(carried)
            if self.additive
            else F.greatest(local, carried)
        )


def _non_null_indicator(value: Column) -> Column:
    return F.when(value.isNotNull(), 1)


def _build_terms(aggregates: Mapping[str, TrailingAggregate]) -> list[_AggregateTerm]:
    terms = []
    for name, aggregate in aggregates.items():
        width = to_micros(aggregate.width)
        terms.append(
            _AggregateTerm(f"_value_{name}", aggregate.value, width, aggregate.additive)
        )
        if aggregate.min_periods:
            terms.append(
                _AggregateTerm(
                    f"_count_{name}", _non_null_indicator(aggregate.value), width, True
                )
            )
    return terms


def _result_type(term: _AggregateTerm, value_type: DataType) -> DataType:
    """Return the result type of Spark's built-in ``sum`` or ``max`` for ``value_type``."""
    if not term.additive:
        return value_type
    if isinstance(value_type, DecimalType):
        return DecimalType(min(value_type.precision + 10, 38), value_type.scale)
    if isinstance(value_type, IntegralType):
        return LongType()
    raise TypeError(
        f"a rolling sum of {value_type.simpleString()} would drift; cast it to a decimal"
    )


def _expired_rows_window(term: _AggregateTerm, slices: SlicePlan) -> WindowSpec:
    """Return a frame over the slice's rows that have expired from the current row's trailing window."""
    return (
        Window.partitionBy(*slices.group)
        .orderBy(MICROS_COL)
        .rangeBetween(Window.unboundedPreceding, -term.width)
    )


def _local_sum(term: _AggregateTerm, slices: SlicePlan) -> Column:
    """Compute the rolling sum within a slice as the cumulative sum minus the sum of expired rows."""
    return coalesce_zero(F.sum(term.name).over(slices.so_far)) - coalesce_zero(
        F.sum(term.name).over(_expired_rows_window(term, slices))
    )


def _next_suffix_max(term: _AggregateTerm, slices: SlicePlan) -> Column:
    """Return the negated block index of the slice's next timestamp and the maximum from there to the block's end."""
    following = (
        Window.partitionBy(*slices.group)
        .orderBy(F.desc(MICROS_COL))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.max(
        F.struct((-term.block).alias("negated_block"), F.col(term.name).alias("value"))
    ).over(following)


def _local_max(term: _AggregateTerm, slices: SlicePlan) -> Column:
    """Compute a slice's rolling maximum using window-sized time blocks, as max is not invertible (van Herk, 1992).

    A window is a prefix of the current block plus a suffix of the previous one, whose maximum is stored on the last
    expired row. Comparing block indexes before values resets the running maximum in each block without an extra
    sort, so all widths share one backward pass for suffixes and one forward pass for prefixes.
    """
    prefix_max = F.max(
        F.struct(term.block.alias("block"), F.col(term.name).alias("value"))
    ).over(slices.so_far)
    suffix_max = F.last(term.tail).over(_expired_rows_window(term, slices))
    # Until the first row expires, the window covers the slice up to the current row.
    running_max = F.when(suffix_max.isNull(), F.max(term.name).over(slices.so_far))
    return F.greatest(
        prefix_max["value"],
        running_max,
        F.when(-suffix_max["negated_block"] < term.block, suffix_max["value"]),
    )


def _explode_destinations(
    terms: Sequence[_AggregateTerm], with_own: bool = False
) -> Column:
    """Generate a (width, expiry slice) row per width. ``with_own`` adds the row's own slice with width 0."""
    slice_columns = ({0: SLICE_COL} if with_own else {}) | {
        term.width: expiry_slice_column(term.width) for term in terms
    }
    pairs = [
        F.struct(
            F.lit(width).cast("long").alias(_COPY_WIDTH_COL),
            F.col(name).alias(_DESTINATION_COL),
        )
        for width, name in slice_columns.items()
    ]
    return F.inline(F.array(*pairs))


def _with_expiry_copies(
    assigned_df: DataFrame, slices: SlicePlan, terms: Sequence[_AggregateTerm]
) -> DataFrame:
    """Tag each row with width 0 and copy its timestamp and values, if any, to later slices in which it expires."""
    width = F.col(_COPY_WIDTH_COL)
    is_original = width == 0
    exploded_df = assigned_df.select("*", _explode_destinations(terms, with_own=True))
    keep_conditions = {term.name: is_original | (width == term.width) for term in terms}
    masked_columns = {
        name: F.when(keep_conditions.get(name, is_original), F.col(name))
        for name in assigned_df.columns
        if name not in (*slices.group, MICROS_COL)
    }
    has_value = reduce(
        or_, [(width == term.width) & F.col(term.name).isNotNull() for term in terms]
    )
    filtered_df = exploded_df.filter(
        is_original
        | (
            has_value
            & (F.col(_DESTINATION_COL) > F.col(SLICE_COL))
            & slices.leaves_in_time(width)
        )
    )
    return filtered_df.withColumns(
        {**masked_columns, SLICE_COL: F.col(_DESTINATION_COL)}
    ).drop(_DESTINATION_COL)


def _carried(
    assigned_df: DataFrame, slices: SlicePlan, terms: Sequence[_AggregateTerm]
) -> DataFrame:
    """Compute each hot slice's carry-in aggregates from earlier rows that stay in the window for the whole slice."""
    key = slices.timeline.key
    first = F.col("_first")
    last = F.col("_last")
    agg_exprs = [term.aggregated(F.col(term.name)).alias(term.name) for term in terms]
    expiry_columns = sorted({expiry_slice_column(term.width) for term in terms})
    preaggregated_df = (
        assigned_df.filter(slices.is_hot)
        .groupBy(*slices.group, *expiry_columns)
        .agg(*agg_exprs)
    )
    spans = (
        preaggregated_df.select("*", _explode_destinations(terms))
        .withColumns(
            {"_first": F.col(SLICE_COL) + 1, "_last": F.col(_DESTINATION_COL) - 1}
        )
        .withColumns(
            {
                term.name: F.when(
                    F.col(_COPY_WIDTH_COL) == term.width, F.col(term.name)
                )
                for term in terms
            }
        )
        .filter(first <= last)
    )
    # Split long spans into aligned blocks before exploding to slices, since most blocks coincide and can be merged.
    has_many_slices = max(map(len, slices.cuts.values())) > 2 ** (_BLOCK_BITS + 1)
    for bits in (_BLOCK_BITS, 0) if has_many_slices else (0,):
        blocks = spans.withColumn(
            "_block",
            F.explode(F.sequence(F.shiftright(first, bits), F.shiftright(last, bits))),
        )
        start = F.shiftleft("_block", bits)
        bounds = F.greatest(first, start).alias("_first"), F.least(
            last, start + 2**bits - 1
        ).alias("_last")
        spans = blocks.groupBy(key, *bounds).agg(*agg_exprs)
    return spans.select(
        key,
        first.alias(SLICE_COL),
        *[F.col(term.name).alias(term.carried) for term in terms],
    )
