"""Mitigate skew by splitting each hot key's time-ordered rows into contiguous slices of roughly equal size.

A window partitioned by key sorts all of a key's rows in one task. Partitioning by key and slice distributes that
work, and state from earlier slices can be passed on as a small summary. All other keys have a single slice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyward.functions.literals import array_literal
from tallyward.functions.numbers import coalesce_zero
from tallyward.functions.times import epoch_micros
from tallyward.operators.skew import sample_for_skew
from tallyward.schemas import BIGINT, INT
from tallyward.session import get_required_tasks

SLICE_COL = "_slice"
MICROS_COL = "_micros"
_HOT_KEY_INDEX_COL = "_hot_no"


class Timeline(NamedTuple):
    """Names of the partition key, timestamp and tiebreak columns. All three columns must be non-null."""

    key: str
    time: str
    tiebreak: str


class SliceBoundary(NamedTuple):
    """The inclusive start of a slice. If any timestamp must be split, every boundary includes the tiebreak.

    Each microsecond has two ticks, so that window expiries sort before arrivals at the same timestamp.
    """

    tick: int
    tiebreak: Any = None


def expiry_slice_column(width: int) -> str:
    """Return the column name for the slice in which a row expires from a window of ``width`` microseconds."""
    return f"_leaves_{width}"


def _arrival_tick(micros: Column | int) -> Column | int:
    return micros * 2 + 1


def _expiry_tick(micros: Column | int, width: Column | int) -> Column | int:
    return (micros + width) * 2


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for a table's hot keys. Assignment depends only on row values, so task retries are safe.

    Each hot key's last slice starts at ``end``, just after the table's latest row, and is therefore empty.
    ``tasks`` is set when the table is too large for the session's default partition count.
    """

    timeline: Timeline
    schema: StructType
    cuts: Mapping[Any, Sequence[SliceBoundary]]
    end: int | None = None
    tasks: int | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        timeline: Timeline,
        widths: Iterable[int] = (),
        num_sorts: int = 0,
    ) -> SlicePlan:
        """Choose boundaries from a sample of ``df`` and size the task count for ``num_sorts`` concurrent sorts.

        Each boundary is repeated at an offset of every window width (in microseconds), so that a burst of rows
        expires across as many slices as it arrived in.
        """
        row_count, max_micros = df.agg(
            F.count("*"), epoch_micros(F.max(timeline.time))
        ).first()
        num_tasks = get_required_tasks(df.sparkSession, row_count * num_sorts)
        # The tiebreak is usually the largest column, so read it only if a key has duplicate boundary timestamps.
        boundary_rows = _sample_boundaries(
            df, row_count, num_tasks, timeline.key, timeline.time
        )
        if max(Counter(boundary_rows).values(), default=0) > 1:
            boundary_rows = _sample_boundaries(df, row_count, num_tasks, *timeline)
        if not boundary_rows:
            return cls(timeline, df.schema, {}, tasks=num_tasks)
        end = _arrival_tick(max_micros + 1)
        boundaries, widths = {
            key: {SliceBoundary(end, *tiebreak)} for key, _, *tiebreak in boundary_rows
        }, set(widths)
        for key, micros, *tiebreak in boundary_rows:
            ticks = [
                _arrival_tick(micros),
                *[_expiry_tick(micros, width) for width in widths],
            ]
            boundaries[key].update(
                SliceBoundary(tick, *tiebreak) for tick in ticks if tick < end
            )
        return cls(
            timeline,
            df.schema,
            {key: sorted(boundaries[key]) for key in sorted(boundaries)},
            end,
            num_tasks,
        )

    @property
    def group(self) -> list[str]:
        """The partition columns of a slice. Without hot keys this is just the key, so a shuffle by key suffices."""
        return [self.timeline.key, SLICE_COL] if self.cuts else [self.timeline.key]

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row's key has more than one slice."""
        return F.col(self.timeline.key).isin(list(self.cuts))

    @cached_property
    def in_order(self) -> WindowSpec:
        """A window partitioned by slice and ordered by timestamp and tiebreak."""
        return Window.partitionBy(*self.group).orderBy(
            MICROS_COL, self.timeline.tiebreak
        )

    @cached_property
    def so_far(self) -> WindowSpec:
        """A cumulative window from the start of the slice through the current row."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def across(self) -> WindowSpec:
        """A window partitioned by key and ordered by slice, for tables with one row per slice."""
        return Window.partitionBy(self.timeline.key).orderBy(SLICE_COL)

    def assign(self, df: DataFrame, widths: Iterable[int] = ()) -> DataFrame:
        """Add ``MICROS_COL``, ``SLICE_COL`` (zero-based per key) and an ``expiry_slice_column`` for each width."""
        micros = F.col(MICROS_COL)
        ticks = {
            SLICE_COL: _arrival_tick(micros),
            **{expiry_slice_column(w): _expiry_tick(micros, w) for w in widths},
        }
        micros_df = df.withColumn(MICROS_COL, epoch_micros(F.col(self.timeline.time)))
        if not self.cuts:
            return micros_df.withColumns(dict.fromkeys(ticks, F.lit(0)))
        # Project the ticks as columns first to avoid recomputing them at every step of the binary search.
        ticks_df = micros_df.withColumns({**ticks, _HOT_KEY_INDEX_COL: self._hot_no})
        return ticks_df.withColumns(
            {name: self._slice_at(F.col(name)) for name in ticks}
        ).drop(_HOT_KEY_INDEX_COL)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition the output of ``assign`` so that each slice is in a single partition."""
        return (
            df.repartition(self.tasks, *self.group)
            if self.tasks
            else df.repartition(*self.group)
        )

    def leaves_in_time(self, width: Column) -> Column:
        """Return whether an assigned row expires from a window of ``width`` microseconds before ``end``."""
        return _expiry_tick(F.col(MICROS_COL), width) < self.end

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner-join assigned rows to a lookup table on the timeline key, reusing a preceding window's shuffle.

        Large tables use a sort-merge join in the window's sort order, so each task holds only its lookup partition.
        """
        if self.cuts:
            last_slice = F.get(
                array_literal(
                    [len(boundaries) for boundaries in self.cuts.values()], INT
                ),
                self._hot_no,
            )
            lookup = lookup.withColumn(SLICE_COL, coalesce_zero(last_slice)).withColumn(
                SLICE_COL, F.explode(F.sequence(F.lit(0), SLICE_COL))
            )
        return df.join(lookup.hint("merge") if self.tasks else lookup, self.group)

    def attach(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Left-join one summary row per hot slice. ``MAX_SPLITS`` bounds the slice count, so broadcasting is safe."""
        return df.join(F.broadcast(summaries), self.group, "left")

    @cached_property
    def _hot_no(self) -> Column:
        """The index of a row's key in the sorted hot keys, or null if the key is not hot."""
        key = F.col(self.timeline.key)
        hot_keys = array_literal(
            list(self.cuts), self.schema[self.timeline.key].dataType
        )
        return F.when(
            self.is_hot,
            _bisect(len(self.cuts) - 1, lambda index: F.get(hot_keys, index) <= key),
        )

    def _starts(self, field: str, data_type: DataType) -> Column:
        """Return an array of ``field`` from each slice's start boundary, for a row with a hot key."""
        values = [
            [None, *[getattr(boundary, field) for boundary in boundaries]]
            for boundaries in self.cuts.values()
        ]
        return F.get(array_literal(values, ArrayType(data_type)), _HOT_KEY_INDEX_COL)

    def _slice_at(self, tick: Column) -> Column:
        """Return the index of the slice containing ``tick``. Tiebreaks are compared only on a boundary tick."""
        ticks = self._starts("tick", BIGINT)
        longest_boundaries = max(self.cuts.values(), key=len)

        def starts_at_or_before_row(index: Column) -> Column:
            start = F.get(ticks, index)
            tiebreak = self.schema[self.timeline.tiebreak]
            by_tiebreak = F.get(
                self._starts("tiebreak", tiebreak.dataType), index
            ) <= F.col(tiebreak.name)
            return (start < tick) | ((start == tick) & by_tiebreak)

        def break_ties(index: Column) -> Column:
            if longest_boundaries[0].tiebreak is None:
                return index
            return F.when(
                F.get(ticks, index) == tick,
                _bisect(len(longest_boundaries), starts_at_or_before_row),
            ).otherwise(index)

        slice_index = _bisect(
            len(longest_boundaries),
            lambda index: F.get(ticks, index) <= tick,
            break_ties,
        )
        return coalesce_zero(F.when(F.col(_HOT_KEY_INDEX_COL).isNotNull(), slice_index))


def _bisect(
    max_index: int,
    predicate: Callable[[Column], Column],
    finish: Callable[[Column], Column] | None = None,
) -> Column:
    """Binary-search for the last index up to ``max_index`` that satisfies ``predicate``, assuming index 0 does."""

    def try_bit(acc: Column, bit: Column) -> Column:
        candidate = acc.bitwiseOR(bit)
        return F.when(predicate(candidate), candidate).otherwise(acc)

    bits = array_literal(
        [2**bit for bit in reversed(range(max_index.bit_length()))], INT
    )
    return F.aggregate(bits, F.lit(0), try_bit, finish)


def _sample_boundaries(
    df: DataFrame,
    row_count: int,
    num_tasks: int | None,
    key: str,
    time: str,
    *tiebreak: str,
) -> list[Row]:
    """Collect the given columns of the sampled rows that should start a new slice, at most one per table split."""
    sample = sample_for_skew(df.select(key, time, *tiebreak), row_count, num_tasks)
    if sample is None:
        return []
    key_window = Window.partitionBy(key)
    ranked_df = sample.rows.withColumns(
        {
            "_before": F.row_number().over(key_window.orderBy(time, *tiebreak)) - 1,
            "_size": F.count("*").over(key_window),
        }
    )
    offset = F.col("_before")
    size = F.col("_size")
    step = sample.per_piece
    boundaries_df = ranked_df.filter(
        (size >= sample.hot_size)
        & (offset % step == 0)
        & offset.between(step, size - step / 2)
    )
    return boundaries_df.select(key, epoch_micros(F.col(time)), *tiebreak).collect()
