"""Apply a pandas function to each key's time-ordered history, for logic that window functions cannot express.

Histories are never truncated. A function either receives the full history at once or declares a small state that
summarises earlier rows. Only stateful functions receive a history in parts, which lets a hot key be split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, pairwise
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyward.operators.slices import SLICE_COL, SlicePlan, Timeline
from tallyward.schemas import INT
from tallyward.session import task_count

_STATE_COL = "_state"
_ROWS_PER_BATCH = 10_000

HistoryResult = pd.DataFrame | Mapping[str, Sequence[Any]]


class StateAggregator(NamedTuple):
    """Defines how consecutive rows of a history are aggregated into a mergeable state.

    ``summarise`` computes the state of one part. ``merge`` combines an earlier and a later state, and must give the
    same result as summarising their rows together. The job fails if a serialized state exceeds ``max_bytes``.
    """

    summarise: Callable[[pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    max_bytes: int = 64 << 20


@dataclass(frozen=True)
class HistoryFunction:
    """A user-defined function applied to one key's history.

    Attributes:
        compute: Takes a pandas DataFrame sorted oldest first, and returns a DataFrame or a dict of arrays with the
            columns of ``schema`` and any number of rows. If ``carry`` is set, it takes one part of the history and,
            as a second argument, the state of all preceding rows (``None`` for the first part).
        carry: State aggregator that allows a history of any length to be split into parts.
        max_rows: Maximum history length without ``carry``. Longer histories raise an error instead of running the
            task out of memory.
        inputs: SQL expressions for the input columns besides key, time and tiebreak. Defaults to all columns.
        outputs: SQL expressions over the key and ``schema`` that post-process the results. Together with ``inputs``,
            they let Python work on plain integers, which is many times faster than working on decimals.
    """

    compute: Callable[..., HistoryResult]
    schema: StructType
    carry: StateAggregator | None = None
    max_rows: int = 1_000_000
    inputs: Sequence[str] | None = None
    outputs: Sequence[str] | None = None


def apply_to_histories(
    df: DataFrame, timeline: Timeline, function: HistoryFunction
) -> DataFrame:
    """Apply ``function`` to each key's history and return the results with the key as the first column."""
    if function.inputs is not None:
        df = df.selectExpr(*timeline, *function.inputs)
    slice_plan = (
        SlicePlan.plan(df, timeline)
        if function.carry
        else SlicePlan(timeline, df.schema, {})
    )
    processor = _PartitionProcessor(function, df.schema[timeline.key], df.columns)

    def repartition_and_sort(sliced_df: DataFrame) -> DataFrame:
        # Fix the partition count, because shuffle size underestimates the per-row cost of Python.
        partitioned = sliced_df.repartition(
            task_count(df.sparkSession), *slice_plan.group
        )
        return partitioned.sortWithinPartitions(
            *slice_plan.group, timeline.time, timeline.tiebreak
        )

    sliced_df = slice_plan.assign(df).select(*df.columns, SLICE_COL)
    if slice_plan.cuts:
        summaries = repartition_and_sort(sliced_df.where(slice_plan.is_hot)).mapInArrow(
            processor.summarise_slices, processor.states
        )
        initial_states = summaries.groupBy(timeline.key).applyInArrow(
            lambda group: processor.open_slices(group), processor.states
        )
        # State rows have a null time, so they sort before the data rows of their slice.
        sliced_df = sliced_df.unionByName(initial_states, allowMissingColumns=True)
    result_df = repartition_and_sort(sliced_df).mapInArrow(
        processor.compute, processor.results
    )
    return result_df.selectExpr(*function.outputs) if function.outputs else result_df


class _HistoryPart(NamedTuple):
    key: Any
    slice: int
    opening: bytes | None
    rows: pd.DataFrame


@dataclass(frozen=True)
class _PartitionProcessor:
    """Processes a sorted partition in the Python worker. User functions receive only the ``shown`` columns."""

    function: HistoryFunction
    key: StructField
    shown: list[str]

    @property
    def states(self) -> StructType:
        return (
            StructType()
            .add(self.key.name, self.key.dataType)
            .add(SLICE_COL, INT)
            .add(_STATE_COL, BinaryType())
        )

    @property
    def results(self) -> StructType:
        return StructType(
            [
                self.key,
                *[
                    column
                    for column in self.function.schema
                    if column.name != self.key.name
                ],
            ]
        )

    def summarise_slices(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute the state of each slice independently."""
        summarise, merge, _ = self.function.carry
        for (key, slice_id), parts in self._slices(batches):
            state = reduce(merge, (summarise(part.rows) for part in parts))
            yield pa.record_batch(
                [[key], [slice_id], [self._saved(key, state)]],
                to_arrow_schema(self.states),
            )

    def open_slices(self, summaries: pa.Table) -> pa.Table:
        """Compute the initial state of each of a key's slices after the first by merging all preceding states."""
        summaries = summaries.sort_by(SLICE_COL)
        states = accumulate(
            map(cloudpickle.loads, summaries[_STATE_COL].to_pylist()[:-1]),
            self.function.carry.merge,
        )
        serialized = [
            self._saved(summaries[self.key.name][0], state) for state in states
        ]
        return (
            summaries.slice(1)
            .drop(_STATE_COL)
            .append_column(_STATE_COL, pa.array(serialized, pa.binary()))
        )

    def compute(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, buffer, schema = [], [], to_arrow_schema(self.results)

        def build_batch() -> pa.RecordBatch:
            columns = [
                keys,
                *(
                    np.concatenate([output[name] for output in buffer])
                    for name in schema.names[1:]
                ),
            ]
            return pa.record_batch(
                [
                    pa.array(*values_and_type, from_pandas=True)
                    for values_and_type in zip(columns, schema.types)
                ],
                schema,
            )

        for (key, _), parts in self._slices(batches):
            for result in (
                self._in_parts(parts) if self.function.carry else [self._at_once(parts)]
            ):
                if num_rows := len(result[self.function.schema.names[0]]):
                    keys += [key] * num_rows
                    buffer.append(result)
                if len(keys) >= _ROWS_PER_BATCH:
                    yield build_batch()
                    keys, buffer = [], []
        if keys:
            yield build_batch()

    def _in_parts(self, parts: Iterator[_HistoryPart]) -> Iterator[HistoryResult]:
        summarise, merge, _ = self.function.carry
        prev_part = next(parts)
        state = (
            None if prev_part.opening is None else cloudpickle.loads(prev_part.opening)
        )
        yield self.function.compute(prev_part.rows, state)
        for part in parts:
            state = (
                summarise(prev_part.rows)
                if state is None
                else merge(state, summarise(prev_part.rows))
            )
            yield self.function.compute(part.rows, state)
            prev_part = part

    def _at_once(self, parts: Iterator[_HistoryPart]) -> HistoryResult:
        frames, limit = [], self.function.max_rows
        for part in parts:
            frames.append(part.rows)
            if sum(map(len, frames)) > limit:
                raise ValueError(
                    f"the history of {part.key} has over {limit} rows; the function needs a carry"
                )
        return self.function.compute(pd.concat(frames, ignore_index=True))

    def _slices(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[tuple[Any, int], Iterator[_HistoryPart]]]:
        return groupby(self._parts(batches), key=lambda part: (part.key, part.slice))

    def _parts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_HistoryPart]:
        """Split each batch into parts at key and slice boundaries."""
        initial_states = {}
        for batch in batches:
            if _STATE_COL in batch.schema.names:
                for key, slice_id, state in zip(
                    *batch.select(self.states.names).drop_null().to_pydict().values()
                ):
                    initial_states[key, slice_id] = state
                batch = batch.filter(batch[_STATE_COL].is_null())
            frame = batch.select(self.shown).to_pandas()
            keys = frame[self.key.name].to_numpy()
            slice_ids = batch[SLICE_COL].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (keys[1:] != keys[:-1]) | (slice_ids[1:] != slice_ids[:-1])
                )
                + 1
            )
            for start, stop in pairwise(
                [0, *boundaries, len(frame)] if len(frame) else []
            ):
                slice_key = batch[self.key.name][start].as_py(), int(slice_ids[start])
                yield _HistoryPart(
                    *slice_key,
                    initial_states.pop(slice_key, None),
                    frame.iloc[start:stop],
                )

    def _saved(self, key: Any, state: Any) -> bytes:
        serialized = cloudpickle.dumps(state)
        limit = self.function.carry.max_bytes
        if len(serialized) > limit:
            raise ValueError(f"the state of {key} has grown beyond {limit} bytes")
        return serialized
